"""Source mixing keeps columns that are named like its own, and agrees with a plain version of its targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing


def plain_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share words by weight; cap sources and share the rest again until no source is above its cap."""
    capped = {}
    while True:
        left = total * sum(sizes.values()) - sum(capped.values())
        free = {s: w for s, w in weights.items() if s not in capped}
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 40, None: 300}, {"a": 5}, {"a": 0, "b": 7}, {"é": 3, "b": 3, "Z": 900}])
def test_targets_and_repeats(spark, sizes):
    docs = spark.createDataFrame([(i * 1000 + len(str(s)), s, "w " * (n // 10 if i else n - 9 * (n // 10))) for s, n in sizes.items() for i in range(10)],
                                 "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, mixing.cycled_schedule(docs.select("source").distinct(), [[3.0, 1.0, 2.0]])).collect()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = plain_targets(sizes, {s: [3.0, 1.0, 2.0][i % 3] for i, s in enumerate(order)}, 1.5, 2.0) if sum(sizes.values()) else {}
    for source, n in sizes.items():
        rows = [r for r in mixed if r.source == source]
        assert {r.source_size for r in rows} == {n} and rows[0].target == pytest.approx(expected[source])
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= max(r["size"] for r in rows) and max(r.copies for r in rows) <= 2


def test_columns_of_the_same_names_stay(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w w", 10 * i, "x", 0.5) for i in range(20)], "doc_id long, source string, text string, weight int, weights string, position double")
    schedule = mixing.cycled_schedule(docs.select("source").distinct(), [[2.0, 1.0], [1.0, 2.0]])
    taken = mixing.training_order(mixing.mix_sources(docs, schedule))
    assert taken.columns == docs.columns and {(r.weight - 10 * r.doc_id, r.weights, r.position) for r in taken.collect()} == {(0, "x", 0.5)}
    assert mixing.mix_sources(docs.where("false"), schedule).collect() == []

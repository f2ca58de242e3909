"""Whitening against numpy's covariance, and on odd vectors."""

from __future__ import annotations

import numpy as np

from marketlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def test_components_and_exact_deviations_match_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "x", "y")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4).orderBy("vec_id", "component").collect()
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(found) == 4 * 401 and {r.n for r in found} == {401}
    for r in found:
        assert abs(abs(r.whitened) - white[r.vec_id, r.component - 1]) < 1e-9
        assert int(r.deviation) == sum(int(401 * v - s) ** 2 for v, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(9, None), (10, []), (11, [nan, 1.0]), (12, [inf, 1.0]), (13, [None, 1.0]), (14, [1.0])]
    rows = [(i, [float(i), float(i % 2)]) for i in range(6)] + odd
    found = whitening.whiten(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert sorted({r.vec_id for r in found}) == list(range(6)) and {r.component for r in found} == {1, 2}


def test_very_large_entries_are_summed_exactly(spark):
    rows = [(i, [i * 2.0 ** 30, -i * 2.0 ** 20], "", "") for i in range(5)]
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=1).collect()}
    assert found == {i: (5 * 1024 * (i - 2)) ** 2 * (2 ** 60 + 2 ** 40) for i in range(5)}


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []

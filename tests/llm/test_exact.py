"""Exact deduplication against grouping the texts in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs
from marketlens.llm.exact import deduplicate


def plain_groups(rows: list[tuple[int, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_of_whole_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.group_exact_copies(spark, path).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found)) == plain_groups(rows)


def test_odd_texts_repeated_rows_and_clashing_columns(spark):
    texts = ["", None, " ", "a", "A", "a\n", "a", "é", "é", "x" * 200_000, "x" * 200_000, "x" * 199_999 + "y"]
    rows = [*enumerate(texts), (3, "a")]
    docs = spark.createDataFrame([(i, t, "k", 5) for i, t in rows], "doc_id long, text string, digest string, copies int")
    for old in (F.lit(True), F.lit(False), F.col("doc_id") < 6):
        found = deduplicate(docs, old).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        assert sorted(map(tuple, found)) == plain_groups(rows)
    assert deduplicate(docs.limit(0), F.lit(True)).count() == 0

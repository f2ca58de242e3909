"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint: a bit is 1 if more than half of its
word shingles' hashes have it set.  Documents whose fingerprints differ in few
bits are linked, and linked documents form components.

Finding the links: two fingerprints that differ in at most ``max_bits`` of
``max_bits + 3`` blocks' bits agree in at least three whole blocks, so each
choice of three blocks is a bucket key that no link escapes.  For every distinct
fingerprint the Hamming distances to fixed reference fingerprints (pivots) are
computed once.  The distances of two fingerprints to one pivot differ by no more
than the fingerprints do, so pairs in a bucket whose largest coordinate
difference is above ``max_bits`` are discarded; the rest are verified.

Documents with equal fingerprints are one node, so copies never make pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.skew import join_per_key
from marketlens.llm.buckets import forest, part_pairs
from marketlens.operators.components import connected_components
from marketlens.session import checkpoint_root

PIVOTS = 16
#: Candidate pairs that are compared at once.
PAIRS_AT_ONCE = 500_000
_SHINGLES_AT_ONCE = 1 << 17
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of one text as an unsigned integer; zero without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    counts = np.zeros(2048, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        size = min(_SHINGLES_AT_ONCE, n - start)
        octets = np.fromiter(hashes, "<u8", size).view(np.uint8).reshape(size, 8)
        counts += np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    set_bits = (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a long with the same 64 bits."""
    kept = docs.select(id, text)
    schema = T.StructType([kept.schema[id], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=schema.names)

    return kept.mapInArrow(run, schema)


def _pivots() -> list[int]:
    return [int(x) for x in np.random.default_rng(64).integers(-2**63, 2**63, PIVOTS, dtype=np.int64)]


def _masks(max_bits: int) -> list[int]:
    """One mask for each choice of three of the ``max_bits + 3`` blocks."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    whole = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(whole, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(max_bits: int):
    """A function on Arrow batches of groups: links that connect each group's close fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            flat = groups.flatten()
            ids, prints = flat.field("node").to_numpy(), flat.field("fingerprint").to_numpy().view(np.uint64)
            pivots = np.stack([flat.field(f"pivots_{k}").to_numpy() for k in (0, 1)], axis=1).view(np.uint8)
            pivots = pivots.astype(np.int16)
            sizes = np.diff(groups.offsets.to_numpy())
            later = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ids)) - 1
            ends, start = np.cumsum(later), 0
            found = []
            while start < len(ids):
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                count = later[start:end]
                left = np.repeat(np.arange(start, end), count)
                right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
                for k in range(PIVOTS):
                    near = np.abs(pivots[left, k] - pivots[right, k]) <= max_bits
                    left, right = left[near], right[near]
                near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
                found.append((left[near], right[near]))
                start = end
            left, right = (np.concatenate([f[i] for f in found] or [np.empty(0, int)]) for i in (0, 1))
            root = forest(len(ids), left, right)
            node = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(ids[root[node]])], names=["src", "dst"])

    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included.  Null and empty texts
    have fingerprint zero and link like any other; rows with a null id belong to
    the component of their fingerprint, which is null if it holds no id.
    Repeated rows get the same answer each.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id, text, shingle).checkpoint()
    distance = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("long") for p in _pivots()]
    packed = [sum((F.shiftleft(d, 8 * i) for i, d in enumerate(distance[k:k + 8])), F.lit(0).cast("long")) for k in (0, 8)]
    nodes = (prints.groupBy("fingerprint").agg(F.min(id).alias("node"))
             .select("fingerprint", "node", packed[0].alias("pivots_0"), packed[1].alias("pivots_1")).checkpoint())
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(max_bits))]
    keyed = nodes.where(F.col("node").isNotNull()).withColumn("bucket", F.explode(F.array(*keys)))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    groups = (part_pairs(keyed, sizes, "bucket", "fingerprint").groupBy("bucket", "_low", "_high")
              .agg(F.collect_list(F.struct("node", "fingerprint", "pivots_0", "pivots_1")).alias("members"))
              .select("members"))
    links = groups.mapInArrow(_links(max_bits), "src long, dst long")
    roots = connected_components(links)
    named = (nodes.join(roots, "node", "left")
             .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return join_per_key(prints, named, "fingerprint", id).select(id, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller ``doc_id``.

    Rows with a null ``doc_id`` stay; repeated rows of a document stay or go together.
    """
    groups = near_duplicates(docs, shingle=shingle, max_bits=max_bits)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")

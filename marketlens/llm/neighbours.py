"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: k-means splits the vectors, then each
part, until parts are small.  Every vector of the table goes to the leaf that it
reaches by following the nearest centre.  A query visits leaves best bin first:
a priority queue holds the branches passed by, nearest centre on top.

How many leaves to visit is measured, not guessed.  For a bounded set of
calibration queries the true neighbours come from a search of the whole table;
leaf visits widen until the wanted part of them is found.  These queries take no
part in fitting the tree, as vectors that shaped its centres are easier to find.
A query whose leaves hold too few vectors to answer it visits further ones.

Queries meet vectors leaf by leaf.  A leaf that holds far more vectors than
others is dealt over several tasks, each of which returns its best few, and of
these only what lies no farther than the nearest sampled vectors in the leaves visited.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.quality import sample_by_hash
from marketlens.session import checkpoint_root

#: Vectors that the tree is fitted on at most, on average; chosen by hash.
SAMPLE = 20_000
#: Queries whose true neighbours are searched for to set the number of visits.
CALIBRATION_QUERIES = 200
BRANCHES = 8
#: Vectors in a leaf, aimed at; the sample bounds the number of leaves.
LEAF_VECTORS = 500
LEAST_SAMPLED_PER_LEAF = 10
#: Vectors of a leaf that one task compares on average.
VECTORS_PER_TASK = 2000


@dataclass
class Tree:
    """Centres of a node's children, the children's numbers, and the number of each leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by following the nearest centre."""
        out, waiting = np.empty(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = squared(vectors[rows], self.centres[node]).argmin(axis=1)
                waiting.extend((child, rows[nearest == i]) for i, child in enumerate(self.children[node]))
        return out

    def visits(self, query: np.ndarray, least: int, held: np.ndarray | None = None, wanted: int = 0) -> list[int]:
        """The first leaves of a best-bin-first search: ``least`` of them, and more until they hold ``wanted`` vectors.

        ``held`` has the number of vectors in each leaf.
        """
        queue, found, total = [(0.0, 0)], [], 0
        while queue and (len(found) < least or total < wanted):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                total += 0 if held is None else held[self.leaf[node]]
            else:
                for distance, child in zip(squared(query[None], self.centres[node])[0], self.children[node]):
                    heapq.heappush(queue, (float(distance), child))
        return found


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, fast but not exact to the last digit."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        own = squared(vectors, centres).argmin(axis=1)
        centres = np.stack([vectors[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return centres


def build_tree(sample: np.ndarray, leaf_size: int, seed: int = 11) -> Tree:
    """Split ``sample`` by k-means until parts hold at most ``leaf_size`` vectors or are all alike."""
    rng, tree = np.random.default_rng(seed), Tree()
    waiting = [(None, sample)]
    while waiting:
        parent, vectors = waiting.pop()
        node = len(tree.children)
        tree.centres.append(np.empty((0, sample.shape[1])))
        tree.children.append([])
        tree.leaf.append(-1)
        if parent is not None:
            tree.children[parent].append(node)
        parts = []
        if len(vectors) > max(leaf_size, BRANCHES):
            centres = _k_means(vectors, BRANCHES, rng)
            own = squared(vectors, centres).argmin(axis=1)
            parts = [(centres[i], vectors[own == i]) for i in range(BRANCHES) if (own == i).any()]
        if len(parts) < 2:
            tree.leaf[node] = tree.leaves
            tree.leaves += 1
            continue
        # Parts are taken from the end, so children are numbered in the order of their centres.
        tree.centres[node] = np.stack([c for c, _ in parts])
        waiting.extend((node, part) for _, part in reversed(parts))
    return tree


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, vector id, distance)`` of each query's ``k`` nearest vectors but its own, ties to smaller ids."""
    found = []
    for start in range(0, len(queries), 256):
        rough = squared(queries[start:start + 256], vectors)
        for i, row in enumerate(rough, start):
            row[ids == own[i]] = np.inf
            if k < len(row):
                # Rough distances pick the candidates, with room for their rounding; exact ones rank them.
                limit = np.partition(row, k - 1)[k - 1]
                near = np.flatnonzero(row <= limit + 1e-9 * (1 + limit + (queries[i] ** 2).sum()))
            else:
                near = np.arange(len(row))
            near = near[np.isfinite(row[near])]
            exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            found.append((np.full(len(order), i), ids[near][order], exact[order]))
    return tuple(np.concatenate([f[i] for f in found] or [np.empty(0)]) for i in range(3))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared.

    Vectors that are null, all zero, or hold a null or non-finite number are left
    out, as are those whose length isn't the commonest one (the greater, if tied).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda x: x != 0)))
    commonest = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (commonest.n if commonest else 0))


def _exact_search(vectors: DataFrame, tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """True neighbours of a bounded set of queries with the leaves that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
            if len(own):
                row, vec, distance = best(queries, matrix, own, ids, k)
                leaf = tree.leaf_of(matrix)
                at = np.argsort(own)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    row.astype(np.int64), vec.astype(np.int64), distance, leaf[at[np.searchsorted(own[at], vec)]])],
                    names=["query", "vec_id", "distance", "leaf"])

    found = vectors.mapInArrow(run, "query long, vec_id long, distance double, leaf long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaf").toPandas()


def visits_needed(tree: Tree, truth: pd.DataFrame, queries: np.ndarray, recall: float) -> int:
    """The least number of leaf visits that finds the part ``recall`` of the true neighbours."""
    place = [{leaf: i for i, leaf in enumerate(tree.visits(q, tree.leaves))} for q in queries]
    needed = np.sort([place[q][leaf] for q, leaf in zip(truth["query"], truth["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) + 1 if len(needed) else 1


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each row of ``queries``.

    ``queries`` are rows of ``embeddings``; a query is no neighbour of its own id.
    ``score`` is the Euclidean distance in double precision, and ties go to the
    smaller id.  If there are fewer other vectors than ``k``, all are returned.
    Rows that :func:`usable` leaves out take no part.  ``vec_id`` is unique.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = usable(embeddings).checkpoint()
    asked = queries.select("vec_id").distinct().join(vectors, "vec_id")
    count = vectors.count()
    if count < 2:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    known = sample_by_hash(asked, "vec_id", CALIBRATION_QUERIES, "calibration").orderBy("vec_id").toPandas()
    # Up to LEAF_VECTORS vectors are a single leaf, so nothing needs to be kept apart.
    others = vectors if count <= LEAF_VECTORS else vectors.where(~F.col("vec_id").isin(known["vec_id"].tolist()))
    sample = _matrix(pa.array(sample_by_hash(others, "vec_id", SAMPLE).orderBy("vec_id").toPandas()["embedding"].tolist()))
    leaf_size = max(LEAST_SAMPLED_PER_LEAF, LEAF_VECTORS * len(sample) // count)
    tree = build_tree(sample, leaf_size)
    known_vectors = np.array(known["embedding"].tolist()).reshape(len(known), sample.shape[1])
    visits = visits_needed(tree, _exact_search(vectors, tree, known["vec_id"].to_numpy(), known_vectors, k), known_vectors, recall)
    return _search(vectors, asked, tree, sample, visits, k)


def reach(query: np.ndarray, sample: np.ndarray, k: int) -> float:
    """A distance within which at least ``k`` others of ``sample`` lie, so the ``k`` nearest of all do."""
    if len(sample) <= k:
        return np.inf
    # One more than k, as the query itself may be in the sample; and room for rounding.
    distance = np.partition(squared(query[None], sample)[0], k)[k]
    return float(np.sqrt(distance + 1e-9 * (1 + distance + (query ** 2).sum())))


def _search(vectors: DataFrame, asked: DataFrame, tree: Tree, sample: np.ndarray, visits: int, k: int) -> DataFrame:
    sampled_leaf = tree.leaf_of(sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", "vec_id", "embedding"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(1))
                # One more than k, as the query itself may be in these leaves.
                leaves = [tree.visits(q, visits, held, k + 1) for q in matrix]
                limits = [reach(q, sample[np.isin(sampled_leaf, own)], k) for q, own in zip(matrix, leaves)]
                yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.list_(pa.int64())), pa.array(limits), *batch.columns],
                                                 names=["leaves", "reach", "vec_id", "embedding"])

    def compare(part: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = asking["query_id"].to_numpy()
        row, vec, distance = best(np.stack(asking["embedding"]), np.stack(part["embedding"]), part["vec_id"].to_numpy(), own, k)
        near = distance <= asking["reach"].to_numpy()[row.astype(int)]
        return pd.DataFrame({"query_id": own[row.astype(int)], "vec_id": vec, "score": distance})[near]

    placed = vectors.mapInArrow(place, "leaf long, vec_id long, embedding array<double>").checkpoint()
    # One row per leaf, and the sample bounds the number of leaves.
    held = np.zeros(tree.leaves, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        held[leaf] = n
    tasks = [max(1, -(-int(n) // VECTORS_PER_TASK)) for n in held]
    tasks_of = F.element_at(F.lit(tasks), (F.col("leaf") + 1).cast("int"))
    dealt = placed.withColumn("task", F.pmod(F.xxhash64("vec_id"), tasks_of).cast("int"))
    routed = (asked.select("vec_id", "embedding").mapInArrow(route, "leaves array<long>, reach double, vec_id long, embedding array<double>")
              .select(F.explode("leaves").alias("leaf"), "reach", F.col("vec_id").alias("query_id"), "embedding")
              .withColumn("task", F.explode(F.sequence(F.lit(0), tasks_of - 1))))
    found = (dealt.groupBy("leaf", "task").cogroup(routed.groupBy("leaf", "task"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

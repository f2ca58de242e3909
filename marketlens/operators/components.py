"""Connected components of a graph given as an edge table.

The alternating large-star / small-star iteration of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is two
grouped minima and two joins, the number of rounds grows with the logarithm of
the node count, and the result points every node at the smallest id of its
component.  Each round's edges are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.skew import join_per_key, salt
from marketlens.session import checkpoint_root

MAX_ROUNDS = 64


def _salts(neighbour: str, joined: Column) -> Column:
    """Bits of the salts that a node's ``joined`` neighbours are dealt to."""
    return F.bit_or(F.when(joined, F.call_function("shiftleft", F.lit(1), salt(neighbour)))).alias("filled")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest id of its neighbourhood."""
    larger = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    both = larger.unionByName(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), _salts("v", F.col("v") > F.col("u")))
    return (join_per_key(larger, mins, "u", "v", filled="filled")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"), _salts("dst", F.lit(True)))
    # The edge to the smallest neighbour stays, and each other one now starts at the neighbour.
    start = F.when(F.col("dst") == F.col("m"), F.col("src")).otherwise(F.col("dst"))
    return join_per_key(edges, mins, "src", "dst", filled="filled").select(start.alias("src"), F.col("m").alias("dst")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, root)`` for every node that has an edge; ``root`` is its component's smallest id.

    ``edges`` has columns ``src`` and ``dst`` in any order.  The iteration ends
    when a round leaves the edges as they were, which is when every node points
    at one root and no root points further.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    current = current.checkpoint(eager=True)
    before = _signature(current)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        large = _large_star(current).persist()  # it is read twice
        current = _small_star(large).checkpoint(eager=True)
        large.unpersist()
        after = _signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(roots)

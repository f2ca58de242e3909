"""Links between members that share a bucket, found without a task that holds a whole hot bucket.

Members of a bucket are dealt into parts of bounded size, and each pair of parts
is compared in a group of its own.  A group returns links that connect what its
close pairs connect (at most one per member), never all of its pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket that one part holds on average.
PART_SIZE = 1000


def part_pairs(members: DataFrame, sizes: DataFrame, bucket: str, member: str,
               part_size: int = PART_SIZE) -> DataFrame:
    """``members`` with columns ``_low`` and ``_high``: the pairs of parts that a row takes part in.

    ``sizes`` has one row per bucket with its number of members ``n``; members of
    other buckets go.  Rows that share a bucket meet in at least one pair.
    """
    parts = F.ceil(F.col("n") / F.lit(part_size)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    return (members.join(sizes.withColumn("_parts", parts).drop("n"), bucket)
            .withColumn("_part", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("_low", F.least("_part", "_other")).withColumn("_high", F.greatest("_part", "_other"))
            .drop("_parts", "_part", "_other"))


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``left``-``right`` connect it to."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label

"""Result tables kept current by streaming micro-batches.

A micro-batch writes the whole new state of a small result table as a version
folder ``v=<batch id>-<attempt>``; ``_SUCCESS`` marks it committed.  A batch
that Spark replays after a restart finds its version committed and does
nothing, so every batch is applied exactly once even though ``foreachBatch``
itself is at-least-once.  Readers take the newest committed version.

Finding it lists the folder once and checks markers from the newest version
down, so the cost of a batch does not grow with the number of batches.  A
table removes the versions it wrote itself earlier in the same run once
:data:`KEEP_VERSIONS` newer ones exist; versions left by earlier runs stay
for the owner's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import committed


#: Versions a table keeps of those it wrote in the current run: the newest
#: one and the one before, which a reader may still be scanning.
KEEP_VERSIONS = 2


def _batch_tag(batch_id: int) -> str:
    return f"v={batch_id:012d}"


class ResultTable:
    """A versioned table with a fixed schema, updated once per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    def _names(self) -> list[str]:
        return sorted(n for n in committed.list_children(self.spark, self.folder) if n.startswith("v="))

    def _is_complete(self, name: str) -> bool:
        return committed.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def is_committed(self, batch_id: int) -> bool:
        tag = _batch_tag(batch_id)
        return any(self._is_complete(n) for n in self._names() if n.split("-")[0] == tag)

    def current(self) -> DataFrame:
        for name in reversed(self._names()):
            if self._is_complete(name):
                return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")
        return self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/{_batch_tag(batch_id)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        while len(self._written) > KEEP_VERSIONS:
            committed.remove_own(self.spark, self._written.pop(0))


def add_into(current: DataFrame, delta: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Add the ``sums`` columns of ``delta`` into ``current`` per key (NULL keys equal)."""
    both = current.select(*keys, *sums).unionByName(delta.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(c).cast(current.schema[c].dataType).alias(c) for c in sums])


def replace_keys(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` replace the rows of ``current`` with the same key."""
    cond = [current[k].eqNullSafe(changed[k]) for k in keys]
    kept = current.join(changed.select(*keys), cond, "left_anti")
    return kept.unionByName(changed.select(*current.columns))

"""Keeping a stored table current from exports that send a row again whenever it changes.

Every row has a version number that rises with each change.  A merge writes the
whole table as a new version folder, which readers see once it is complete (see
:mod:`marketlens.sources.committed`); a merge that stops midway leaves the table as
it was.  The highest version of a row wins whatever the order of arrival, so
batches may come late, twice or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import committed

VERSION = "version"


def newest_versions(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: all values, nulls too, of its highest version.

    Should two rows share key and version, the one whose values sort last wins, so that the order of rows never matters.
    """
    values = [c for c in rows.columns if c not in (key, VERSION)]
    return rows.groupBy(key).agg(F.max(F.struct(VERSION, *values)).alias("_newest")).select(key, "_newest.*").select(*rows.columns)


def merge_batch(spark: SparkSession, table_folder: str, batch: DataFrame, key: str) -> str:
    """Merge ``batch`` into the table stored in ``table_folder``; return the new version's path.

    Rows without a key are left out.  One full join finds stored rows, changed ones and new ones, so the stored table is read once.
    """
    changes = newest_versions(batch.where(F.col(key).isNotNull()), key)
    path = committed.latest_version(spark, table_folder)
    if path is None:
        return committed.write_version(changes, table_folder)
    stored = spark.read.parquet(path)
    values = [VERSION, *[c for c in stored.columns if c not in (key, VERSION)]]
    ours, theirs = (rows.select(key, F.struct(*values).alias(name)) for rows, name in ((stored, "_stored"), (changes, "_change")))
    merged = ours.join(theirs, key, "full").select(key, F.greatest("_stored", "_change").alias("_kept"))
    return committed.write_version(merged.select(key, "_kept.*").select(*stored.columns), table_folder)


def stored_rows(spark: SparkSession, table_folder: str) -> DataFrame:
    """The table as of its newest complete merge, without version numbers."""
    return committed.read_latest(spark, table_folder).drop(VERSION)

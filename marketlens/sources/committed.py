"""Folders whose contents appear all at once.

A job that replaces a table writes each run into a fresh version folder
``<table>/run=<run id>``.  Spark's file committer writes ``_SUCCESS`` only
after every task has committed, so a version without it is an unfinished
attempt.  Readers take the newest version with ``_SUCCESS``; a rerun therefore
replaces the table atomically and never exposes partial output.  Old versions
stay in place for the owner's retention policy; the only deletion here,
:func:`remove_own`, is for versions a caller wrote itself in the same run.

Folder moves and existence checks use the Hadoop FileSystem of the session,
so the same code works on HDFS, object stores with a committer, and local
disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder the caller wrote itself earlier in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target``; False if ``target`` already exists."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (create fails if it already exists)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole under ``path``, or leave the one that is there."""
    draft = f"{path}.{uuid.uuid4().hex[:8]}"
    write_text(spark, draft, text)
    rename(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_run_id() -> str:
    """Sortable id: UTC time to the millisecond, then a random suffix."""
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, table_folder: str, run_id: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table_folder``; return the version path."""
    run_id = run_id or new_run_id()
    path = f"{table_folder.rstrip('/')}/run={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_folder: str) -> str | None:
    """Path of the newest committed version, or None."""
    versions = [name for name in list_children(spark, table_folder) if name.startswith("run=")]
    for name in reversed(versions):
        path = f"{table_folder.rstrip('/')}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_latest(spark: SparkSession, table_folder: str) -> DataFrame:
    path = latest_version(spark, table_folder)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_folder}")
    return spark.read.parquet(path)

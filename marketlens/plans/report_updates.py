"""Keeping the stored reports current as new rows are delivered, with a record of what each delivery changed."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.catalog import attach_categories
from marketlens.operators.customers import attach_buyers
from marketlens.plans import jobs
from marketlens.plans.report_run import REPORTS
from marketlens.sources import committed, deliveries
from marketlens.sources.tables import Tables

#: Decimal places to which fractions must agree for two rows to be the same.
PLACES = 6


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``after``, and how many ``rows_added`` and ``rows_removed`` lead there from ``before``.

    Rows are the same if all their columns are, null being equal to null.  Rows that repeat count one by one.
    """
    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*[F.round(c, PLACES).alias(c) if kind in ("double", "float") else F.col(c) for c, kind in rows.dtypes],
                           F.lit(sign).alias("_sign"))

    both = counted(after, 1) if before is None else counted(after, 1).unionByName(counted(before, -1))
    rows = both.groupBy(after.columns).agg(F.sum("_sign").alias("_more"), F.count_if(F.col("_sign") > 0).alias("_now"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return rows.agg(total(F.col("_now")).alias("row_count"), total(F.greatest("_more", F.lit(0))).alias("rows_added"),
                    total(F.greatest(-F.col("_more"), F.lit(0))).alias("rows_removed"))


@contextmanager
def tables_by_order(spark: SparkSession, folder: str) -> Iterator[Tables]:
    """The tables of ``folder``, with orders, their lines and payments kept on the executors' disks, dealt out by order.

    Most reports join these.  Rows of an order lie in the same partition of each, so
    no report has to move them again.  Orders bring their customers along, and lines their categories.
    """
    t, partitions = Tables(spark, folder), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = {"shop_orders": attach_buyers(t.orders, t.customers), "order_items": attach_categories(t.items, t.products, t.translation),
            "order_payments": t.payments}
    kept = {name: table.repartition(partitions, "order_id").persist(StorageLevel.DISK_ONLY) for name, table in rows.items()}
    try:
        yield Tables(spark, t, kept)
    finally:
        for table in kept.values():
            table.unpersist()


def add_delivery(spark: SparkSession, root: str, delivery: str, rows: dict[str, DataFrame],
                 reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Add ``rows``, by table, to ``<root>/tables`` and renew ``<root>/reports``; a row per report tells what changed.

    The first delivery must bring all tables that the reports read.  Each report is replaced by a complete new version,
    so readers never see half of one.  If an update stops midway, send the delivery again: its rows aren't added twice,
    and changes are counted from the reports as they were before it.  A finished delivery that comes again changes
    nothing and returns the same rows as the first time.
    """
    root = root.rstrip("/")
    tables, record = f"{root}/tables", f"{root}/_changes/{delivery}.json"
    if not committed.exists(spark, record):
        stored = {r: committed.latest_version(spark, f"{root}/reports/{r}") for r in reports}
        deliveries.add(spark, tables, delivery, rows, stored)
        last = deliveries.state(spark, tables)
        before = last["notes"] if last["deliveries"][-1] == delivery else stored
        parts = []
        with tables_by_order(spark, tables) as current:
            for report in reports:
                path = committed.write_version(getattr(jobs, report)(spark, current), f"{root}/reports/{report}")
                old = before.get(report) and spark.read.parquet(before[report])
                parts.append(changed_rows(old, spark.read.parquet(path)).select(F.lit(report).alias("report"), "*"))
        changes = [tuple(r) for r in reduce(DataFrame.unionByName, parts).collect()]
        committed.publish_text(spark, record, json.dumps(changes))
    rows_of = [(delivery, *change) for change in json.loads(committed.read_text(spark, record))]
    return spark.createDataFrame(rows_of, "delivery string, report string, row_count bigint, rows_added bigint, rows_removed bigint")

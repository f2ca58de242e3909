"""Streaming jobs of ``(spark, folder)``.

Each job streams the files named ``<table>*.parquet`` in ``folder`` (new
files dropped there are picked up by later runs), runs until everything
available is processed, and returns the current result.  Output and
checkpoint folders live under a fresh folder of the session's checkpoint
root unless ``out_dir`` is given; running again with the same ``out_dir``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import work_folder
from marketlens.sources.tables import Tables
from marketlens.streaming import jobs as streaming


def arriving(folder: str, table: str) -> str:
    """Glob of the arriving files of ``table`` in ``folder``."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_folder(spark, name)


def stream_ingest_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_ingest_orders", out_dir)
    streaming.ingest_orders(spark, arriving(folder, "shop_orders"), f"{out}/orders", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/orders")


def stream_order_funnel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_order_funnel", out_dir)
    streaming.order_funnel(spark, arriving(folder, "shop_orders"), f"{out}/result", f"{out}/_checkpoint")
    return streaming.funnel_rows(spark, f"{out}/result")


def stream_monthly_revenue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_monthly_revenue", out_dir)
    streaming.monthly_revenue(spark, arriving(folder, "order_payments"), arriving(folder, "shop_orders"),
                              f"{out}/result", f"{out}/_checkpoint")
    return streaming.result_rows(spark, f"{out}/result", streaming.MONTHLY_SCHEMA)


def stream_payment_methods(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_payment_methods", out_dir)
    streaming.payment_methods(spark, arriving(folder, "order_payments"), arriving(folder, "shop_orders"),
                              f"{out}/result", f"{out}/_checkpoint")
    return streaming.payment_method_rows(spark, f"{out}/result")


def stream_review_spam_watch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_review_spam_watch", out_dir)
    t = Tables(spark, folder)
    streaming.review_spam_watch(spark, arriving(folder, "order_reviews"), t.orders, t.customers,
                                f"{out}/result", f"{out}/_checkpoint")
    return streaming.spam_watch_rows(spark, f"{out}/result")


def stream_dedup_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_dedup_reviews", out_dir)
    streaming.dedup_reviews(spark, arriving(folder, "order_reviews"), f"{out}/reviews", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/reviews")


def stream_late_delivery_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_late_delivery_alerts", out_dir)
    streaming.late_delivery_alerts(spark, arriving(folder, "shop_orders"), f"{out}/alerts",
                                   f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/alerts")


def stream_category_weekly_revenue(spark: SparkSession, folder: str,
                                   out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_category_weekly_revenue", out_dir)
    t = Tables(spark, folder)
    streaming.category_weekly_revenue(spark, arriving(folder, "order_items"), t.orders, t.products,
                                      t.translation, f"{out}/result", f"{out}/_checkpoint")
    return streaming.result_rows(spark, f"{out}/result", streaming.WEEKLY_SCHEMA)

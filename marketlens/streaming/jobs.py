"""Structured Streaming jobs over arriving table files.

Sources are folders (or glob patterns) of Parquet files that keep arriving;
each is read as a stream with its declared schema.  Every query keeps its
progress in a checkpoint folder, so a stop and restart resumes where it left
off without losing or repeating rows.  No query uses a watermark: the tables
carry rows that arrive long after their time neighbours, and none may be
dropped for lateness, so de-duplication and join state is kept for all keys
(a RocksDB state store is recommended at scale).

Append-only outputs use the Parquet file sink, which commits each batch
exactly once.  Aggregated outputs are small result tables updated from
``foreachBatch`` (see :mod:`marketlens.streaming.results`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    APPROVED,
    CANCELED_STATUS,
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    UNAVAILABLE_STATUS,
    exact_mean,
    is_delivered,
    month_label,
    sunday_week_label,
    valid_timeline,
    whole_hours,
)
from marketlens.operators.catalog import product_categories
from marketlens.operators.fulfilment import FUNNEL_STAGES
from marketlens.sources import committed
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.results import ResultTable, add_into, replace_keys

MONEY_SUM = "decimal(22,2)"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files under ``path`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _once_per_batch(apply, table: ResultTable):
    """Run ``apply`` on a cached micro-batch, so its plan (and any state update) runs once.

    After a crash Spark may repeat a batch whose result ``table`` already holds.
    Such a batch still runs whole, so that its state is stored too; only the
    result isn't written again.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Append-only outputs ---------------------------------------------------------

def ingest_orders(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append arriving order rows, unchanged, to the typed table ``out_dir``."""
    stream = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    return _run(stream.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


def dedup_reviews(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Write the distinct review rows of the whole stream to ``out_dir``.

    Whole-row equality, NULL equal to NULL; a repeat arriving any time later
    is still removed because the de-duplication state keeps every row seen.
    """
    stream = read_stream(spark, source, "order_reviews", max_files_per_trigger).dropDuplicates()
    return _run(stream.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


def late_delivery_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """One alert per valid delivered order that reached the customer after its estimate."""
    stream = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    late = (stream.where(valid_timeline() & is_delivered() & F.col(DELIVERED).isNotNull()
                         & F.col(ESTIMATED).isNotNull() & (F.col(DELIVERED) > F.col(ESTIMATED)))
            .dropDuplicates(["order_id"])
            .select("order_id",
                    F.datediff(DELIVERED, ESTIMATED).alias("days_late"),
                    whole_hours(ESTIMATED, DELIVERED).cast("long").alias("hours_late")))
    return _run(late.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


# Result tables -----------------------------------------------------------------

FUNNEL_SCHEMA = "s1 bigint, s2 bigint, s3 bigint, s4 bigint"


def order_funnel(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the four funnel counts of valid orders current in the result table ``out_dir``."""
    table = ResultTable(spark, out_dir, FUNNEL_SCHEMA)
    stream = (read_stream(spark, source, "shop_orders", max_files_per_trigger)
              .where(valid_timeline()).dropDuplicates(["order_id"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = batch.agg(F.count(F.lit(1)).alias("s1"),
                          F.count_if(F.col(APPROVED).isNotNull()).alias("s2"),
                          F.count_if(F.col("order_delivered_carrier_date").isNotNull()).alias("s3"),
                          F.count_if(is_delivered()).alias("s4"))
        cur = table.current().withColumn("_k", F.lit(1))
        table.commit(add_into(cur, delta.withColumn("_k", F.lit(1)), ["_k"], ["s1", "s2", "s3", "s4"])
                     .drop("_k"), batch_id)

    return _run(stream.writeStream.foreachBatch(_once_per_batch(apply, table)), checkpoint, available_now)


def funnel_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four funnel rows from the current counts."""
    counts = ResultTable(spark, out_dir, FUNNEL_SCHEMA).current()
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                          for c in ("s1", "s2", "s3", "s4")])
    rows = ", ".join(f"'{stage}', s{i}" for i, stage in enumerate(FUNNEL_STAGES, 1))
    return totals.select(F.expr(f"stack(4, {rows}) AS (funnel_stage, num_orders)")).orderBy("funnel_stage")


MONTHLY_SCHEMA = "sales_month string, total_revenue decimal(22,2)"


def monthly_revenue(spark: SparkSession, payments_source: str, orders_source: str, out_dir: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Keep payment revenue per purchase month current as payments and orders arrive.

    Payments and orders are joined stream to stream, so an order arriving
    before or after its payments both count; each month's total is upserted
    into the result table ``out_dir``.
    """
    table = ResultTable(spark, out_dir, MONTHLY_SCHEMA)
    payments = read_stream(spark, payments_source, "order_payments", max_files_per_trigger)
    orders = (read_stream(spark, orders_source, "shop_orders", max_files_per_trigger)
              .where(valid_timeline() & is_delivered())
              .select(F.col("order_id").alias("_order_id"), month_label(PURCHASED).alias("sales_month")))
    joined = payments.join(orders, payments["order_id"] == orders["_order_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("sales_month").agg(
            F.sum("payment_value").cast(MONEY_SUM).alias("total_revenue"))
        table.commit(add_into(table.current(), delta, ["sales_month"], ["total_revenue"]), batch_id)

    return _run(joined.writeStream.foreachBatch(_once_per_batch(apply, table)), checkpoint, available_now)


PAYMENT_SUMS_SCHEMA = ("payment_type string, number_of_orders bigint, total_payment_value decimal(22,2), "
                       "n_value bigint, inst bigint, n_inst bigint, hours bigint, n_hours bigint")


def payment_methods(spark: SparkSession, payments_source: str, orders_source: str, out_dir: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None,
                    exclude: tuple[str, ...] = (UNAVAILABLE_STATUS, CANCELED_STATUS)):
    """Keep per-payment-type usage and value current as payments stream in.

    Sums and counts are additive.  The distinct order count stays exact
    through Structured Streaming's own de-duplication: a second branch of the
    query keeps each (type, order) pair only the first time it appears, with
    the pairs seen so far in the state store rather than in a table rewritten
    every batch.  Both branches reach one ``foreachBatch``, so one micro-batch
    id covers the sums and the new pairs.
    """
    sums = ResultTable(spark, f"{out_dir}/sums", PAYMENT_SUMS_SCHEMA)
    payments = read_stream(spark, payments_source, "order_payments", max_files_per_trigger)
    orders = (read_stream(spark, orders_source, "shop_orders", max_files_per_trigger)
              .where(valid_timeline() & F.col("order_status").isNotNull()
                     & ~F.col("order_status").isin(*exclude))
              .select(F.col("order_id").alias("_order_id"),
                      whole_hours(PURCHASED, APPROVED).alias("_hours")))
    joined = payments.join(orders, payments["order_id"] == orders["_order_id"])
    valued = joined.select("payment_type", "payment_value", "payment_installments", "_hours",
                           F.lit(0).alias("_new_pair"))
    first_pairs = (joined.select("payment_type", "order_id").dropDuplicates(["payment_type", "order_id"])
                   .select("payment_type", F.lit(None).cast("decimal(12,2)").alias("payment_value"),
                           F.lit(None).cast("int").alias("payment_installments"),
                           F.lit(None).cast("long").alias("_hours"), F.lit(1).alias("_new_pair")))
    stream = valued.unionByName(first_pairs)

    def apply(batch: DataFrame, batch_id: int) -> None:
        value_row = F.col("_new_pair") == 0
        delta = (batch.groupBy("payment_type")
                 .agg(F.sum("_new_pair").cast("long").alias("number_of_orders"),
                      F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_value"),
                      F.count("payment_value").alias("n_value"),
                      F.sum("payment_installments").cast("long").alias("inst"),
                      F.count_if(value_row & F.col("payment_installments").isNotNull()).alias("n_inst"),
                      F.sum("_hours").cast("long").alias("hours"),
                      F.count_if(value_row & F.col("_hours").isNotNull()).alias("n_hours")))
        sums.commit(add_into(sums.current(), delta, ["payment_type"],
                             ["number_of_orders", "total_payment_value", "n_value", "inst", "n_inst",
                              "hours", "n_hours"]), batch_id)

    return _run(stream.writeStream.foreachBatch(_once_per_batch(apply, sums)), checkpoint, available_now)


def payment_method_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    c = F.col
    return (ResultTable(spark, f"{out_dir}/sums", PAYMENT_SUMS_SCHEMA).current()
            .select("payment_type", "number_of_orders", "total_payment_value",
                    exact_mean(c("total_payment_value"), c("n_value")).alias("average_payment_value"),
                    exact_mean(c("inst"), c("n_inst")).alias("average_installments"),
                    exact_mean(c("hours"), c("n_hours")).alias("avg_approval_time_hours"))
            .orderBy(c("number_of_orders").desc(), c("payment_type").asc()))


SPAM_SCHEMA = "customer_unique_id string, num_five_star_reviews bigint, comment_bytes bigint"


def review_spam_watch(spark: SparkSession, reviews_source: str, orders: DataFrame, customers: DataFrame,
                      out_dir: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, reviews_over: int = 2,
                      length_under: int = 20):
    """Flag persons whose short five-star reviews cross the thresholds, as reviews arrive.

    A streaming aggregation keeps each person's review count and comment
    bytes in its state; every batch brings the changed persons' totals.  The
    result table ``<out_dir>/flagged`` holds only the persons currently over
    the thresholds, so each batch rewrites the flagged few rather than every
    reviewer: the changed persons replace their old rows and those no longer
    flagged drop out.  Persons newly crossing the thresholds are appended to
    ``<out_dir>/alerts``.
    """
    persons = ResultTable(spark, f"{out_dir}/flagged", SPAM_SCHEMA)
    owners = (orders.where(valid_timeline()).select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("order_id", "customer_unique_id"))
    rated = (read_stream(spark, reviews_source, "order_reviews", max_files_per_trigger)
             .where((F.col("review_score") == 5) & F.col("review_comment_message").isNotNull())
             .select("order_id", F.octet_length("review_comment_message").alias("bytes")))
    totals = (rated.join(owners, "order_id")
              .groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("num_five_star_reviews"),
                   F.sum("bytes").cast("long").alias("comment_bytes")))

    def flagged(df: DataFrame) -> DataFrame:
        n, b = F.col("num_five_star_reviews"), F.col("comment_bytes")
        return df.where((n > reviews_over) & (b < F.lit(length_under) * n))

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = persons.current()
        newly = flagged(batch).join(flagged(before).select("customer_unique_id"), "customer_unique_id",
                                    "left_anti")
        alert_path = f"{out_dir}/alerts/batch={batch_id:012d}"
        if not committed.exists(spark, f"{alert_path}/_SUCCESS"):
            newly.withColumn("alert_batch", F.lit(batch_id)).write.mode("overwrite").parquet(alert_path)
        persons.commit(flagged(replace_keys(before, batch, ["customer_unique_id"])), batch_id)

    query = _run(totals.writeStream.outputMode("update").foreachBatch(_once_per_batch(apply, persons)), checkpoint, available_now)
    return query


def spam_watch_rows(spark: SparkSession, out_dir: str, reviews_over: int = 2,
                    length_under: int = 20) -> DataFrame:
    n, b = F.col("num_five_star_reviews"), F.col("comment_bytes")
    return (ResultTable(spark, f"{out_dir}/flagged", SPAM_SCHEMA).current()
            .where((n > reviews_over) & (b < F.lit(length_under) * n))
            .select("customer_unique_id", "num_five_star_reviews",
                    exact_mean(b, n).alias("avg_comment_length")))


WEEKLY_SCHEMA = "category string, sales_week string, weekly_revenue decimal(22,2)"


def category_weekly_revenue(spark: SparkSession, items_source: str, orders: DataFrame,
                            products: DataFrame, translation: DataFrame, out_dir: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Keep weekly item revenue of every English category current as lines arrive."""
    table = ResultTable(spark, out_dir, WEEKLY_SCHEMA)
    delivered = (orders.where(valid_timeline() & is_delivered())
                 .select("order_id", sunday_week_label(PURCHASED).alias("sales_week")))
    cats = product_categories(products, translation)
    lines = (read_stream(spark, items_source, "order_items", max_files_per_trigger)
             .select("order_id", "product_id", "price")
             .join(delivered, "order_id").join(cats, "product_id"))
    weekly = (lines.groupBy("category", "sales_week")
              .agg(F.sum("price").cast(MONEY_SUM).alias("weekly_revenue")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.commit(replace_keys(table.current(), batch, ["category", "sales_week"]), batch_id)

    return _run(weekly.writeStream.outputMode("update").foreachBatch(_once_per_batch(apply, table)), checkpoint, available_now)


def result_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return ResultTable(spark, out_dir, schema).current()


# Reference SQL (DuckDB) for the final state of each stream once drained: the
# streamed result must equal the batch answer over the same rows.

_VALID = ("(o.order_purchase_timestamp < o.order_delivered_customer_date "
          "OR o.order_delivered_customer_date IS NULL)")

INGESTED_ORDERS_SQL = "SELECT * FROM shop_orders"

DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM order_reviews"

LATE_DELIVERY_ALERTS_SQL = f"""
SELECT o.order_id,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days_late,
       date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS hours_late
FROM shop_orders o
WHERE o.order_status = 'delivered' AND {_VALID}
  AND o.order_delivered_customer_date > o.order_estimated_delivery_date
"""

ALL_CATEGORY_WEEKLY_REVENUE_SQL = f"""
SELECT t.product_category_name_english AS category,
       strftime(o.order_purchase_timestamp, '%Y-%U') AS sales_week, sum(oi.price) AS weekly_revenue
FROM order_items oi
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN products p ON oi.product_id = p.product_id
JOIN product_category_name_translation t ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
WHERE o.order_status = 'delivered' AND {_VALID}
GROUP BY 1, 2
"""

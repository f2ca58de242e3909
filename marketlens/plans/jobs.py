"""Jobs of ``(spark, folder)``: load the tables of a table folder and run one analysis.

``folder`` holds one Parquet dataset per table (``shop_orders.parquet``,
``customers.parquet`` and so on).  Every job returns a lazy DataFrame; jobs
whose purpose is to store a table write it under a fresh folder of the
session's checkpoint root (or the ``out_dir`` they are given) and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import valid_timeline
from marketlens.operators import (
    bundles,
    catalog,
    cleaning,
    customers,
    expected_revenue,
    fulfilment,
    journeys,
    levels,
    migration,
    places,
    quality,
    reviews,
    revenue,
    sketches,
)
from marketlens.sources import committed
from marketlens.sources.ingest import ingest_tables
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.sources.tables import Tables, table_path
from marketlens.session import work_folder


# Cleaning ------------------------------------------------------------------

def impute_category(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the products table with missing categories named 'unknown'."""
    t = Tables(spark, folder)
    out = out_dir or work_folder(spark, "impute_category")
    path = committed.write_version(cleaning.impute_category(t.products), f"{out}/products")
    return spark.read.parquet(path)


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order ids, published as the temporary view ``valid_orders``."""
    return cleaning.publish(cleaning.valid_orders(Tables(spark, folder).orders), "valid_orders")


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Zip-prefix centroids, published as the temporary view ``geolocation_cleaned``."""
    return cleaning.publish(cleaning.zip_centroids(Tables(spark, folder).geolocation),
                            "geolocation_cleaned")


def geolocation_outlier_quarantine(spark: SparkSession, folder: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write in-box samples as the cleaned table and return the quarantined outliers."""
    kept, outliers = cleaning.split_geolocation_outliers(Tables(spark, folder).geolocation)
    out = out_dir or work_folder(spark, "geolocation_outlier_quarantine")
    run_id = committed.new_run_id()
    committed.write_version(kept, f"{out}/geolocation", run_id)
    path = committed.write_version(outliers, f"{out}/_quarantine/geolocation", run_id)
    return spark.read.parquet(path)


def clean_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_zip_centroids(Tables(spark, folder).geolocation)


def dedupe_source_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four tables that carry exact repeats without them; return row counts."""
    t = Tables(spark, folder)
    out = out_dir or work_folder(spark, "dedupe_source_rows")
    run_id = committed.new_run_id()
    rows = []
    for name in ("order_items", "order_payments", "order_reviews", "geolocation"):
        source = getattr(t, name)
        path = committed.write_version(quality.dedupe(source), f"{out}/{name}", run_id)
        rows.append((name, source.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def ingest_marketplace_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the nine raw tables of ``folder`` into typed tables with a quarantine."""
    out = out_dir or work_folder(spark, "ingest_marketplace_tables")
    return ingest_tables(spark, {name: table_path(folder, name) for name in TABLE_NAMES}, out)


def clean_marketplace_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned copies of the nine tables; return what changed, per table.

    Formats are standardised, then rows that are now equal collapse to one, then
    impossible orders and the lines, payments and reviews without a possible
    order go to ``<out_dir>/_quarantine``.  ``out_dir`` is a table folder that
    every job can read.
    """
    t, run_id = Tables(spark, folder), committed.new_run_id()
    out = out_dir or work_folder(spark, "clean_marketplace_tables")
    rows, possible = [], None
    for name in sorted(TABLE_NAMES, key=lambda n: n != "shop_orders"):  # the others need the orders kept
        source, formats = getattr(t, name), cleaning.standard_formats(name)
        changed = sum((F.count_if(~new.eqNullSafe(F.col(c))) for c, new in formats.items()), F.lit(0))
        rows_in, values_changed = source.agg(F.count(F.lit(1)), changed).first()
        clean = source.withColumns(formats).distinct()
        if name == "shop_orders":
            kept, aside = clean.where(valid_timeline()), clean.where(~valid_timeline())
        elif "order_id" in clean.columns:
            kept, aside = (clean.join(possible, "order_id", how).select(*clean.columns) for how in ("left_semi", "left_anti"))
        else:
            kept, aside = clean, clean.where(F.lit(False))
        stored = spark.read.parquet(committed.write_version(kept, f"{out}/{name}", run_id))
        held = spark.read.parquet(committed.write_version(aside, f"{out}/_quarantine/{name}", run_id)).count()
        if name == "shop_orders":
            possible = stored.select("order_id")
        rows_out = stored.count()
        rows.append((name, rows_in, values_changed, rows_in - held - rows_out, held, rows_out))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, values_changed bigint, "
                                       "rows_repeated bigint, rows_quarantined bigint, rows_out bigint")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.data_quality_report(t.orders, t.customers, t.items, t.payments, t.reviews,
                                       t.products, t.geolocation)


# Customers -----------------------------------------------------------------

def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.rfm_metrics(t.orders, t.customers, t.payments)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(rfm_metrics(spark, folder))


def rfm_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores_approx(rfm_metrics(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(rfm_scores(spark, folder))


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_summary(rfm_segments(spark, folder))


def rfm_segments_best_high(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(customers.rfm_scores(rfm_metrics(spark, folder), best_is_high=True))


def rfm_summary_best_high(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_summary(rfm_segments_best_high(spark, folder))


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return migration.rfm_segment_migration(t.orders, t.customers, t.payments)


def repeat_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.repeat_purchase_cohorts(t.orders, t.customers)


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return journeys.time_to_second_order(t.orders, t.customers)


def suspicious_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.suspicious_reviewers(t.orders, t.customers, t.reviews)


def suspicious_reviewer_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.suspicious_reviewer_list(t.orders, t.customers, t.reviews)


def customer_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.customer_hotspots(t.orders, t.customers, t.payments, t.geolocation)


def zip_order_density(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.zip_order_density(t.orders, t.customers, t.payments, t.geolocation)


def approx_monthly_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sketches.approx_monthly_distinct_buyers(t.orders, t.customers)


def depot_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return places.depot_sites(t.orders, t.customers, t.geolocation)


# Fulfilment ----------------------------------------------------------------

def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.delivery_times(t.orders, t.customers, t.items, t.sellers)


def delivery_promise_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return places.delivery_promise_by_distance(t.orders, t.items, t.sellers, t.customers, t.geolocation)


def revenue_break_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return levels.revenue_break_points(t.orders, t.items, t.products, t.translation)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.delivery_performance(delivery_times(spark, folder))


def route_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.route_delivery_stats(delivery_times(spark, folder))


def delivery_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.delivery_delay_quantiles_approx(delivery_times(spark, folder))


def seller_sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.seller_sla_compliance(t.orders, t.items)


def review_score_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.review_score_by_delivery(t.orders, t.reviews)


def monthly_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.monthly_delivery_trend(Tables(spark, folder).orders)


def delivery_estimate_slack(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.delivery_estimate_slack(t.orders, t.customers)


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.late_delivery_causes(t.orders, t.customers)


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.order_funnel(Tables(spark, folder).orders)


def funnel_dropoff_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.funnel_dropoff_rates(Tables(spark, folder).orders)


def state_revenue_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.state_revenue_flows(t.orders, t.items, t.customers, t.sellers)


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fulfilment.freight_share_by_state(t.orders, t.items, t.customers)


# Revenue and payments ------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.monthly_revenue(t.orders, t.payments)


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.month_over_month(monthly_revenue(spark, folder))


def campaign_lift(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.campaign_lift(month_over_month(spark, folder))


def campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.campaign_roi(month_over_month(spark, folder))


def campaign_lift_expected(spark: SparkSession, folder: str, month: str = "2017-11") -> DataFrame:
    t = Tables(spark, folder)
    return expected_revenue.campaign_lift_expected(t.orders, t.payments, month)


def payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.payment_methods(t.orders, t.payments)


def installment_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.installment_profile(t.orders, t.payments)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.payment_reconciliation(t.items, t.payments)


def seller_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.seller_cohort_retention(t.orders, t.items)


# Catalog -------------------------------------------------------------------

def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.category_performance(t.orders, t.items, t.products, t.reviews, t.translation)


def category_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_leaderboard(category_performance(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.top_categories(t.items, t.products, t.translation)


def weekly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.weekly_category_revenue(t.orders, t.items, t.products, t.translation)


def category_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_lifecycle(weekly_category_revenue(spark, folder))


def category_lifecycle_phases(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_lifecycle_phases(category_lifecycle(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.product_pairs(t.orders, t.items)


def basket_category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.basket_category_pairs(t.orders, t.items, t.products, t.translation)


def category_pair_association(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.category_pair_association(t.orders, t.items, t.products, t.translation)


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.frequent_category_sets(t.orders, t.items, t.products, t.translation)


def category_review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.category_review_distribution(t.orders, t.items, t.products, t.translation,
                                                t.reviews)


def seller_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.seller_revenue_concentration(t.orders, t.items, t.products, t.translation)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.product_recommendations(t.orders, t.items)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.category_demand_forecast(t.orders, t.items, t.products, t.translation)


def category_sequences(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return journeys.category_sequences(t.orders, t.customers, t.items, t.products, t.translation)


def product_bundle_components(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bundles.product_bundle_components(t.orders, t.items)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(Tables(spark, folder).items)


# Reviews and sellers -------------------------------------------------------

def review_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_id_conflicts(Tables(spark, folder).reviews)


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_response_times(Tables(spark, folder).reviews)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reviews.seller_scorecard(t.orders, t.items, t.reviews)


def seller_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reviews.seller_review_trend(t.orders, t.items, t.reviews)


def review_text_keywords(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reviews.review_text_keywords(t.orders, t.items, t.products, t.translation, t.reviews)


# Models --------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import models
    return models.customer_kmeans_segments(rfm_metrics(spark, folder))


def customer_repeat_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import models
    t = Tables(spark, folder)
    return models.customer_repeat_propensity(t.orders, t.customers, t.payments)


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import models
    t = Tables(spark, folder)
    return models.late_delivery_classifier(t.orders, t.customers, t.items, t.sellers, t.products)


def review_score_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import models
    t = Tables(spark, folder)
    return models.review_score_classifier(t.orders, t.items, t.reviews, t.sellers, t.customers,
                                          t.products)


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import models
    t = Tables(spark, folder)
    return models.hotspot_clusters(t.orders, t.customers, t.geolocation)


# Facts and reference data ------------------------------------------------------

def order_line_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the order-line fact table partitioned by purchase month; return its rows."""
    from marketlens.operators import facts
    t = Tables(spark, folder)
    out = out_dir or work_folder(spark, "order_line_facts")
    table = facts.order_line_facts(t.orders, t.items, t.customers, t.sellers, t.products, t.translation)
    # Gather each month's rows in few tasks, so that a month has few files; large months are split.
    table = table.hint("rebalance", "purchase_month")
    path = committed.write_version(table, f"{out}/order_line_facts", partition_by=["purchase_month"])
    return spark.read.parquet(path).select(*facts.FACT_COLUMNS)


def city_name_standardization(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.operators import facts
    t = Tables(spark, folder)
    return facts.city_name_standardization(t.customers, t.sellers, t.geolocation)

"""Hand-worked cases on small tables built here, including the odd rows the real data has."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import rounded_mean, sunday_week_label, valid_timeline
from marketlens.operators import catalog, cleaning
from marketlens.sources.schemas import SCHEMAS

D = dt.datetime


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; missing trailing fields are NULL."""
    schema = SCHEMAS[name]
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def order(oid, cust, status="delivered", purchase=D(2018, 1, 1), approved=None, carrier=None,
          delivered=D(2018, 1, 5), estimated=D(2018, 1, 10)):
    return (oid, cust, status, purchase, approved, carrier, delivered, estimated)


def test_impute_category_is_idempotent_and_keeps_odd_names(spark):
    products = table(spark, "products", [("p1", None), ("p2", ""), ("p3", "toys"), ("p4", "TOYS "), ("p5", "  ")])
    once = cleaning.impute_category(products)
    twice = cleaning.impute_category(once)
    got = [r.product_category_name for r in once.orderBy("product_id").collect()]
    assert got == ["unknown", "", "toys", "TOYS ", "  "]
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.columns == products.columns


def test_valid_orders_timeline_rules(spark):
    def day(d):
        return D(2018, 1, d) if d else None

    cases = [(1, 5), (5, 5), (5, 1), (1, None), (None, 5), (None, None)]
    orders = table(spark, "shop_orders", [order(f"o{i}", "c", purchase=day(p), delivered=day(d))
                                          for i, (p, d) in enumerate(cases)])
    kept = sorted(r.order_id for r in cleaning.valid_orders(orders).collect())
    assert kept == ["o0", "o3", "o5"]


def test_zip_centroids_weigh_repeats_and_keep_prefix_strings(spark):
    geo = table(spark, "geolocation", [("01310", -10.0, -40.0), ("01310", -10.0, -40.0), ("01310", -13.0, -43.0),
                                       ("1310", 0.0, 0.0)])
    got = {r.geolocation_zip_code_prefix: (r.avg_lat, r.avg_lng) for r in cleaning.zip_centroids(geo).collect()}
    assert got == {"01310": (-11.0, -41.0), "1310": (0.0, 0.0)}


def test_category_performance_multiplies_lines_by_reviews(spark):
    orders = table(spark, "shop_orders", [order("o1", "c", status="canceled"), order("o2", "c")])
    items = table(spark, "order_items", [("o1", 1, "p1", "s", None, Decimal("10")),
                                         ("o1", 2, "p1", "s", None, Decimal("20")),
                                         ("o2", 1, "p1", "s", None, Decimal("99"))])
    reviews = table(spark, "order_reviews", [("r1", "o1", 1), ("r2", "o1", 3)])
    products = table(spark, "products", [("p1", "brinquedos")])
    translation = table(spark, "product_category_name_translation", [("brinquedos", "toys")])
    perf = catalog.category_performance(orders, items, products, reviews, translation, volume_over=0)
    assert [tuple(r) for r in perf.collect()] == [("toys", 1, Decimal("60.00"), 2.0, 4.0)]
    board = catalog.category_leaderboard(perf).collect()
    assert sorted(r.performance_type for r in board) == ["Best Performing", "Worst Performing"]


def test_basket_pairs_follow_product_order_and_multiply_repeats(spark):
    orders = table(spark, "shop_orders", [order("o1", "c")])
    items = table(spark, "order_items", [("o1", 1, "p1"), ("o1", 2, "p1"), ("o1", 3, "p2"), ("o1", 4, "p3")])
    products = table(spark, "products", [("p1", "x"), ("p2", "y"), ("p3", "x")])
    translation = table(spark, "product_category_name_translation", [("x", "X"), ("y", "Y")])
    got = {(r.category_a, r.category_b): r.pair_frequency
           for r in catalog.basket_category_pairs(orders, items, products, translation).collect()}
    assert got == {("X", "X"): 2, ("X", "Y"): 2, ("Y", "X"): 1}
    assert catalog.product_pairs(orders, items).count() == 5


def test_lifecycle_moving_average_counts_rows_not_weeks(spark):
    weekly = spark.createDataFrame([("X", f"2018-{w:02d}", Decimal(v)) for w, v in
                                    [(1, 10), (2, 20), (5, 30), (6, 40), (9, 50)]],
                                   "category string, sales_week string, weekly_revenue decimal(22,2)")
    got = [r.four_week_moving_avg for r in catalog.category_lifecycle(weekly).collect()]
    assert got == [10.0, 15.0, 20.0, 25.0, 35.0]


def test_top_categories_ignore_status_while_weeks_need_delivery(spark):
    orders = table(spark, "shop_orders", [order("o1", "c", status="canceled"), order("o2", "c")])
    items = table(spark, "order_items", [("o1", 1, "px", "s", None, Decimal("500")),
                                         ("o2", 1, "py", "s", None, Decimal("10"))])
    products = table(spark, "products", [("px", "x"), ("py", "y")])
    translation = table(spark, "product_category_name_translation", [("x", "X"), ("y", "Y")])
    assert catalog.weekly_category_revenue(orders, items, products, translation, top_n=1).count() == 0


def test_sunday_week_labels(spark):
    days = [dt.date(2016, 12, 31), dt.date(2017, 1, 1), dt.date(2017, 12, 31), dt.date(2018, 1, 1),
            dt.date(2018, 1, 7)]
    df = spark.createDataFrame([(D(d.year, d.month, d.day, 12),) for d in days], "t timestamp_ntz")
    got = [r.w for r in df.select(sunday_week_label("t").alias("w")).collect()]
    assert got == ["2016-52", "2017-01", "2017-53", "2018-00", "2018-01"]
    # The formula agrees with the C library's %U on every day of several years.
    all_days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(365 * 5)]
    df = spark.createDataFrame([(D(d.year, d.month, d.day),) for d in all_days], "t timestamp_ntz")
    labels = [r.w for r in df.select(sunday_week_label("t").alias("w")).collect()]
    assert labels == [d.strftime("%Y-%U") for d in all_days]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (2, 3), (-1, 2), (0, 5)], "n long, d long")
    got = [r.v for r in df.select(rounded_mean(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [1.01, -1.01, 0.67, -0.5, 0.0]
    money = spark.createDataFrame([(Decimal("0.05"), 2)], "n decimal(22,2), d long")
    assert money.select(rounded_mean(F.col("n"), F.col("d"), 2, scale=2).alias("v")).first().v == 0.03
    assert money.select(rounded_mean(F.col("n"), F.col("d"), 1, scale=2).alias("v")).first().v == 0.0


def test_validity_never_null(spark):
    df = spark.createDataFrame([(None, None), (None, D(2018, 1, 1))],
                               "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    assert [r.v for r in df.select(valid_timeline().alias("v")).collect()] == [True, False]

"""Late-delivery causes, recommendations, demand forecast, cleaned tables, lifecycle phases and city names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import catalog
from marketlens.plans import jobs
from marketlens.sources.tables import Tables
from tests.test_edge_cases import order, table

D = dt.datetime


def test_recommendations_rank_by_shared_orders_then_rarity(spark):
    baskets = {"o1": "abc", "o2": "aabd", "o3": "c", "o4": "e"}
    orders = table(spark, "shop_orders", [order(o, "x") for o in baskets])
    items = table(spark, "order_items", [(o, i, p) for o, ps in baskets.items() for i, p in enumerate(ps)])
    found = catalog.product_recommendations(orders, items, top_n=2).collect()
    assert sorted(tuple(r) for r in found if r.product_id in "ae") == [("a", 1, "b", 2, 1.0), ("a", 2, "d", 1, 0.5)]


def test_forecast_is_the_mean_of_the_weeks_before(spark):
    # One sale of i in the i-th week, the last of them on a Saturday; and one in the week that has just begun.
    days = [D(2018, 1, 6) + dt.timedelta(weeks=i) for i in range(14)]
    days.append(days[-1] + dt.timedelta(days=1))
    orders = table(spark, "shop_orders", [order(f"o{i}", "x", purchase=d, delivered=None) for i, d in enumerate(days)])
    items = table(spark, "order_items", [(f"o{i}", 1, "p", "s", None, Decimal(i)) for i in range(len(days))])
    products, names = table(spark, "products", [("p", "x")]), table(spark, "product_category_name_translation", [("x", "X")])
    found = sorted(tuple(r)[1:] for r in catalog.category_demand_forecast(orders, items, products, names).collect())
    first = dt.date(2018, 1, 6) + dt.timedelta(weeks=10, days=-6)
    assert found == [(first + dt.timedelta(weeks=i), Decimal(10 + i) if i < 4 else None, 5.5 if i < 4 else 9.5) for i in range(8)]


def test_cleaned_tables_add_up_and_stay_clean(spark, odd, scratch):
    first = {r.table_name: r for r in jobs.clean_marketplace_tables(spark, odd, f"{scratch}/once").collect()}
    assert len(first) == 9
    assert all(r.rows_in == r.rows_repeated + r.rows_quarantined + r.rows_out for r in first.values())
    assert first["shop_orders"].rows_out and first["products"].values_changed and first["order_items"].rows_repeated
    again = jobs.clean_marketplace_tables(spark, f"{scratch}/once", f"{scratch}/twice").collect()
    assert {r.table_name: tuple(r)[1:] for r in again} == {
        name: (r.rows_out, 0, 0, 0, r.rows_out) for name, r in first.items()}
    products = Tables(spark, f"{scratch}/once").products
    assert products.where("product_category_name is null or product_category_name != lower(trim(product_category_name))").count() == 0


def test_lifecycle_phases_compare_with_four_rows_earlier(spark):
    means = [10.0, 10.0, 10.0, 10.0, 12.0, 10.5, 8.0, 11.0]
    rows = [(f"2018-{i:02d}", "X", Decimal(1), m) for i, m in enumerate(means)]
    lifecycle = spark.createDataFrame(rows, "sales_week string, category string, weekly_revenue decimal(22,2), four_week_moving_avg double")
    phases = [r.phase for r in catalog.category_lifecycle_phases(lifecycle).collect()]
    assert phases == ["introduction"] * 4 + ["growth", "maturity", "decline", "maturity"]

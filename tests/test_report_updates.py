"""Reports that follow deliveries of new rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators import catalog
from marketlens.plans import jobs, report_updates
from marketlens.sources import committed
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.sources.tables import Tables
from tests.frames import assert_rows_match

REPORTS = ("order_funnel", "payment_methods")


def halves(spark, folder):
    t = Tables(spark, folder)
    late = F.xxhash64("order_id") % 2 == 0
    first = {name: getattr(t, name) for name in TABLE_NAMES} | {"shop_orders": t.orders.where(~late)}
    return first, {"shop_orders": t.orders.where(late)}


def stored(spark, root, report):
    return [tuple(r) for r in committed.read_latest(spark, f"{root}/reports/{report}").collect()]


def test_repeated_and_stopped_deliveries_change_nothing_twice(spark, sf001, scratch, monkeypatch):
    first, second = halves(spark, sf001)
    start = report_updates.add_delivery(spark, scratch, "a", first, REPORTS).collect()
    assert all(r.row_count == r.rows_added > 0 and r.rows_removed == 0 for r in start)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "payment_methods", stop)
        with pytest.raises(OSError):
            report_updates.add_delivery(spark, scratch, "b", second, REPORTS)
    once = report_updates.add_delivery(spark, scratch, "b", second, REPORTS).collect()
    assert report_updates.add_delivery(spark, scratch, "b", second, REPORTS).collect() == once
    assert report_updates.add_delivery(spark, scratch, "a", first, REPORTS).collect() == start
    for old, new in zip(start, once):
        assert new.row_count == old.row_count + new.rows_added - new.rows_removed and new.rows_added
        assert_rows_match(stored(spark, scratch, new.report), [tuple(r) for r in getattr(jobs, new.report)(spark, sf001).collect()])


@pytest.mark.parametrize("report", ["campaign_lift", "payment_methods", "customer_hotspots", "basket_category_pairs"])
def test_reports_do_not_move_orders_that_lie_together(spark, sf001, report):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")

    def moves(rows):
        rows.collect()  # the final plan is known after running it
        plan = rows._jdf.queryExecution().executedPlan().executedPlan().toString()
        return re.findall(r"hashpartitioning\(order_id#\d+, \d+\), ENSURE_REQUIREMENTS", plan)

    try:
        assert moves(getattr(jobs, report)(spark, sf001))
        with report_updates.tables_by_order(spark, sf001) as tables:
            assert not moves(getattr(jobs, report)(spark, tables))
    finally:
        spark.conf.set(limit, before)


def test_leaderboard_sums_up_the_categories_once(spark, sf001):
    with report_updates.tables_by_order(spark, sf001) as tables:
        rows = jobs.category_leaderboard(spark, tables)
        rows.collect()  # the final plan is known after running it
        plan = rows._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(category#\d+, \d+\)", plan)) == 1


def test_leaderboard_ranks_missing_figures_lowest(spark):
    rows = [("a", "5.00", 4.0), ("b", "5.00", None), ("c", None, 3.0), ("d", "7.00", 1.0), ("e", "5.00", 4.0), ("f", None, None), (None, "0.00", 2.0)]
    performance = spark.createDataFrame(rows, "category string, total_revenue string, avg_review_score double").withColumn("total_revenue", F.col("total_revenue").cast("decimal(22,2)"))
    found = [(r.performance_type, r.category) for r in catalog.category_leaderboard(performance, 4).collect()]
    assert found == [("Best Performing", c) for c in ("d", "a", "e", "b")] + [("Worst Performing", c) for c in ("f", "c", None, "b")]
    assert len(catalog.category_leaderboard(performance, 9).collect()) == 14 and not catalog.category_leaderboard(performance.limit(0)).collect()


def test_changed_rows_count_repeats_nulls_and_rounding(spark):
    frame = lambda rows: spark.createDataFrame(rows, "name string, x double")
    before = frame([("a", 1.0), ("a", 1.0), (None, None), ("b", 0.1 + 0.2), ("c", 2.0)])
    after = frame([("a", 1.0), (None, None), (None, None), ("b", 0.3), ("c", 2.1)])
    assert tuple(report_updates.changed_rows(before, after).first()) == (5, 2, 2)
    assert tuple(report_updates.changed_rows(None, after).first()) == (5, 5, 0)
    assert tuple(report_updates.changed_rows(before, after.limit(0)).first()) == (0, 0, 5)

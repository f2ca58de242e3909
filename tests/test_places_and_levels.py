"""Depots, delivery promises, segment migration, revenue levels and table merges against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.plans import jobs
from marketlens.sources import committed, merging


def km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param), request.getfixturevalue(f"duck_{request.param}")


DELIVERED = """order_status = 'delivered' AND (order_purchase_timestamp < order_delivered_customer_date OR order_delivered_customer_date IS NULL)"""
CENTROIDS = "SELECT geolocation_zip_code_prefix z, avg(geolocation_lat) lat, avg(geolocation_lng) lng FROM geolocation GROUP BY 1"


def test_depots_are_the_greedy_choice(spark, tables):
    folder, duck = tables
    rows = duck.execute(f"""SELECT z, lat, lng, count(*) FROM shop_orders JOIN customers USING (customer_id) JOIN ({CENTROIDS}) ON z = customer_zip_code_prefix
                            WHERE {DELIVERED} GROUP BY ALL""").fetchall()
    at, orders = {r[0]: r[1:3] for r in rows}, {r[0]: r[3] for r in rows}
    near = {a: {b for b in at if km(at[a], at[b]) <= 100} for a in at}
    left, expected = set(at), []
    while left and len(expected) < 10:
        added, site = min((-sum(orders[p] for p in near[s] & left), s) for s in at)
        left -= near[site]
        expected.append((len(expected) + 1, site, -added, 1 - sum(orders[p] for p in left) / sum(orders.values())))
    found = [(r.position, r.customer_zip_code_prefix, r.orders_added, r.covered_share) for r in jobs.depot_sites(spark, folder).collect()]
    assert [f[:3] for f in found] == [e[:3] for e in expected] and [f[3] for f in found] == pytest.approx([e[3] for e in expected])


def test_promises_are_kept_and_never_fall(spark, tables):
    folder, duck = tables
    rows = duck.execute(f"""WITH g AS ({CENTROIDS}) SELECT DISTINCT order_id, seller_id, s.lat, s.lng, c.lat, c.lng,
            date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)
        FROM order_items JOIN shop_orders USING (order_id) JOIN sellers USING (seller_id) JOIN customers USING (customer_id)
        JOIN g s ON s.z = seller_zip_code_prefix JOIN g c ON c.z = customer_zip_code_prefix
        WHERE {DELIVERED} AND order_delivered_customer_date IS NOT NULL""").fetchall()
    bands, expected, promise = defaultdict(list), [], 0
    for *_, a, b, c, d, days in rows:
        bands[int(km((a, b), (c, d)) // 100) * 100].append(days)
    for band, days in sorted(bands.items()):
        while sum(d <= promise for d in days) * 100 < 95 * len(days):
            promise += 1
        expected.append((band, len(days), promise, sum(d <= promise for d in days) / len(days)))
    assert [tuple(r) for r in jobs.delivery_promise_by_distance(spark, folder).collect()] == expected


def test_migration_equals_scoring_each_month_alone(spark, tables):
    folder, duck = tables
    months = [r[0] for r in duck.execute(f"""SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)), max(order_purchase_timestamp), INTERVAL 1 MONTH))
        FROM shop_orders JOIN order_payments USING (order_id) JOIN customers USING (customer_id) WHERE {DELIVERED}""").fetchall()]
    rule = """CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers' WHEN r >= 4 THEN 'Recent Customers'
        WHEN f >= 4 THEN 'High Frequency Shoppers' WHEN m >= 4 THEN 'High Value Shoppers' WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
        WHEN r <= 2 AND f >= 3 THEN 'At-Risk Customers' ELSE 'Standard' END"""
    before, expected = {}, Counter()
    for month in months:
        tile = lambda e: f"ntile(5) OVER (ORDER BY {e} DESC, p)"
        now = dict(duck.execute(f"""SELECT p, {rule} FROM (SELECT p, {tile('t')} r, {tile('n')} f, {tile('v')} m FROM (
            SELECT customer_unique_id p, max(order_purchase_timestamp) t, count(DISTINCT order_id) n, sum(payment_value) v
            FROM shop_orders JOIN order_payments USING (order_id) JOIN customers USING (customer_id)
            WHERE {DELIVERED} AND order_purchase_timestamp < '{month}'::TIMESTAMP + INTERVAL 1 MONTH GROUP BY 1))""").fetchall())
        expected.update((f"{month:%Y-%m}", before.get(p, "New"), s) for p, s in now.items())
        before = now
    assert {tuple(r[:3]): r.customers for r in jobs.rfm_segment_migration(spark, folder).collect()} == expected


ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"


def small_shop(spark, persons, seed=5):
    """Random orders with a person without id, a customer listed twice, missing amounts and purchase times, and a month without sales."""
    rng = np.random.default_rng(seed)
    orders, payments = [], []
    for i in range(4 * persons):
        month = int(rng.choice([1, 2, 4, 5]))
        bought = None if i % 17 == 3 else dt.datetime(2018, month, int(rng.integers(1, 28)), int(rng.integers(24)))
        orders.append((f"o{i}", f"c{rng.integers(persons)}", "delivered" if i % 11 else "shipped", bought, None))
        payments += [(f"o{i}", None if i % 7 == 1 else Decimal(int(rng.integers(0, 9))))] * int(rng.integers(0, 3))
    customers = [(f"c{i}", f"p{i // 2}" if i else None) for i in range(persons)] + [("c3", "p1")]
    return orders, customers, payments


def test_merges_in_any_order_twice_or_cut_off(spark, scratch):
    schema = "id string, version int, status string, place int"
    batches = [[("a", 1, "new", 1), ("b", 1, "new", None), ("a", 3, None, 3)], [("a", 2, "sent", 2), ("c", 5, "x", 5), ("c", 5, "x", 5)],
               [("b", 2, None, None), (None, 9, "lost", 9), ("c", 4, "old", 4)], []]
    for i, order in enumerate([(0, 1, 2, 3), (2, 1, 0, 0), (3, 1, 2, 1, 0, 2)]):
        for b in order:
            merging.merge_batch(spark, f"{scratch}/{i}", spark.createDataFrame(batches[b], schema), "id")
        # A merge that stopped midway leaves a folder without the mark of completion.
        spark.createDataFrame([("z", 1, "half", 1)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{scratch}/{i}/run={committed.new_run_id()}")
        assert sorted(map(tuple, merging.stored_rows(spark, f"{scratch}/{i}").collect())) == [("a", None, 3), ("b", None, None), ("c", "x", 5)]


def test_merge_reads_the_stored_table_once(spark, scratch, monkeypatch):
    schema = "id string, value int, version int"
    merging.merge_batch(spark, scratch, spark.createDataFrame([("a", 1, 1), ("b", None, 2), ("b", 5, 1), (None, 9, 9)], schema), "id")
    written, write = [], committed.write_version
    monkeypatch.setattr(committed, "write_version", lambda rows, folder: written.append(rows) or write(rows, folder))
    merging.merge_batch(spark, scratch, spark.createDataFrame([("a", None, 2), ("a", None, 2), ("b", 7, 1), ("c", None, None), (None, 1, 1)], schema), "id")
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(tuple(r) for r in merging.stored_rows(spark, scratch).collect()) == [("a", None), ("b", None), ("c", None)]

"""Approximate, graph, itemset and model jobs checked against brute-force answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest

from marketlens.operators import catalog
from marketlens.plans import jobs
from marketlens.sources.tables import Tables

VALID = ("(o.order_purchase_timestamp < o.order_delivered_customer_date "
         "OR o.order_delivered_customer_date IS NULL)")


def test_rfm_scores_approx_within_bounds(spark, sf001):
    exact = {r.customer_unique_id: r for r in jobs.rfm_scores(spark, sf001).collect()}
    approx = {r.customer_unique_id: r for r in jobs.rfm_scores_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    n = len(exact)
    for score, metric in (("r_score", None), ("f_score", "frequency"), ("m_score", "monetary")):
        sizes_exact = Counter(getattr(r, score) for r in exact.values())
        sizes_approx = Counter(getattr(r, score) for r in approx.values())
        for bucket in range(1, 6):
            assert abs(sizes_exact[bucket] - sizes_approx[bucket]) <= 0.01 * n
        for key, row in approx.items():
            assert abs(getattr(row, score) - getattr(exact[key], score)) <= 1
            assert row.recency_days == exact[key].recency_days
        if metric:
            # Scores never increase as the metric grows (score 1 is the largest fifth).
            ordered = sorted(approx.values(), key=lambda r: (-(getattr(r, metric) or 0), r.customer_unique_id))
            scores = [getattr(r, score) for r in ordered]
            assert scores == sorted(scores)


def test_delivery_delay_quantiles_within_rank_bound(spark, sf001):
    rows = jobs.delivery_times(spark, sf001).select("customer_state", "delivery_delay_days").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.customer_state].append(r.delivery_delay_days)
    result = jobs.delivery_delay_quantiles_approx(spark, sf001).collect()
    assert len(result) == len(groups)
    for r in result:
        values = sorted(groups[r.customer_state])
        n = len(values)
        assert r.row_count == n
        for q, got in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "returned value must occur in the group"
            slack = 0 if n < 100 else 0.01 * n
            assert min(abs(k - target) for k in ranks) <= slack
        assert r.p50_delay_days <= r.p90_delay_days


def test_approx_monthly_distinct_buyers_within_five_percent(spark, sf001, duck_sf001):
    exact = dict(duck_sf001.execute(f"""
        SELECT strftime(o.order_purchase_timestamp, '%Y-%m'), count(DISTINCT c.customer_unique_id)
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE {VALID} AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1""").fetchall())
    result = jobs.approx_monthly_distinct_buyers(spark, sf001).collect()
    assert {r.purchase_month for r in result} == set(exact)
    for r in result:
        assert abs(r.approx_persons - exact[r.purchase_month]) <= 0.05 * exact[r.purchase_month]
        assert r.approx_persons <= r.orders * 1.05


def test_approx_top_products_within_bounds(spark, sf001, duck_sf001):
    true = dict(duck_sf001.execute("SELECT product_id, count(*) FROM order_items GROUP BY 1").fetchall())
    total = sum(true.values())
    kth = sorted(true.values(), reverse=True)[19]
    result = {r.product_id: r.approx_lines for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(result) <= 20
    for pid, est in result.items():
        assert abs(est - true[pid]) <= 0.001 * total
        assert true[pid] >= kth - 0.002 * total
    for pid, count in true.items():
        if count > kth + 0.002 * total:
            assert pid in result


def test_product_bundle_components_match_union_find(spark, sf001, duck_sf001):
    lines = duck_sf001.execute(f"""
        SELECT DISTINCT oi.order_id, oi.product_id FROM order_items oi JOIN shop_orders o
        ON oi.order_id = o.order_id WHERE {VALID}""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for order, product in lines:
        parent.setdefault(product, product)
        by_order[order].append(product)
    for products in by_order.values():
        for a, b in itertools.combinations(products, 2):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in jobs.product_bundle_components(spark, sf001).collect()}
    assert got == expected


def test_connected_components_on_a_long_chain(spark):
    from marketlens.operators.components import connected_components

    # A path 0-1-2-...-199 (ids zero-padded so byte order is numeric) plus a separate pair.
    edges = [(f"{i + 1:04d}", f"{i:04d}") for i in range(199)] + [("9001", "9000")]
    df = spark.createDataFrame(edges, "src string, dst string")
    roots = {r.node: r.root for r in connected_components(df).collect()}
    assert all(roots[f"{i:04d}"] == "0000" for i in range(1, 200))
    assert roots["9001"] == "9000"


def test_frequent_category_sets_match_enumeration(spark, sf001, duck_sf001):
    baskets = defaultdict(set)
    for order, category in duck_sf001.execute(f"""
        SELECT DISTINCT oi.order_id, t.product_category_name_english
        FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
        JOIN products p ON oi.product_id = p.product_id
        JOIN product_category_name_translation t ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
        WHERE {VALID}""").fetchall():
        baskets[order].add(category)
    min_orders = 5
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(sorted(items), size):
                counts[subset] += 1
    expected = {k: v for k, v in counts.items() if v >= min_orders}
    t = Tables(spark, sf001)
    got = {tuple(r.itemset): r.orders for r in
           catalog.frequent_category_sets(t.orders, t.items, t.products, t.translation, min_orders).collect()}
    assert got == expected
    assert any(len(k) >= 2 for k in got)


def test_frequent_category_sets_default_is_downward_closed(spark, sf001):
    rows = {tuple(r.itemset): (r.set_size, r.orders) for r in jobs.frequent_category_sets(spark, sf001).collect()}
    for items, (size, orders) in rows.items():
        assert size == len(items) and list(items) == sorted(set(items)) and orders >= 20
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert rows[sub][1] >= orders


def test_kmeans_segments_cover_every_person(spark, sf001):
    seg = jobs.customer_kmeans_segments(spark, sf001).collect()
    metrics = jobs.rfm_metrics(spark, sf001).count()
    assert len(seg) == metrics
    assert {r.segment_cluster for r in seg} == set(range(5))


def test_hotspot_clusters_assign_every_located_prefix(spark, sf001):
    rows = jobs.hotspot_clusters(spark, sf001).collect()
    assert rows and len({r.customer_zip_code_prefix for r in rows}) == len(rows)
    per_cluster = defaultdict(int)
    for r in rows:
        per_cluster[r.cluster] += r.orders
        assert -34.0 <= r.avg_lat <= 5.5
    for r in rows:
        assert r.cluster_orders == per_cluster[r.cluster]


@pytest.mark.parametrize("job,column,floor", [
    ("customer_repeat_propensity", "holdout_auc", 0.6),
    ("late_delivery_classifier", "holdout_auc", 0.6),
])
def test_classifiers_beat_chance_on_held_out_rows(spark, sf001, job, column, floor):
    rows = getattr(jobs, job)(spark, sf001).collect()
    assert rows
    assert getattr(rows[0], column) >= floor
    probability = "repeat_probability" if job == "customer_repeat_propensity" else "late_probability"
    assert all(0.0 <= getattr(r, probability) <= 1.0 for r in rows)


def test_review_score_classifier_beats_majority(spark, sf001):
    rows = jobs.review_score_classifier(spark, sf001).collect()
    assert rows
    assert rows[0].holdout_accuracy > rows[0].baseline_accuracy
    assert {r.predicted_score for r in rows} <= {1, 2, 3, 4, 5}

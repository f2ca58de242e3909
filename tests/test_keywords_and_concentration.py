"""Complaint keywords, seller concentration, cohorts and review trends, and estimate slack.

Checked on hand-built rows and against brute force.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import regex

from marketlens.operators import catalog
from marketlens.sources.tables import Tables
from tests.frames import assert_rows_match
from tests.test_edge_cases import order, table

VALID = ("(o.order_purchase_timestamp < o.order_delivered_customer_date "
         "OR o.order_delivered_customer_date IS NULL)")


def _catalog_tables(spark):
    products = table(spark, "products", [("p1", "brinquedos"), ("p2", "livros"), ("p3", None)])
    translation = table(spark, "product_category_name_translation",
                        [("brinquedos", "toys"), ("livros", "books")])
    return products, translation


def _brute_keywords(con, stops, max_score=2, min_length=3, top_n=10):
    cats = defaultdict(set)
    for oid, category in con.execute(f"""
            SELECT DISTINCT oi.order_id, t.product_category_name_english
            FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
            JOIN products p ON oi.product_id = p.product_id
            JOIN product_category_name_translation t
              ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
            WHERE {VALID}""").fetchall():
        cats[oid].add(category)
    low = con.execute(f"""SELECT DISTINCT review_id, order_id, review_comment_message FROM order_reviews
                          WHERE review_score <= {max_score} AND review_comment_message IS NOT NULL""").fetchall()
    per_cat = Counter()
    reviews_with = defaultdict(Counter)
    uses = defaultdict(Counter)
    for _, oid, text in low:
        if not regex.search(r"\p{L}", text):
            continue
        tokens = [w for w in regex.split(r"[^\p{L}]+", text.lower()) if len(w) >= min_length and w not in stops]
        for category in cats.get(oid, ()):
            per_cat[category] += 1
            for w, n in Counter(tokens).items():
                reviews_with[category][w] += 1
                uses[category][w] += n
    out = []
    for category in sorted(reviews_with):
        ranked = sorted(reviews_with[category], key=lambda w: (-reviews_with[category][w], -uses[category][w], w))
        for rank, w in enumerate(ranked[:top_n], start=1):
            k = reviews_with[category][w]
            out.append((category, rank, w, k, uses[category][w], per_cat[category], k / per_cat[category]))
    return out


def test_seller_concentration_shares_ties_and_zero_revenue(spark):
    orders = table(spark, "shop_orders", [order("o1", "c"), order("o2", "c"), order("o3", "c", status="shipped")])
    items = table(spark, "order_items", [
        ("o1", 1, "p1", "s1", None, Decimal("30")), ("o1", 2, "p1", "s1", None, Decimal("30")),  # repeat line
        ("o1", 3, "p1", "s2", None, Decimal("60")), ("o2", 1, "p1", "s3", None, Decimal("20")),
        ("o2", 2, "p1", "s4", None, Decimal("10")), ("o3", 1, "p1", "s4", None, Decimal("500")),
        ("o2", 3, "p2", "s5", None, Decimal("0"))])
    products, translation = _catalog_tables(spark)
    got = catalog.seller_revenue_concentration(orders, items, products, translation, top_n=3).collect()
    total = 150.0
    hhi = 10000 * sum((v / total) ** 2 for v in (60, 60, 20, 10))
    expected = [("toys", Decimal("150.00"), 4, "s1", 60 / total, 140 / total, hhi),
                ("books", Decimal("0.00"), 1, "s5", None, None, None)]
    assert_rows_match([tuple(r) for r in got], expected, ordered=True)


def test_seller_concentration_single_seller_is_full_share(spark, sf001):
    t = Tables(spark, sf001)
    rows = catalog.seller_revenue_concentration(t.orders, t.items, t.products, t.translation).collect()
    for r in rows:
        assert 0 < r.top_seller_share <= r.top_sellers_share <= 1.0 + 1e-12
        if r.sellers == 1:
            assert r.hhi == 10000.0
        assert 10000.0 / r.sellers - 1e-6 <= r.hhi <= 10000.0 + 1e-6

"""Second orders, category sequences, expected revenue, copied comments and stalled orders against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from marketlens.operators import copied_texts
from marketlens.plans import jobs
from marketlens.streaming import stalled
from tests.frames import assert_rows_match
from tests.test_edge_cases import table

VALID = "(order_purchase_timestamp < order_delivered_customer_date OR order_delivered_customer_date IS NULL)"


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param), request.getfixturevalue(f"duck_{request.param}")


def test_second_orders_follow_the_curve(spark, tables):
    folder, duck = tables
    rows = duck.execute(f"""SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp::DATE FROM shop_orders JOIN customers USING (customer_id)
                            WHERE {VALID} AND order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL""").fetchall()
    persons, latest = defaultdict(list), max(day for *_, day in rows)
    for person, _, day in rows:
        persons[person].append(day)
    spans = [((sorted(days)[1] if len(days) > 1 else latest) - min(days)).days for days in persons.values()]
    returned = [len(days) > 1 for days in persons.values()]
    expected, share = [], 1.0
    for days in sorted({s for s, r in zip(spans, returned) if r}):
        at_risk, back = sum(s >= days for s in spans), sum(s == days and r for s, r in zip(spans, returned))
        share *= 1 - back / at_risk
        expected.append((days, at_risk, back, share))
    assert_rows_match([tuple(r) for r in jobs.time_to_second_order(spark, folder).collect()], expected)


def plain_sequences(persons: dict[str, list[tuple[int, str]]], min_share: float) -> dict[tuple, tuple[int, float]]:
    """Every sequence by trying all categories after each frequent one."""
    def follows(bought, sequence):
        after = -math.inf
        for category in sequence:
            after = min((t for t, c in bought if c == category and t > after), default=None)
            if after is None:
                return False
        return True

    several = sum(len({t for t, _ in bought}) > 1 for bought in persons.values())
    count = lambda sequence: sum(follows(bought, sequence) for bought in persons.values())
    names, found = sorted({c for bought in persons.values() for _, c in bought}), {}
    frontier = [(c,) for c in names]
    while frontier:
        tried = {(*start, c): (count((*start, c)), count(start)) for start, c in product(frontier, names)}
        new = {s: (n, n / before) for s, (n, before) in tried.items() if n >= max(2, min_share * several)}
        found |= new
        frontier = list(new)
    return found


def test_sequences_of_the_tables(spark, tables):
    folder, duck = tables
    rows = duck.execute(f"""SELECT DISTINCT customer_unique_id, epoch_us(order_purchase_timestamp), product_category_name_english
        FROM shop_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id) JOIN products p USING (product_id)
        JOIN product_category_name_translation t ON t.product_category_name = coalesce(p.product_category_name, 'unknown')
        WHERE {VALID} AND order_purchase_timestamp IS NOT NULL""").fetchall()
    times, pairs = defaultdict(set), defaultdict(set)
    for person, at, category in rows:
        times[person].add((at, category))
    several = sum(len({t for t, _ in bought}) > 1 for bought in times.values())
    for person, bought in times.items():
        for (t, a), (u, b) in product(bought, bought):
            if t < u:
                pairs[a, b].add(person)
    expected = {pair: len(who) for pair, who in pairs.items() if len(who) >= max(2, 0.01 * several)}
    found = {tuple(r.sequence): r.persons for r in jobs.category_sequences(spark, folder).collect()}
    assert {s: n for s, n in found.items() if len(s) == 2} == expected
    assert all(found[s[:-1]] >= n and found[s[1:]] >= n for s, n in found.items() if len(s) > 2)


def plain_copies(comments: list[tuple[str, str]]) -> set[tuple]:
    sets = []
    for person, text in comments:
        words = "".join(c.lower() if c.isalnum() else " " for c in text).split()
        if len(words) >= 8:
            sets.append((person, {tuple(words[i:i + 3]) for i in range(len(words) - 2)}))
    copied, others = defaultdict(int), defaultdict(set)
    for person, a in sets:
        like = {p for p, b in sets if p != person and 5 * len(a & b) >= 4 * len(a | b)}
        copied[person] += bool(like)
        others[person] |= like
    return {(p, n, len(others[p])) for p, n in copied.items() if n > 2}


def test_copied_comments_are_all_found(spark):
    # Made-up persons and comments for the test.
    random.seed(6)
    texts = [" ".join(random.choices(["bom", "muito", "Prazo", "não", "10", "veio"], k=random.randrange(7, 30))) for _ in range(12)]
    comments = [("u0", ""), ("u1", "... !"), ("u1", "a " * 40), ("u2", "a " * 30), ("u3", texts[0])]
    for _ in range(150):
        words = random.choice(texts).split()
        for _ in range(random.randrange(3)):
            words[random.randrange(len(words))] = random.choice(["MUITO", "bom", "x"])
        comments.append((f"u{random.randrange(25)}", random.choice([" ", ", "]).join(words[:len(words) - random.randrange(2)])))
    df = spark.createDataFrame(comments, "customer_unique_id string, comment string")
    expected = plain_copies(comments)
    assert len(expected) > 5
    assert {tuple(r) for r in copied_texts.copied_review_texts(df).collect()} == expected
    assert copied_texts.copied_review_texts(df.limit(0)).count() == 0


def test_comments_in_few_words_hardly_meet(spark):
    # Made-up comments for the test: every sequence of three words is in many of them, though none is a copy.
    random.seed(7)
    texts = [" ".join(random.choices("abcdefghijklmnop", k=22)) for _ in range(2000)]
    classes = spark.createDataFrame(list(enumerate(texts)), "class int, text string")
    meetings = [r["count"] for r in copied_texts._neighbour_keys(classes, 0.8).groupBy("key").count().collect()]
    assert sum(n * (n - 1) // 2 for n in meetings) < len(texts)


def test_orders_stall_once_whatever_the_order_of_arrival(spark, scratch):
    # Made-up order events for the test; times are hours from the start.
    at = lambda hours: dt.datetime(2018, 3, 1) + dt.timedelta(hours=hours)
    yes, out = stalled.APPROVED, stalled.HANDED_OVER
    limits = {"never": 30, "late": 30, "in time": 30, "overtaken": 30, "expired": 1, "open": 115, "edge": 96, "day late": 90}
    items = spark.createDataFrame([(o, at(h + more)) for o, h in limits.items() for more in (0, 9)], "order_id string, shipping_limit_date timestamp_ntz")
    waves = [[("never", yes, 2), ("late", yes, 2), ("in time", yes, 3), ("no lines", yes, 1), ("overtaken", out, 25), ("edge", yes, 4), ("day late", yes, 4)],
             [("overtaken", yes, 5), ("late", out, 31), ("expired", yes, 28), ("open", yes, 29), ("in time", out, 30)],
             [("clock", yes, 60), ("expired", yes, 28)], [("day late", out, 36)], [("clock", out, 120)], []]
    alerts = []
    for n, rows in enumerate(waves):
        events = spark.createDataFrame([(o, e, at(h)) for o, e, h in rows], stalled.EVENTS_SCHEMA)
        events.coalesce(1).write.parquet(f"{scratch}/events/{n}")
        stalled.stalled_orders(spark, f"{scratch}/events/*", items, f"{scratch}/alerts", f"{scratch}/checkpoint")
        alerts.append({tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect()})
    row = lambda name, approved: (name, at(approved), at(limits[name]))
    assert alerts[2] == alerts[-1] == {row("never", 2), row("late", 2), row("expired", 28)}
    assert spark.read.parquet(f"{scratch}/alerts").count() == 3


def test_many_orders_are_watched_in_few_groups(spark, scratch):
    # Made-up orders for the test; every third is handed over in time.
    start, n = dt.datetime(2018, 3, 1), 3 * stalled.GROUPS
    orders = spark.range(n).selectExpr("id", "string(id) AS order_id")
    items = orders.selectExpr("order_id", "timestamp_ntz'2018-03-02' + make_dt_interval(0, 0, 0, id) AS shipping_limit_date")
    events = orders.selectExpr("order_id", f"'{stalled.APPROVED}' AS event", "timestamp_ntz'2018-03-01' AS at").unionByName(
        orders.where("id % 3 = 0").selectExpr("order_id", f"'{stalled.HANDED_OVER}' AS event", "timestamp_ntz'2018-03-01 12:00:00' AS at"))
    events.write.parquet(f"{scratch}/events/0")
    query = stalled.stalled_orders(spark, f"{scratch}/events/*", items, f"{scratch}/alerts", f"{scratch}/checkpoint")
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= stalled.GROUPS
    clock = spark.createDataFrame([("0", stalled.HANDED_OVER, start + dt.timedelta(days=9))], stalled.EVENTS_SCHEMA)
    clock.write.parquet(f"{scratch}/events/1")
    stalled.stalled_orders(spark, f"{scratch}/events/*", items, f"{scratch}/alerts", f"{scratch}/checkpoint")
    alerts = [int(r.order_id) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert sorted(alerts) == [i for i in range(n) if i % 3]

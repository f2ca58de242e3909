"""Customer and delivery reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlens.plans import jobs
from tests.frames import assert_rows_match


class Rows:
    """The tables as lists of dicts, and the delivered orders with a possible timeline."""

    def __init__(self, duck):
        for name in ("shop_orders", "customers", "order_items", "order_payments", "sellers", "geolocation"):
            found = duck.execute(f"SELECT * FROM {name}")
            columns = [c[0] for c in found.description]
            setattr(self, name, [dict(zip(columns, row)) for row in found.fetchall()])
        self.delivered = [o for o in self.shop_orders if o["order_status"] == "delivered" and (
            o["order_delivered_customer_date"] is None
            or o["order_purchase_timestamp"] is not None and o["order_purchase_timestamp"] < o["order_delivered_customer_date"])]
        self.customer, self.seller = by(self.customers, "customer_id"), by(self.sellers, "seller_id")
        self.items, self.payments = by(self.order_items, "order_id"), by(self.order_payments, "order_id")


def by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def rounded(values, places):
    known = [Decimal(v) for v in values if v is not None]
    return float((sum(known) / len(known)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)) if known else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param), Rows(request.getfixturevalue(f"duck_{request.param}"))


def metrics(rows):
    persons = defaultdict(lambda: [None, set(), Decimal(0)])
    for order in rows.delivered:
        for customer in rows.customer[order["customer_id"]]:
            for payment in rows.payments[order["order_id"]]:
                person, bought = persons[customer["customer_unique_id"]], order["order_purchase_timestamp"]
                person[0] = max(filter(None, (person[0], bought)), default=None)
                person[1].add(order["order_id"])
                person[2] += payment["payment_value"]
    return {p: (last, len(orders), money) for p, (last, orders, money) in persons.items()}


def segments(found, best_is_high):
    """Each person's scores and segment, from sorted lists cut into fifths."""
    scores = defaultdict(list)
    for metric in range(3):
        known = sorted((p for p in found if found[p][metric] is not None))
        known.sort(key=lambda p: found[p][metric], reverse=not best_is_high)
        unknown = sorted(p for p in found if found[p][metric] is None)
        order, (q, r) = (unknown + known if best_is_high else known + unknown), divmod(len(found), 5)
        tiles = [tile + 1 for tile in range(5) for _ in range(q + (tile < r))]
        for person, tile in zip(order, tiles):
            scores[person].append(tile)
    for person, (last, orders, money) in found.items():
        r, f, m = scores[person]
        name = ("Champions" if min(r, f) >= 4 else "Loyal Customers" if min(r, f) >= 3 else "Recent Customers" if r >= 4 else
                "High Frequency Shoppers" if f >= 4 else "High Value Shoppers" if m >= 4 else "Hibernating" if max(r, f) <= 2 else
                "At-Risk Customers" if r <= 2 else "Standard")
        yield person, last and (dt.date(2018, 10, 17) - last.date()).days, orders, money, r, f, m, f"{r}{f}{m}", name


@pytest.mark.parametrize("best_is_high", [False, True])
def test_rfm(spark, tables, best_is_high):
    folder, rows = tables
    found, end = metrics(rows), "_best_high" if best_is_high else ""
    expected = list(segments(found, best_is_high))
    assert_rows_match(getattr(jobs, f"rfm_segments{end}")(spark, folder).collect(), expected)
    if not best_is_high:
        assert_rows_match(jobs.rfm_metrics(spark, folder).collect(), [(p, *values) for p, values in found.items()])
        assert_rows_match(jobs.rfm_scores(spark, folder).collect(), [row[:7] for row in expected])
    groups = defaultdict(list)
    for row in expected:
        groups[row[-1]].append(row)
    summary = [(name, len(some), *(rounded([row[i] for row in some], places) for i, places in ((1, 0), (2, 2), (3, 2)))) for name, some in groups.items()]
    assert_rows_match(getattr(jobs, f"rfm_summary{end}")(spark, folder).collect(), sorted(summary, key=lambda s: (-s[1], s[0])), ordered=True)


def test_deliveries(spark, tables):
    folder, rows = tables
    days = lambda order, a, b: (order[b].date() - order[a].date()).days
    approved, carrier, delivered, promised = "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"
    times = [(o["order_id"], s["seller_state"], c["customer_state"], days(o, promised, delivered), days(o, approved, carrier), days(o, carrier, delivered),
              int(o[delivered] <= o[promised])) for o in rows.delivered if None not in (o[approved], o[carrier], o[delivered], o[promised])
             for c in rows.customer[o["customer_id"]] for i in rows.items[o["order_id"]] for s in rows.seller[i["seller_id"]]]
    assert_rows_match(jobs.delivery_times(spark, folder).collect(), times)
    routes = defaultdict(list)
    for row in times:
        routes[row[1:3]].append(row[3:])
    means = [(*route, len(some), *(sum(v) / len(v) for v in zip(*some))) for route, some in routes.items()]
    assert_rows_match(jobs.route_delivery_stats(spark, folder).collect(), [(*m[:-1], 100 * m[-1]) for m in means])
    busy = [(*route, len(some), *(rounded(v, 2) for v in list(zip(*some))[:3]), rounded([100 * s[3] for s in some], 2)) for route, some in routes.items() if len(some) > 100]
    assert_rows_match(jobs.delivery_performance(spark, folder).collect(), sorted(busy, key=lambda b: (-b[3], b[0], b[1]))[:10], ordered=True)


def test_hotspots(spark, tables):
    folder, rows = tables
    paid, places = defaultdict(list), by(rows.geolocation, "geolocation_zip_code_prefix")
    for order in rows.delivered:
        for customer in rows.customer[order["customer_id"]]:
            paid[customer["customer_zip_code_prefix"]] += [p["payment_value"] for p in rows.payments[order["order_id"]]]
    mean = lambda values: float(sum(values)) / len(values)
    expected = [(zip_code, len(values), mean(values), *(mean([p[f"geolocation_{axis}"] for p in places[zip_code]]) for axis in ("lat", "lng")))
                for zip_code, values in paid.items() if len(values) > 50 and zip_code in places]
    assert_rows_match(jobs.customer_hotspots(spark, folder).collect(), sorted(expected, key=lambda e: (-e[1], e[0]))[:20], ordered=True)

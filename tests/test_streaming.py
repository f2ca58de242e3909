"""Streaming jobs: fed in two waves with a restart between, they end equal to the batch answer."""

from __future__ import annotations

import os

import pytest
from marketlens.plans import jobs, streams
from marketlens.streaming import jobs as streaming
from tests.frames import assert_matches_sql, assert_rows_match

TABLES = ("shop_orders", "order_payments", "order_reviews", "order_items")


def split_into_waves(spark, source: str, target: str) -> tuple[str, str]:
    """Write each streamed table as shuffled parts: ``wave1`` holds the first half.

    Rows are spread by a hash of the whole row, so late-arriving rows (orders
    after their payments, repeats long after the first copy) occur.
    """
    from pyspark.sql import functions as F

    wave1, wave2 = f"{target}/wave1", f"{target}/wave2"
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        bucket = F.abs(F.xxhash64(*df.columns)) % 4
        for part in range(4):
            dest = wave1 if part < 2 else wave2
            (df.where(bucket == part).coalesce(1).write.mode("overwrite")
             .parquet(f"{dest}/{name}_{part}.parquet"))
    return wave1, wave2


def feed(wave: str, live: str) -> None:
    """Make a wave's part files visible in the live folder (links keep the copy cheap)."""
    os.makedirs(live, exist_ok=True)
    for entry in os.listdir(wave):
        src = os.path.join(wave, entry)
        for leaf in os.listdir(src):
            if leaf.endswith(".parquet"):
                os.symlink(os.path.join(src, leaf), os.path.join(live, f"{entry[:-8]}_{leaf}"))


@pytest.fixture(scope="module")
def waves(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("waves"))
    return split_into_waves(spark, sf001, root)


CRASHING = [("stream_order_funnel", jobs.order_funnel), ("stream_monthly_revenue", jobs.monthly_revenue),
            ("stream_payment_methods", jobs.payment_methods),
            ("stream_review_spam_watch", jobs.suspicious_reviewer_list), ("stream_category_weekly_revenue", None)]


@pytest.mark.parametrize("name,batch", CRASHING, ids=[c[0] for c in CRASHING])
def test_stream_survives_crash_between_result_and_log(spark, sf001, duck_sf001, waves, tmp_path, name, batch):
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    if name in ("stream_review_spam_watch", "stream_category_weekly_revenue"):
        os.makedirs(live)
        for table in ("shop_orders", "customers", "products", "product_category_name_translation"):
            os.symlink(f"{sf001}/{table}.parquet", f"{live}/{table}.parquet")
    feed(waves[0], live)
    job = getattr(streams, name)
    job(spark, live, out_dir=out).collect()
    # The result is stored, but the log lacks the batch, as after a crash between the two.
    logged = [p for p in (tmp_path / "out").rglob("commits/*") if p.name.isdigit()]
    last = max(logged, key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    feed(waves[1], live)
    final = job(spark, live, out_dir=out)
    if batch is None:
        assert_matches_sql(final, duck_sf001, streaming.ALL_CATEGORY_WEEKLY_REVENUE_SQL)
    else:
        assert_rows_match([tuple(r) for r in final.collect()], [tuple(r) for r in batch(spark, sf001).collect()])


def test_spam_watch_alerts_each_time_a_person_crosses(spark, tmp_path):
    # Made-up persons and review comments for the test.
    import datetime as dt

    from tests.test_edge_cases import order, table

    orders = table(spark, "shop_orders", [order(f"o{i}", "c1") for i in range(12)] + [order("x1", "c2")])
    people = table(spark, "customers", [("c1", "u1"), ("c2", "u2")])
    day = dt.datetime(2018, 2, 1)
    waves = [
        [("r0", "o0", 5, None, "ok"), ("r1", "o1", 5, None, "top"), ("rx", "x1", 5, None, "bom")],
        [("r2", "o2", 5, None, "")],                                  # u1 crosses: 3 short reviews
        [("r3", "o3", 5, None, "muito bom " * 12)],                  # 120 bytes: u1 drops out
        [(f"r{i}", f"o{i}", 5, None, "ok") for i in range(4, 12)],   # u1 crosses again
    ]
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    for n, rows in enumerate(waves):
        (table(spark, "order_reviews", [r + (day, day) for r in rows])
         .coalesce(1).write.parquet(f"{live}/order_reviews_{n}.parquet"))
        streaming.review_spam_watch(spark, f"{live}/order_reviews_*.parquet", orders, people,
                                    out, str(tmp_path / "checkpoint"))
        flagged = {r.customer_unique_id for r in streaming.spam_watch_rows(spark, out).collect()}
        assert flagged == ({"u1"} if n in (1, 3) else set())
    alerts = spark.read.parquet(f"{out}/alerts").select("customer_unique_id", "alert_batch").collect()
    assert sorted((r.customer_unique_id, r.alert_batch) for r in alerts) == [("u1", 1), ("u1", 3)]


def test_result_table_prunes_only_its_own_older_versions(spark, tmp_path):
    from marketlens.streaming.results import KEEP_VERSIONS, ResultTable

    folder = str(tmp_path / "table")
    schema = "k string, n bigint"
    earlier_run = ResultTable(spark, folder, schema)
    earlier_run.commit(spark.createDataFrame([("a", 1)], schema), 0)
    this_run = ResultTable(spark, folder, schema)
    for batch in range(1, 5):
        this_run.commit(spark.createDataFrame([("a", batch)], schema), batch)
    names = sorted(os.listdir(folder))
    kept = [n.split("-")[0] for n in names if n.startswith("v=")]
    assert kept == ["v=000000000000"] + [f"v={b:012d}" for b in range(5 - KEEP_VERSIONS, 5)]
    assert [tuple(r) for r in this_run.current().collect()] == [("a", 4)]
    assert this_run.is_committed(4) and this_run.is_committed(0) and not this_run.is_committed(2)


def test_payment_stream_counts_an_order_once_across_batches(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from tests.test_edge_cases import order, table

    D = dt.datetime
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    os.makedirs(live)
    orders = table(spark, "shop_orders", [
        order("o1", "c", purchase=D(2018, 1, 1, 8), approved=D(2018, 1, 1, 10, 30)),
        order("o2", "c", status="canceled", purchase=D(2018, 1, 1), approved=D(2018, 1, 1, 1))])
    orders.coalesce(1).write.parquet(f"{live}/shop_orders_0.parquet")
    waves = [
        [("o1", 1, "voucher", 1, Decimal("10.00")), ("o1", 2, "credit_card", 3, Decimal("50.00"))],
        [("o1", 3, "voucher", 1, Decimal("5.00")), ("o2", 1, "voucher", 1, Decimal("99.00"))],  # same pair again
        [("o1", 3, "voucher", 1, Decimal("5.00"))],                                             # re-sent row
    ]
    for n, rows in enumerate(waves):
        table(spark, "order_payments", rows).coalesce(1).write.parquet(f"{live}/order_payments_{n}.parquet")
        streaming.payment_methods(spark, f"{live}/order_payments_*.parquet", f"{live}/shop_orders_*.parquet",
                                  out, str(tmp_path / "checkpoint"))
    got = streaming.payment_method_rows(spark, out).collect()
    # Every payment row counts in the sums (re-sent rows too); orders count once per type.
    expected = [("voucher", 1, Decimal("20.00"), 20 / 3, 1.0, 2.0),
                ("credit_card", 1, Decimal("50.00"), 50.0, 3.0, 2.0)]
    assert_rows_match([tuple(r) for r in got], expected)

"""From raw files to reports, recovery of the report run, and graph and association checks."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F
from marketlens.operators.catalog import association_lift
from marketlens.operators.components import connected_components
from marketlens.plans import jobs, report_run
from tests.frames import assert_rows_match


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_run_replaces_a_half_filled_folder(spark, sf001, scratch):
    full = jobs.order_funnel(spark, sf001)
    full.limit(1).write.parquet(f"{scratch}/half")
    half = f"{scratch}/out/order_funnel"
    full.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    for _ in range(2):
        assert rows(report_run.run_reports(spark, sf001, f"{scratch}/out", ("order_funnel",))) == [("order_funnel", 4)]
    assert_rows_match(rows(report_run.read_report(spark, f"{scratch}/out", "order_funnel")), rows(full))
    assert spark.catalog.tableExists("valid_orders") and spark.catalog.tableExists("geolocation_cleaned")


def test_components_of_many_small_graphs_match_union_find(spark):
    rng, edges, root = random.Random(5), [(3, 1), (3, 2), (4, 0), (4, 2)], {}
    for graph in range(1, 400):
        n = rng.randint(2, 9)
        edges += [(10 * graph + rng.randrange(n), 10 * graph + rng.randrange(n)) for _ in range(rng.randint(1, 10))]

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    edges = [(a, b) for a, b in edges if a != b]
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    found = rows(connected_components(spark.createDataFrame(edges, "src long, dst long")))
    assert sorted(found) == sorted((x, find(x)) for x in root)


def shuffled_mb(spark) -> float:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")) / 1e6


def test_components_of_many_pairs_shuffle_little_more_than_their_edges(spark):
    name = lambda n: F.md5(n.cast("string"))
    edges = spark.range(20_000).select(name(F.col("id")).alias("src"), name(-F.col("id") - 1).alias("dst"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual, before = spark.conf.get(setting), shuffled_mb(spark)
    spark.conf.set(setting, "-1")
    try:
        found = connected_components(edges)
    finally:
        spark.conf.set(setting, usual)
    assert shuffled_mb(spark) - before < 25
    assert found.count() == 40_000 and found.groupBy("root").count().where("count != 2").count() == 0


def test_lift_of_very_common_categories(spark):
    count = F.lit(5_000_000_000)
    assert spark.range(1).select(association_lift(count, count, count, count)).first()[0] == 1.0

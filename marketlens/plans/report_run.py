"""The end-to-end report run: clean, then write the ten standard reports.

First the products get their missing categories, stored under ``<root>/_cleaned``,
and the valid orders and zip centroids are published as views.  Each report is
then written as a new version below ``<root>/<report>``, and a manifest file
``<root>/_manifest/<report>.json`` names the complete version and its row count.
A folder that no manifest names, such as one left half-filled by a crash, never
counts.  A restart computes only the reports without a manifest; rerunning after
success changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import jobs
from marketlens.session import work_folder
from marketlens.sources import committed

REPORTS = ("rfm_summary", "delivery_performance", "category_leaderboard", "suspicious_reviewers",
           "campaign_lift", "order_funnel", "basket_category_pairs", "category_lifecycle",
           "customer_hotspots", "payment_methods")


def _manifest(root: str, report: str) -> str:
    return f"{root}/_manifest/{report}.json"


def run_reports(spark: SparkSession, folder: str, root: str,
                reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Produce every report of ``reports`` under ``root``; return (report, row_count)."""
    root = root.rstrip("/")
    if committed.latest_version(spark, f"{root}/_cleaned/products") is None:
        jobs.impute_category(spark, folder, f"{root}/_cleaned")
    jobs.valid_orders(spark, folder)
    jobs.zip_centroids(spark, folder)
    finished = []
    for report in reports:
        manifest = _manifest(root, report)
        if not committed.exists(spark, manifest):
            version = committed.write_version(getattr(jobs, report)(spark, folder), f"{root}/{report}")
            rows = spark.read.parquet(version).count()
            committed.publish_text(spark, manifest, json.dumps({"report": report, "version": version, "row_count": rows}))
        finished.append((report, json.loads(committed.read_text(spark, manifest))["row_count"]))
    return spark.createDataFrame(finished, "report string, row_count bigint")


def read_report(spark: SparkSession, root: str, report: str) -> DataFrame:
    """The rows of a finished report under ``root``."""
    return spark.read.parquet(json.loads(committed.read_text(spark, _manifest(root.rstrip("/"), report)))["version"])


def marketplace_report_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run all ten reports over the tables of ``folder``; see :func:`run_reports`."""
    return run_reports(spark, folder, out_dir or work_folder(spark, "marketplace_report_run"))

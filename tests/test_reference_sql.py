"""Each job agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens.operators import catalog
from marketlens.plans import jobs
from tests.frames import assert_matches_sql


WRITING_CASES = [
    ("order_line_facts", "ORDER_LINE_FACTS_SQL", "facts"),
    ("dedupe_source_rows", "DEDUPED_ROW_COUNTS_SQL", "quality"),
    ("ingest_marketplace_tables", "INGEST_ROW_COUNTS_SQL", "quality"),
]


@pytest.mark.parametrize("name,constant,module", WRITING_CASES, ids=[c[0] for c in WRITING_CASES])
def test_writing_job_matches_reference_sql(spark, sf001, duck_sf001, scratch, name, constant, module):
    import importlib

    sql = getattr(importlib.import_module(f"marketlens.operators.{module}"), constant)
    df = getattr(jobs, name)(spark, sf001, out_dir=scratch)
    assert_matches_sql(df, duck_sf001, sql)


def test_report_run_resumes_and_matches_row_counts(spark, sf001, scratch):
    from marketlens.plans import report_run

    first = report_run.run_reports(spark, sf001, scratch, report_run.REPORTS[:4]).collect()
    assert [r.report for r in first] == list(report_run.REPORTS[:4])
    full = report_run.run_reports(spark, sf001, scratch)
    assert {r.report: r.row_count for r in full.collect()} == {name: getattr(jobs, name)(spark, sf001).count() for name in report_run.REPORTS}
    assert report_run.read_report(spark, scratch, "order_funnel").count() == 4
    again = report_run.run_reports(spark, sf001, scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, full.collect()))

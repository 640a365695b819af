"""Plan shapes that keep hot keys from landing in one task."""

import os

from ledgerflow.plans import reports
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_limit_before_the_shuffle(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for report in (reports.top_counterparties, reports.largest_outflows):
        plan = _plan(report(spark, tables))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_counts_merge_sketches(spark):
    plan = _plan(reports.approx_distinct_counterparties(spark, os.path.join(data_root(), "sf0.001")))
    assert "hll_sketch_agg" in plan.lower() and "hll_union_agg" in plan.lower()


def test_per_line_reports_never_sort_to_deduplicate(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for report in (reports.typed_projection, reports.statement_quality_report, reports.running_balance):
        plan = _plan(report(spark, tables))
        assert "SortAggregate" not in plan

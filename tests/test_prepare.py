"""The bucketed line table removes the deduplication shuffle."""

import os

from ledgerflow.operators.balances import balance_reconciliation
from ledgerflow.plans.prepare import write_line_table
from tests.conftest import data_root


def test_bucketed_lines_need_no_shuffle_for_per_export_work(spark, workdir):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "statement_lines.parquet"))
    table = write_line_table(spark, lines, "lines_bucketed", os.path.join(workdir, "lines"), buckets=4)
    raw = sorted(tuple(r) for r in balance_reconciliation(lines).collect())
    prepared = balance_reconciliation(table)
    assert sorted(tuple(r) for r in prepared.collect()) == raw
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan

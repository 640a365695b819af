"""Estimates against the exact values of their reference statements."""

import bisect
import os

import pytest

from ledgerflow.plans import reference_sql, reports
from tests.compare import duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counterparties_within_error(spark, scale):
    tables = os.path.join(data_root(), scale)
    exact = {(a, m): n for a, m, n in duck(tables).execute(reference_sql.load("approx_distinct_counterparties")).fetchall()}
    got = {(r.account_id, r.month): r.n_counterparties for r in reports.approx_distinct_counterparties(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        limit = 2 if n < 100 else 0.05 * n
        assert abs(got[k] - n) <= limit, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, scale):
    tables = os.path.join(data_root(), scale)
    con = duck(tables)
    amounts_sql = reference_sql.load("approx_amount_quantiles").split("SELECT label, CAST(count(*)")[0]
    amounts = con.execute(amounts_sql + " SELECT label, amount FROM p WHERE amount IS NOT NULL AND label IS NOT NULL").fetchall()
    by_label: dict[str, list] = {}
    for label, amount in amounts:
        by_label.setdefault(label, []).append(amount)
    got = {r.label: r for r in reports.approx_amount_quantiles(spark, tables).collect()}
    assert set(got) == set(by_label)
    for label, values in by_label.items():
        values.sort()
        n = len(values)
        row = got[label]
        assert row.n == n
        for q, est in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (label, q, est)

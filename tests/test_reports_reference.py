"""Reports against their DuckDB reference statements on the sample tables."""

import os

import pytest

from ledgerflow.plans import reference_sql, reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_root

# Approximate reports are checked with tolerances in test_approximate.py.
APPROXIMATE = {"approx_amount_quantiles", "approx_distinct_counterparties"}
EXACT = [n for n in reference_sql.names() if n not in APPROXIMATE]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_reference(spark, name, scale):
    tables = os.path.join(data_root(), scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    df = getattr(reports, name)(spark, tables)
    want = duck_rows(duck(tables), reference_sql.load(name))
    got = spark_rows(df)
    assert_same_rows(got, want)

"""Every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from ledgerlake import plans
from ledgerlake.plans import sql
from tests.support import assert_same_rows, collect_rows, run_sql

# Floating-point sums and means depend on summation order.
INEXACT_QUERIES = {
    "cluster_buys",
    "filing_delays",
    "price_outliers",
    "ticker_monthly_flow",
}


@pytest.mark.parametrize("name", sorted(plans.catalog().keys() & sql.names()))
def test_query_matches_reference_sql(spark, folder, name):
    result_df = plans.catalog()[name](spark, folder)
    expected = run_sql(folder, name)
    assert result_df.columns == list(expected[0])
    assert_same_rows(
        collect_rows(result_df),
        expected,
        tolerance=1e-12 if name in INEXACT_QUERIES else 0,
    )

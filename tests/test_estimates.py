"""Sketch-based estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgerlake.plans import crawling, trading
from ledgerlake.reports import estimates
from tests.support import read_rows, collect_rows


def assert_quantiles(values, approx_quantiles):
    values = sorted(values)
    for quantile, estimate in approx_quantiles.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_active_insiders(spark, folder):
    trades_by_period = defaultdict(list)
    for trade in read_rows(folder, "insider_trades"):
        for period_format in ("%Y-%m", "%Y", "all"):
            trades_by_period[trade["filing_date"].strftime(period_format)].append(trade)
    result = collect_rows(trading.approx_active_insiders(spark, folder))
    assert sorted(row["period"] for row in result) == sorted(trades_by_period)
    for row in result:
        trades = trades_by_period[row["period"]]
        insiders = {trade["insider_name"].lower() for trade in trades}
        tickers = {trade["ticker"] for trade in trades}
        assert row["n_trades"] == len(trades)
        assert row["insiders"] == pytest.approx(len(insiders), rel=0.05, abs=2)
        assert row["tickers"] == pytest.approx(len(tickers), rel=0.05, abs=2)


def test_merged_sketches_deduplicate_insiders_across_months(spark):
    ledger_df = spark.range(300_000).selectExpr(
        "date_add(date'2023-01-01', int(id % 353)) as filing_date",
        "string(id % 100000) as insider_name",
        "'ABC' as ticker",
    )
    periods_df = estimates.estimate_active_per_period(
        estimates.build_monthly_sketches(ledger_df)
    )
    assert periods_df.filter("period = 'all'").first()["insiders"] == pytest.approx(
        100_000, rel=0.03
    )


def test_value_quantiles(spark, folder):
    groups = defaultdict(list)
    for trade in read_rows(folder, "insider_trades"):
        if trade["value"] is not None and math.isfinite(trade["value"]):
            groups[trade["filing_date"].replace(day=1), trade["trade_type"]].append(
                abs(trade["value"])
            )
    result = collect_rows(trading.approx_value_quantiles(spark, folder))
    assert len(result) == len(groups)
    for row in result:
        values = groups[row["month"], row["trade_type"]]
        assert row["n"] == len(values)
        assert_quantiles(values, {0.5: row["p50"], 0.9: row["p90"], 0.99: row["p99"]})


def test_fetch_latency(spark, folder):
    latencies_by_day = defaultdict(list)
    for attempt in {
        row["attempt_id"]: row for row in read_rows(folder, "fetch_log")
    }.values():
        if attempt["elapsed_ms"] is not None:
            latencies_by_day[attempt["started_at"].date()].append(attempt["elapsed_ms"])
    result = collect_rows(crawling.approx_fetch_latency(spark, folder))
    assert len(result) == len(latencies_by_day)
    for row in result:
        latencies = latencies_by_day[row["day"]]
        assert (row["n"], row["max_ms"]) == (len(latencies), max(latencies))
        assert_quantiles(
            latencies, {0.5: row["p50_ms"], 0.95: row["p95_ms"], 0.99: row["p99_ms"]}
        )

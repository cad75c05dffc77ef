"""Approximate distinct counts and quantiles, using sketches to bound memory for any group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import finite_or_null
from ledgerlake.functions.times import month_start, utc_date
from ledgerlake.functions.trades import insider_key

# 2^14 buckets keep a distinct count's standard error below 1%; small sets are counted exactly.
_SKETCH_BITS = 14

# Limits a quantile's rank error to 0.1% of the rows in its group.
_QUANTILE_ACCURACY = 1_000


def build_monthly_sketches(ledger: DataFrame) -> DataFrame:
    """Count trades and build mergeable HLL sketches of insiders and tickers per filing month."""
    return ledger.groupBy(month_start("filing_date").alias("month")).agg(
        F.count("*").alias("n_trades"),
        _build_hll_sketch(insider_key()).alias("insiders"),
        _build_hll_sketch(F.col("ticker")).alias("tickers"),
    )


def estimate_active_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct insiders and tickers per month, per year and overall (`all`).

    `sketches` is the output of `build_monthly_sketches`.
    """
    year = F.format_string("%04d", F.year("month"))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("insiders", "tickers")
    ]
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_trades").alias("n_trades"), *estimates)


def estimate_source_yield(trades: DataFrame) -> DataFrame:
    """Count parsed rows and estimate the number of distinct trades per source."""
    estimate = F.hll_sketch_estimate(_build_hll_sketch(F.col("hash_id")))
    return trades.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.least(estimate, F.count("*")).alias("distinct_trades"),
    )


def estimate_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute trade value per filing month and trade type."""
    groups = ledger.filter(finite_or_null("value").isNotNull()).groupBy(
        month_start("filing_date").alias("month"), "trade_type"
    )
    quantiles = _approx_quantiles(F.abs("value"), p50=0.5, p90=0.9, p99=0.99)
    return groups.agg(F.count("*").alias("n"), *quantiles)


def estimate_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 latency and the maximum latency per UTC day."""
    by_day = attempts.filter(F.isnotnull("elapsed_ms")).groupBy(
        utc_date("started_at").alias("day")
    )
    quantiles = _approx_quantiles(
        F.col("elapsed_ms"), p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
    )
    return by_day.agg(
        F.count("*").alias("n"), F.max("elapsed_ms").alias("max_ms"), *quantiles
    )


def _build_hll_sketch(value: Column) -> Column:
    # Hash the value first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(value), _SKETCH_BITS)


def _approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    estimates = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]

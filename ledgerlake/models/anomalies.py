"""Anomaly scoring of trades against per-insider and per-stock baselines."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.functions.common import finite_or_null
from ledgerlake.functions.trades import insider_key
from ledgerlake.operators.merge import skew_safe_join

# Prior weight, in trades, used to shrink a group's statistics toward those of its parent group.
_PRIOR_TRADES = 3

# Variance floor that keeps z-scores finite when a baseline has zero variance.
_MIN_VARIANCE = 0.05

_FEATURES = ("size", "timing", "direction")


def score_trades(ledger: DataFrame) -> DataFrame:
    """Compute `size_score`, `timing_score`, `direction_score` and an overall `score` per trade.

    Size is the log trade value, timing is the log filing delay in days, and direction is whether
    shares were acquired. Each score is an absolute z-score against the insider's other trades in
    the same stock. Small samples are shrunk toward the stock's other trades, and those toward the
    whole ledger. A missing feature scores 0. `score` is the Euclidean norm of the three scores.
    """
    filing_delay = F.datediff("filing_date", "trade_date")
    trades = ledger.select(
        "id",
        "ticker",
        insider_key(),
        F.log(F.abs(finite_or_null("value"))).alias("size"),
        (F.signum(filing_delay) * F.log1p(F.abs(filing_delay))).alias("timing"),
        (F.col("quantity") > 0).cast("double").alias("direction"),
    )
    power_sums = [_power_sums(feature).alias(feature) for feature in _FEATURES]
    global_stats = trades.agg(*power_sums).first()
    with_stats = trades
    for level, key in (("stock", ["ticker"]), ("own", ["ticker", "insider"])):
        group_stats = trades.groupBy(*key).agg(F.struct(*power_sums).alias(level))
        with_stats = skew_safe_join(with_stats, group_stats, key)

    scores = {
        f"{feature}_score": _abs_z_score(feature, global_stats[feature])
        for feature in _FEATURES
    }
    l2_norm = F.sqrt(sum(F.col(name) ** 2 for name in scores)).alias("score")
    return with_stats.withColumns(scores).select(
        "id", "ticker", "insider", *scores, l2_norm
    )


def _power_sums(feature: str) -> Column:
    value = F.zeroifnull(feature)
    return F.struct(
        F.count(feature).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value**2).alias("squares"),
    )


def _abs_z_score(feature: str, global_stats: Row) -> Column:
    value = F.col(feature)
    n, total, sum_squares = global_stats
    mean, mean_square = (total / n, sum_squares / n) if n else (0.0, 0.0)
    for level in ("stock", "own"):
        # Use leave-one-out sums so that an outlier can't bias its own baseline.
        group_stats = F.col(f"{level}.{feature}")
        weight = group_stats["n"] - 1 + _PRIOR_TRADES
        mean = (group_stats["sum"] - value + mean * _PRIOR_TRADES) / weight
        mean_square = (
            group_stats["squares"] - value**2 + mean_square * _PRIOR_TRADES
        ) / weight
    stddev = F.sqrt(F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE)))
    return F.zeroifnull(F.abs(value - mean) / stddev)

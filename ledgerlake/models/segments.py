"""Clustering of insiders by their proportions of purchases, sales and awards."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.trades import (
    AWARD,
    PURCHASE,
    SALE,
    SALE_AFTER_EXERCISE,
    insider_key,
)
from ledgerlake.runtime import materialize

_SHARES = {
    "buy_share": PURCHASE,
    "sell_share": SALE,
    "exercise_share": SALE_AFTER_EXERCISE,
    "award_share": AWARD,
}


def compute_trade_type_shares(ledger: DataFrame, min_trades: int = 5) -> DataFrame:
    """Compute the proportions of four trade types per insider with at least `min_trades` trades."""
    shares = [
        (F.count_if(F.col("trade_type") == code) / F.count("*")).alias(name)
        for name, code in _SHARES.items()
    ]
    profiles = ledger.groupBy(insider_key()).agg(
        F.count("*").alias("n_trades"), *shares
    )
    return profiles.filter(F.col("n_trades") >= min_trades)


def segment_insiders(
    profiles: DataFrame, n_segments: int = 4, n_starts: int = 3
) -> DataFrame:
    """Add each insider's `segment`, using the lowest-cost model from `n_starts` k-means runs.

    Insiders with identical trade type proportions are aggregated into one weighted point.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vector = array_to_vector(F.array(*_SHARES))
    weighted_points = materialize(
        profiles.groupBy(*_SHARES)
        .count()
        .orderBy(*_SHARES)
        .withColumn("features", vector)
    )
    kmeans = KMeans(
        k=n_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        solver="row",
    )
    models = [kmeans.setSeed(seed).fit(weighted_points) for seed in range(n_starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", vector)).drop(
        "features"
    )

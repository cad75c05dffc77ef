"""Trade type prediction for trades stored with an unknown type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import finite_or_null, first_matching_label

MIN_SUPPORT = 20


def suggest_types(training_df: DataFrame, trades: DataFrame) -> DataFrame:
    """Add `predicted_type`, the most frequent type among training trades with matching features.

    Features are ordered from most to least informative. If fewer than `MIN_SUPPORT` training
    trades match on all of them, the model backs off to progressively shorter prefixes. It is a
    frequency table built in one pass, so it does not depend on how the input is partitioned.
    """
    features = _trade_features()
    feature_counts = training_df.groupBy(features.alias("traits"), "trade_type").count()
    prefix_counts = (
        _explode_feature_prefixes(feature_counts)
        .groupBy("pattern", "trade_type")
        .agg(F.sum("count").alias("n"))
    )
    most_frequent_types = prefix_counts.groupBy("pattern").agg(
        F.max_by("trade_type", F.struct("n", "trade_type")).alias("commonest"),
        F.sum("n").alias("support"),
    )
    model = most_frequent_types.filter(
        (F.col("support") >= MIN_SUPPORT) | (F.size("pattern") == 0)
    )

    with_features = trades.withColumn("traits", features)
    matches = _explode_feature_prefixes(with_features.select("traits").distinct()).join(
        model, "pattern"
    )
    longest_match = F.max_by("commonest", F.size("pattern")).alias("predicted_type")
    # There are only a few thousand possible feature combinations, which bounds the broadcast size.
    predictions = F.broadcast(matches.groupBy("traits").agg(longest_match))
    return with_features.join(predictions, "traits", "left").drop("traits")


def _explode_feature_prefixes(df: DataFrame) -> DataFrame:
    """Return one row per prefix of `traits`, including the empty prefix."""
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size("traits")), lambda n: F.slice("traits", 1, n)
    )
    return df.withColumn("pattern", F.explode(prefixes))


def _trade_features() -> Column:
    def bucket_by_magnitude(
        number: Column, min_exponent: int, max_exponent: int
    ) -> Column:
        exponent = F.floor(F.log10(F.abs(finite_or_null(number))))
        return F.least(F.greatest(exponent, F.lit(min_exponent)), F.lit(max_exponent))

    quantity = F.col("quantity")
    title = F.col("title")
    features = [
        F.signum(quantity),
        F.col("price") == 0,
        quantity % 100 == 0,
        bucket_by_magnitude(F.col("delta_own"), -3, 0),
        first_matching_label(
            {"owner": title.contains("%"), "director": title.rlike("(?i)dir")},
            "officer",
        ),
        bucket_by_magnitude(quantity.cast("double"), 2, 5),
    ]
    return F.array(
        *[F.coalesce(feature.cast("string"), F.lit("?")) for feature in features]
    )

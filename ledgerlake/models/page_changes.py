"""Page change prediction, so that sources that rarely change can be polled less often."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import SECONDS_PER_HOUR, seconds_between
from ledgerlake.operators.ordered import Ordered
from ledgerlake.operators.pages import usable
from ledgerlake.runtime import materialize
from ledgerlake.schemas import PAGE_ORDER

_LONG_WAIT_SECONDS = 6 * SECONDS_PER_HOUR


def build_change_examples(snapshots: DataFrame) -> DataFrame:
    """Build a `changed` label and `features` for each usable snapshot except a source's first.

    Features use only information available before the fetch: the interval since the previous
    fetch, whether the URL changed, properties of the previous page, and outcome counts for earlier
    short and long intervals.
    """
    pages = usable(snapshots).select(
        "source_name",
        *PAGE_ORDER,
        "content_hash",
        "url",
        F.octet_length("html").alias("n_bytes"),
        F.substring_index("html", "</table>", -1)
        .rlike(r"\d\d:\d\d")
        .alias("has_clock_in_footer"),
    )
    fetch_interval = seconds_between("previous.fetched_at", "fetched_at")
    changed = F.col("changed")
    is_long_interval = fetch_interval > _LONG_WAIT_SECONDS
    outcomes = {
        "short_changed": ~is_long_interval & changed,
        "short_unchanged": ~is_long_interval & ~changed,
        "long_changed": is_long_interval & changed,
        "long_unchanged": is_long_interval & ~changed,
    }
    history = (
        Ordered.of(materialize(pages), ["source_name"], PAGE_ORDER)
        .with_previous(previous=F.struct(*pages.columns))
        .with_columns(changed=F.col("content_hash") != F.col("previous.content_hash"))
        .with_total_before(
            **{name: outcome.cast("int") for name, outcome in outcomes.items()}
        )
    )
    features = [
        F.log1p(fetch_interval),
        F.log1p(fetch_interval / _LONG_WAIT_SECONDS),
        fetch_interval == 0,
        F.col("url") != F.col("previous.url"),
        F.col("previous.has_clock_in_footer"),
        F.log("previous.n_bytes"),
        *[F.log1p(name) for name in outcomes],
    ]
    vector = F.array(*[feature.cast("double") for feature in features]).alias(
        "features"
    )
    examples = history.rows.filter(F.isnotnull("previous"))
    return examples.select("source_name", *PAGE_ORDER, "changed", vector)


def forecast_changes(training_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the change `probability` using logistic regression, or 0.5 without training data."""
    if training_df.isEmpty():
        return examples.withColumn("probability", F.lit(0.5))
    vector = array_to_vector(F.col("features"))
    labelled = training_df.select(
        vector.alias("features"), F.col("changed").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labelled)
    # Send only the weights to the executors. The model references its session through its training
    # summary, and a session that has ever observed a metric can't be serialized.
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = (
        sum(F.col("features")[index] * weight for index, weight in weights)
        + model.intercept
    )
    return examples.withColumn("probability", 1 / (1 + F.exp(-margin))).drop("features")

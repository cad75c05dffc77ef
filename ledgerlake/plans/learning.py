"""ML queries. Supervised models train on data before a cut-off and score the remaining rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.trades import UNKNOWN
from ledgerlake.models import (
    anomalies,
    column_fields,
    page_changes,
    segments,
    trade_types,
)
from ledgerlake.operators.pages import parse_once_per_content
from ledgerlake.runtime import materialize
from ledgerlake.sources.inputs import read_ledger, read_table

FILING_CUT_OFF = date(2024, 3, 1)
FETCH_CUT_OFF = datetime(2024, 6, 17, tzinfo=UTC)


def predict_trade_types(
    spark: SparkSession, folder: str, cut_off: date = FILING_CUT_OFF
) -> DataFrame:
    """Predict a type for each trade stored as unknown or filed on or after the cut-off."""
    ledger = read_ledger(spark, folder)
    is_training = (F.col("filing_date") < cut_off) & (F.col("trade_type") != UNKNOWN)
    predictions = trade_types.suggest_types(
        ledger.filter(is_training), ledger.filter(~is_training)
    )
    return predictions.select("id", "trade_type", "predicted_type")


def infer_column_fields(
    spark: SparkSession, folder: str, cut_off: datetime = FETCH_CUT_OFF
) -> DataFrame:
    """Predict each column's field from its cells, for pages fetched at or after the cut-off."""
    snapshots = read_table(spark, folder, "page_snapshots")
    column_features = materialize(
        parse_once_per_content(snapshots, column_fields.describe_columns)
    )
    is_before_cut_off = F.col("fetched_at") < cut_off
    training = column_features.filter(is_before_cut_off & F.isnotnull("known_field"))
    predictions = column_fields.infer_fields(
        training, column_features.filter(~is_before_cut_off)
    )
    return predictions.select(
        "snapshot_id", "col_idx", "known_field", "predicted_field"
    )


def forecast_page_changes(
    spark: SparkSession, folder: str, cut_off: datetime = FETCH_CUT_OFF
) -> DataFrame:
    """Return the change probability and actual outcome of each fetch at or after the cut-off."""
    examples = materialize(
        page_changes.build_change_examples(read_table(spark, folder, "page_snapshots"))
    )
    is_training = F.col("fetched_at") < cut_off
    forecasts = page_changes.forecast_changes(
        examples.filter(is_training), examples.filter(~is_training)
    )
    return forecasts.select("snapshot_id", "source_name", "changed", "probability")


def insider_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster insiders into four segments by their distribution of trade types."""
    return segments.segment_insiders(
        segments.compute_trade_type_shares(read_ledger(spark, folder))
    )


def unusual_trade_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each trade's size, timing and direction are for its insider and stock."""
    return anomalies.score_trades(read_ledger(spark, folder))

"""Reports on changes between consecutive usable snapshots of each source.

Each distinct page is reduced to hashes and counts once, and only those summaries are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.common import differs, first_matching_label
from ledgerlake.functions.text import clean_text
from ledgerlake.operators.changes import content_changed, with_state
from ledgerlake.operators.ordered import Ordered
from ledgerlake.operators.pages import (
    is_usable,
    get_latest_page_metadata,
    parse_once_per_content,
    usable,
    fetch_succeeded,
)
from ledgerlake.operators.tables import extract_trade_tables
from ledgerlake.operators.trade_pages import page_rows, summarize_pages
from ledgerlake.runtime import materialize
from ledgerlake.schemas import PAGE_ORDER

_PAGE_KEY_COLUMNS = ("source_name", *PAGE_ORDER)


def detect_content_changes(snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Classify each source's latest page as `new`, `changed` or `unchanged` without parsing it."""
    latest_pages = with_state(get_latest_page_metadata(snapshots), state)
    verdict = first_matching_label(
        {"new": ~F.col("has_state"), "changed": content_changed()}, "unchanged"
    )
    return latest_pages.select(
        "source_name", "snapshot_id", "content_hash", verdict.alias("verdict")
    )


def get_content_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each source's consecutive snapshots with identical content into one version row.

    Versions are numbered from 1 and identified by their first snapshot.
    """
    hashes = materialize(usable(snapshots).select(*_PAGE_KEY_COLUMNS, "content_hash"))
    change_flag = differs("content_hash", "previous_hash").cast("int")
    versioned_snapshots = (
        Ordered.of(hashes, ["source_name"], PAGE_ORDER)
        .with_previous(previous_hash=F.col("content_hash"))
        .with_total_before(n_started=change_flag)
        .rows.withColumn("version", (F.col("n_started") + change_flag).cast("int"))
    )
    versions = versioned_snapshots.groupBy("source_name", "version").agg(
        F.min_by("snapshot_id", F.struct(*PAGE_ORDER)).alias("snapshot_id"),
        F.min("content_hash").alias("content_hash"),
        F.min("fetched_at").alias("valid_from"),
        F.count("*").alias("n_snapshots"),
    )
    end_times = versions.selectExpr(
        "source_name", "version - 1 as version", "valid_from as valid_to"
    )
    return versions.join(end_times, ["source_name", "version"], "left").select(
        *versions.columns[:-1], "valid_to", "n_snapshots"
    )


def compute_trade_diffs(snapshots: DataFrame) -> DataFrame:
    """Count the trades added, dropped and shared between consecutive pages.

    No overlap between two non-empty pages is flagged, as trades may have been missed in between.
    """
    n_shared = F.col("n_shared")
    return (
        _with_previous_page(snapshots, "trades")
        .withColumn(
            "n_shared",
            F.size(F.array_intersect("trades", "previous.trades")).cast("bigint"),
        )
        .select(
            "snapshot_id",
            "source_name",
            F.col("previous.snapshot_id").alias("previous_id"),
            (F.size("trades") - n_shared).alias("n_added"),
            (F.size("previous.trades") - n_shared).alias("n_dropped"),
            n_shared,
        )
        .withColumn(
            "possible_gap", (n_shared == 0) & (F.least("n_added", "n_dropped") > 0)
        )
    )


def compute_detector_accuracy(snapshots: DataFrame) -> DataFrame:
    """Count new-trade detection errors per source for the top-row check and the content hash."""
    has_new_trades = F.size(F.array_except("trades", "previous.trades")) > 0
    head_hash_changed = F.isnotnull("head_hash") & differs(
        "head_hash", "previous.head_hash"
    )
    content_hash_changed = F.col("content_hash") != F.col("previous.content_hash")
    pairs = _with_previous_page(snapshots, "trades", "head_hash", "content_hash")
    return pairs.groupBy("source_name").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(has_new_trades).alias("n_news"),
        F.count_if(has_new_trades & ~head_hash_changed).alias("n_check_missed"),
        F.count_if(~has_new_trades & head_hash_changed).alias("n_check_false"),
        F.count_if(~has_new_trades & content_hash_changed).alias("n_content_false"),
    )


def detect_layout_changes(snapshots: DataFrame) -> DataFrame:
    """Return pages whose table detection rule or fields differ from the previous page's."""
    pairs = _with_previous_page(snapshots, "rule", "layout", "n_parsed")
    has_drifted = differs("rule", "previous.rule") | differs(
        "layout", "previous.layout"
    )
    return pairs.filter(has_drifted).selectExpr(
        "snapshot_id",
        "source_name",
        "previous.rule as old_rule",
        "rule as new_rule",
        "previous.layout as old_fields",
        "layout as new_fields",
        "previous.n_parsed as old_trades",
        "n_parsed as new_trades",
    )


def find_unresolved_headers(snapshots: DataFrame) -> DataFrame:
    """Return headers with no exact match in the header dictionary, with occurrence counts."""
    tables = extract_trade_tables(snapshots.filter(fetch_succeeded()))
    columns = tables.select(
        *_PAGE_KEY_COLUMNS, F.inline(F.arrays_zip("headers", "fields", "matched_by"))
    )
    header = F.lower(clean_text("headers")).alias("header")
    field = F.when(F.col("matched_by") == "partial", F.col("fields")).alias("field")
    return (
        columns.filter(F.col("matched_by") != "exact")
        .groupBy(header, field)
        .agg(
            F.count("*").alias("n_columns"),
            F.count_distinct("snapshot_id").alias("n_snapshots"),
            F.count_distinct("source_name").alias("n_sources"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def compute_reject_rates(rows: DataFrame) -> DataFrame:
    """Compute the count, rate and last occurrence of rejected table rows per source and reason."""
    reason_counts = (
        rows.filter(F.isnotnull("row_idx"))
        .groupBy("source_name", "reason")
        .agg(F.count("*").alias("n_rows"), F.max("fetched_at").alias("last_seen_at"))
    )
    # Each window partition has only one row per reason, so high-volume sources cause no skew.
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source_name"))
    return reason_counts.withColumn("share", share).filter(F.isnotnull("reason"))


def _with_previous_page(snapshots: DataFrame, *summary_columns: str) -> DataFrame:
    """Return each page's summary columns, with the prior page's values in a `previous` struct.

    The first page of each source is excluded.
    """
    summaries = parse_once_per_content(
        snapshots.filter(is_usable()),
        lambda pages: summarize_pages(page_rows(pages), "rule", "layout"),
    )
    projected = materialize(summaries.select(*_PAGE_KEY_COLUMNS, *summary_columns))
    ordered = Ordered.of(projected, ["source_name"], PAGE_ORDER)
    paired = ordered.with_previous(previous=F.struct("snapshot_id", *summary_columns))
    return paired.rows.filter(F.isnotnull("previous"))

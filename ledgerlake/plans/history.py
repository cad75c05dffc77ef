"""Queries over the full page archive: page change history and trade coverage by source."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.pages import deduplicate_pages
from ledgerlake.operators.trade_pages import (
    parse_archive_rows,
    page_rows,
    parsed,
    filter_storable_trades,
)
from ledgerlake.reports import archive, coverage, estimates
from ledgerlake.runtime import work_folder
from ledgerlake.sources.inputs import read_ledger, read_snapshots, read_table
from ledgerlake.sources.table import Table


def changed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each source's latest page differs from its last parsed page."""
    state = read_table(spark, folder, "source_metadata")
    return archive.detect_content_changes(_read_archive(spark, folder), state)


def page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate consecutive snapshots with unchanged content and return the page versions."""
    snapshots = _read_archive(spark, folder)
    versions = archive.get_content_versions(snapshots)
    contents = snapshots.select("snapshot_id", "url", "html")
    compacted = contents.join(versions.hint("shuffle_hash"), "snapshot_id")
    table = Table(spark, work_folder(spark, "page-versions"), compacted.schema)
    return table.replace(compacted).select(versions.columns)


def snapshot_trade_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each snapshot's trades against the previous snapshot."""
    return archive.compute_trade_diffs(_read_archive(spark, folder))


def change_detector_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure both change detectors' false negatives and positives for new trades, per source."""
    return archive.compute_detector_accuracy(_read_archive(spark, folder))


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each source's layout changes and their effect on its trade count."""
    return archive.detect_layout_changes(_read_archive(spark, folder))


def doubtful_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return unresolved headers that could be added to the header mapping."""
    return archive.find_unresolved_headers(read_snapshots(spark, folder))


def reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's row rejection rate and rejection reasons."""
    return archive.compute_reject_rates(
        parse_archive_rows(_read_archive(spark, folder))
    )


def trade_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return where and when each trade was seen, and whether its duplicates conflict."""
    return coverage.get_trade_history(
        filter_storable_trades(parse_archive_rows(_read_archive(spark, folder)))
    )


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trades shared by each pair of sources."""
    return coverage.compute_source_overlaps(_read_archived_trades(spark, folder))


def covering_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Select the sources to poll in order to cover every trade."""
    return coverage.select_covering_sources(_read_archived_trades(spark, folder))


def lost_trade_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades missing from the ledger even though their page is considered scraped."""
    state = read_table(spark, folder, "source_metadata")
    return coverage.find_missing_trades(
        _read_archive(spark, folder), state, read_ledger(spark, folder)
    )


def approx_source_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's approximate distinct trade count with its parsed row count."""
    return estimates.estimate_source_yield(
        parsed(parse_archive_rows(_read_archive(spark, folder)))
    )


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_snapshots")


def _read_archived_trades(spark: SparkSession, folder: str) -> DataFrame:
    return filter_storable_trades(
        page_rows(deduplicate_pages(_read_archive(spark, folder)))
    )

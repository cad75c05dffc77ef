"""Operational queries for planning and monitoring fetches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.reports import crawl, estimates
from ledgerlake.sources.inputs import read_feed, read_table

STATE_TIME = datetime(2024, 6, 3, tzinfo=UTC)
"""Default as-of timestamp for determining which sources are due."""


def fetch_plan(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """List the URLs that a run over all active sources would fetch."""
    return crawl.plan_fetches(
        read_table(spark, folder, "source_registry"), site.base_url
    )


def source_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each requested source would run, or is unknown, disabled or missing a path."""
    requests = read_table(spark, folder, "run_requests")
    return crawl.validate_run_requests(
        requests, read_table(spark, folder, "source_registry")
    )


def source_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored state of each requested source."""
    requests = read_table(spark, folder, "run_requests")
    return crawl.get_requested_source_state(
        requests, read_table(spark, folder, "source_metadata")
    )


def sources_due(
    spark: SparkSession, folder: str, now: datetime = STATE_TIME
) -> DataFrame:
    """Report which active sources are due for a check or a full refresh."""
    registry = read_table(spark, folder, "source_registry")
    return crawl.get_due_sources(
        registry, read_table(spark, folder, "source_metadata"), now
    )


def fetch_status_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetch attempts per source and day by status class."""
    return crawl.count_attempts_by_status(_read_fetch_log(spark, folder))


def request_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate attempts per request to show how often failed fetches succeed on retry."""
    return crawl.classify_request_outcomes(_read_fetch_log(spark, folder))


def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a source had three or more consecutive failed requests."""
    return crawl.find_outages(_read_fetch_log(spark, folder))


def request_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fetcher's crawl delay violations per day."""
    return crawl.count_pacing_violations(_read_fetch_log(spark, folder))


def fresh_snapshot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For each fetch attempt, find the stored snapshot that was fresh enough to use instead."""
    snapshots = read_table(spark, folder, "page_snapshots")
    return crawl.find_fresh_snapshots(_read_fetch_log(spark, folder), snapshots)


def approx_fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the site's daily latency quantiles, for tuning timeouts and request pacing."""
    return estimates.estimate_latency_quantiles(_read_fetch_log(spark, folder))


def _read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "fetch_log")

"""Fetch planning and monitoring. Reports on the fetch log expect deduplicated attempts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import defaults
from ledgerlake.functions.common import first_matching_label
from ledgerlake.functions.fetches import (
    HTTP_OK,
    has_failed,
    is_rate_limited,
    classify_status,
)
from ledgerlake.functions.links import page_url
from ledgerlake.functions.times import MICROS_PER_SECOND, seconds_between, utc_date
from ledgerlake.operators.changes import with_state
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.ordered import Ordered, as_of_join
from ledgerlake.operators.pages import active_sources, validate_requests
from ledgerlake.schemas import STATE_COLUMNS


def plan_fetches(
    registry: DataFrame,
    base_url: str = defaults.BASE_URL,
    max_rows: int = defaults.MAX_ROWS_PER_SOURCE,
) -> DataFrame:
    """Return the `url` of each active source and the number of sources that share it."""
    url = page_url("url_path", base_url, max_rows).alias("url")
    urls = active_sources(registry).select("source_name", url)
    url_counts = urls.groupBy("url").agg(F.count("*").alias("n_sharing"))
    return skew_safe_join(urls, url_counts, ["url"]).select(
        "source_name", "url", "n_sharing"
    )


def validate_run_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Report whether each requested source would be included in its run, and the reason if not."""
    distinct_requests = requests.select("run_id", "command", "source_name").distinct()
    return validate_requests(
        distinct_requests, registry, unset_counts=F.col("command") != "full"
    )


def get_requested_source_state(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Return the stored state of each source requested by a run."""
    run_counts = requests.groupBy("source_name").agg(
        F.count_distinct("run_id").alias("n_runs")
    )
    found = F.col("has_state").alias("found")
    return with_state(run_counts, state).select(
        *run_counts.columns, found, *STATE_COLUMNS[1:]
    )


def get_due_sources(
    registry: DataFrame,
    state: DataFrame,
    now: datetime,
    check_interval: int = defaults.CHECK_INTERVAL_SECONDS,
    full_refresh_interval: int = defaults.FULL_REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """Return the action each active source is `due` for: a `full` refresh, a `check` or `none`."""

    def is_overdue(age_column: str, interval: int) -> Column:
        return F.isnull(age_column) | (F.col(age_column) >= interval)

    ages = with_state(active_sources(registry), state).select(
        "source_name",
        seconds_between("last_successful_scrape_at", F.lit(now)).alias("since_scrape"),
        seconds_between("last_checked_at", F.lit(now)).alias("since_check"),
    )
    rules = {
        "full": is_overdue("since_scrape", full_refresh_interval),
        "check": is_overdue("since_check", check_interval),
    }
    return ages.withColumn("due", first_matching_label(rules, otherwise="none"))


def count_attempts_by_status(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, requests and elapsed time per source, UTC day and status class."""
    day = utc_date("started_at").alias("day")
    status_class = classify_status("status").alias("status_class")
    return attempts.groupBy("source_name", day, status_class).agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("request_id").alias("n_requests"),
        F.zeroifnull(F.sum("elapsed_ms")).alias("total_ms"),
    )


def classify_request_outcomes(attempts: DataFrame) -> DataFrame:
    """Classify each request as `failed`, `recovered` by a retry, or successful at `first_try`."""
    attempt = F.struct("attempt_no", "attempt_id", "source_name", "status")
    requests = attempts.groupBy("request_id").agg(
        F.max(attempt).alias("last"),
        F.min("started_at").alias("first_started_at"),
        F.count("*").alias("n_attempts"),
        F.count_if(is_rate_limited("status")).alias("n_rate_limited"),
    )
    rules = {
        "failed": has_failed("last.status"),
        "recovered": F.col("last.attempt_no") > 1,
    }
    return requests.select(
        "request_id",
        "last.source_name",
        "first_started_at",
        "n_attempts",
        "n_rate_limited",
        F.col("last.status").alias("final_status"),
        first_matching_label(rules, otherwise="first_try").alias("outcome"),
    )


def find_outages(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failed requests per source, with their recovery times."""
    sort_key = F.struct("first_started_at", "request_id")
    is_failed = F.col("outcome") == "failed"
    requests = classify_request_outcomes(attempts).select(
        "source_name", "first_started_at", "request_id", "outcome"
    )
    ordered = Ordered.of(requests, ["source_name"], ["first_started_at", "request_id"])

    # Group by the previous success, which a failure streak shares with the success that ends it.
    with_last_success = ordered.with_previous(
        last_success=F.when(~is_failed, F.col("request_id"))
    ).rows
    streaks = with_last_success.groupBy("source_name", "last_success").agg(
        F.min(sort_key).alias("first"),
        F.max(F.when(is_failed, F.col("first_started_at"))).alias("last_failed_at"),
        F.count_if(is_failed).alias("n_requests"),
        F.max(F.when(~is_failed, F.col("first_started_at"))).alias("recovered_at"),
    )
    return streaks.filter(F.col("n_requests") >= min_failures).select(
        "source_name",
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.first_started_at").alias("began_at"),
        "last_failed_at",
        "n_requests",
        "recovered_at",
    )


def count_pacing_violations(
    attempts: DataFrame, pause_seconds: float = defaults.REQUEST_PAUSE_SECONDS
) -> DataFrame:
    """Count attempts per UTC day that started less than `pause_seconds` after the previous one.

    Attempts are grouped into time buckets of `pause_seconds` to avoid sorting the log. Every
    attempt after the first in a bucket is a violation, and the first is compared with the last
    attempt of the previous bucket.
    """
    pause_micros = int(pause_seconds * MICROS_PER_SECOND)
    start_micros = F.unix_micros("started_at")
    bucket = (start_micros - F.pmod(start_micros, pause_micros)).alias("slot")
    # A bucket that spans midnight is split into one row per day.
    daily_buckets = attempts.groupBy(bucket, utc_date("started_at").alias("day")).agg(
        F.count("*").alias("n"),
        F.min(start_micros).alias("first"),
        F.max(start_micros).alias("last"),
    )
    buckets = daily_buckets.groupBy("slot").agg(
        F.min("first").alias("opening"), F.max("last").alias("last")
    )
    previous_buckets = buckets.select(
        (F.col("slot") + pause_micros).alias("slot"), F.col("last").alias("before")
    )
    pause_elapsed = F.isnull("before") | (
        F.col("first") - F.col("before") >= pause_micros
    )
    n_compliant = F.count_if((F.col("first") == F.col("opening")) & pause_elapsed)
    return (
        daily_buckets.join(buckets.drop("last"), "slot")
        .join(previous_buckets, "slot", "left")
        .groupBy("day")
        .agg(
            F.sum("n").alias("n_attempts"),
            (F.sum("n") - n_compliant).alias("n_too_soon"),
        )
    )


def find_fresh_snapshots(
    attempts: DataFrame,
    snapshots: DataFrame,
    ttl_seconds: int = defaults.PAGE_FRESH_SECONDS,
) -> DataFrame:
    """Match each attempt to the latest successful snapshot of its URL within the TTL, if any."""
    attempt_times = attempts.select(
        "attempt_id", "url", F.col("started_at").alias("time")
    )
    snapshot_times = snapshots.filter(F.col("status") == HTTP_OK).select(
        "snapshot_id", "url", F.col("fetched_at").alias("time")
    )
    age_micros = F.unix_micros("time") - F.unix_micros("found.time")
    is_fresh = age_micros <= ttl_seconds * MICROS_PER_SECOND
    return as_of_join(
        attempt_times, snapshot_times, ["url"], time="time", tie_break="snapshot_id"
    ).select(
        "attempt_id",
        F.when(is_fresh, F.col("found.snapshot_id")).alias("fresh_snapshot_id"),
        F.when(is_fresh, seconds_between("found.time", "time")).alias("age_seconds"),
    )

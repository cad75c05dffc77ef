"""Detect source updates from the top rows of their pages, and scrape the updated sources."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.jobs.heads import compute_head_hashes
from ledgerlake.jobs.scrape import ScrapeJob, ScrapeReport
from ledgerlake.jobs.selection import Selection, SourceNames, select
from ledgerlake.operators import changes
from ledgerlake.operators.merge import upsert
from ledgerlake.operators.pages import SELECTED, validate_requests
from ledgerlake.runtime import alongside, materialize_with_metrics
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """Results of an update check."""

    sources: DataFrame
    """One row per source, with its `result`, `has_update` and `head_hash`."""
    n_updated: int


def run_check(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    run_time: datetime,
    sources: SourceNames | None = None,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> CheckReport:
    """Check all active sources, or only the named ones, for new trades without storing any.

    Only the check timestamps in the source state are updated. Pages probed by an earlier check are
    not read or parsed again.
    """
    store = Store.open(spark, store_folder)
    return _check(
        store, select(store, input_folder, sources, unset_counts=True), run_time, site
    )


def run_cycle(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> tuple[CheckReport, ScrapeReport]:
    """Check all active sources, then scrape the updated ones by name, using the same pages."""
    store = Store.open(spark, store_folder)
    selection = select(store, input_folder, None, unset_counts=True)
    check_report = _check(store, selection, run_time, site)

    registry = read_table(spark, input_folder, "source_registry")
    updated_sources = check_report.sources.filter("has_update").select("source_name")
    validated = validate_requests(updated_sources, registry, unset_counts=F.lit(False))
    return (
        check_report,
        ScrapeJob(store, selection.limited_to(validated), run_time, site).finish(),
    )


def _check(
    store: Store, selection: Selection, run_time: datetime, site: SiteConfig
) -> CheckReport:
    """Write the check timestamps while probing pages, and commit them once probing succeeds."""
    check_times = selection.current.select(
        "source_name", F.lit(run_time).alias("last_checked_at")
    )
    with alongside(
        store.spark, lambda: _build_check_report(store, selection, site)
    ) as report_future:
        store.state.after(report_future).update(
            lambda state: state.patch(
                upsert(state.read(), check_times, state.key, keep_untouched=False)
            )
        )
    return report_future.result()


def _build_check_report(
    store: Store, selection: Selection, site: SiteConfig
) -> CheckReport:
    heads = selection.sources.join(
        compute_head_hashes(store, selection, site), "source_name", "left"
    )
    heads_with_state = changes.with_state(heads, store.state.read())
    result = F.when(F.col("verdict") == SELECTED, changes.check_result()).otherwise(
        F.col("verdict")
    )
    source_results, metrics = materialize_with_metrics(
        heads_with_state.select(
            "source_name",
            result.alias("result"),
            result.isin("first_seen", "changed").alias("has_update"),
            "head_hash",
        ),
        n_updated=F.count_if("has_update"),
    )
    log.info("The check found updates in %d sources.", metrics.n_updated)
    return CheckReport(source_results, metrics.n_updated)

"""Scraper runs: full, targeted, forced refresh, update check, resume and archive backfill."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs import check, loads, scrape
from ledgerlake.jobs.selection import select
from ledgerlake.plans.trial import RUN_TIME, run_concurrent_writes, trial_store
from ledgerlake.reports.store import summarize_sources
from ledgerlake.schemas import LEDGER_COLUMNS, STATE_COLUMNS, TRADE_FIELDS
from ledgerlake.sources.inputs import read_raw_rows, read_table
from ledgerlake.sources.store import Store

log = logging.getLogger(__name__)


def full_scrape(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Scrape every active source whose page has changed and return the inserted trades."""
    store = trial_store(spark, folder)
    report = scrape.run_scrape(spark, folder, store.root, run_time)
    return report.added.select(*LEDGER_COLUMNS).drop("id")


def source_state_after_scrape(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the source state that a full scrape persists for the next run."""
    store = trial_store(spark, folder)
    _create_full_scrape(store, folder, run_time).write_state()
    return store.state.read().select(*STATE_COLUMNS)


def live_store_lookup(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Scrape into a store and summarize each source using only that store.

    Per-source outcomes are written to the store's `scrape_outcomes` table.
    """
    store = trial_store(spark, folder)
    outcomes = scrape.run_scrape(spark, folder, store.root, run_time).sources
    table = store.table("scrape_outcomes", outcomes.schema)
    table.replace(outcomes)
    log.info("The outcome of each source is in %s.", table.path)
    return summarize_sources(spark, store.root, run_time)


def targeted_scrape(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Scrape the requested sources and return the outcome for each source name."""
    store = trial_store(spark, folder)
    requests = _read_run_requests(spark, folder, "full")
    return scrape.run_scrape(spark, folder, store.root, run_time, requests).sources


def forced_refresh(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reset and rescrape the sources flagged `force_refresh` and return the recovered trades."""
    store = trial_store(spark, folder)
    forced_requests = _read_run_requests(spark, folder, "full").filter("force_refresh")
    report = scrape.run_scrape(
        spark, folder, store.root, run_time, forced_requests, force=True
    )
    return report.added.select("hash_id", *TRADE_FIELDS)


def update_check(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check every active source for a new top trade and return results with stored check times."""
    store = trial_store(spark, folder)
    report = check.run_check(spark, folder, store.root, run_time)
    check_times = store.state.read().select("source_name", "last_checked_at")
    return report.sources.join(check_times, "source_name", "left")


def requested_check(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check the requested sources and return the result or rejection for each."""
    store = trial_store(spark, folder)
    requests = _read_run_requests(spark, folder, "check")
    return check.run_check(spark, folder, store.root, run_time, requests).sources


def monitor_cycle(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check every active source, scrape those with updates and return per-source outcomes."""
    store = trial_store(spark, folder)
    check_report, scrape_report = check.run_cycle(spark, folder, store.root, run_time)
    sources = check_report.sources.join(scrape_report.sources, "source_name", "left")
    return sources.join(store.state.read(), "source_name", "left").select(
        "source_name",
        "result",
        F.col("outcome").eqNullSafe("scraped").alias("parsed"),
        F.zeroifnull("n_inserted").alias("n_inserted"),
        F.col("last_scraped_newest_trade_hash").alias("newest_trade_hash"),
    )


def scrape_resume(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate recovery: interrupt a scrape before it writes state, then run two complete scrapes.

    Return per-source trade counts: initial, added by the recovery run and after the final run.
    """
    store = trial_store(spark, folder)
    initial_ledger = store.ledger.read()
    _create_full_scrape(store, folder, run_time).write_trades()

    scrape.run_scrape(spark, folder, store.root, run_time)
    recovered_ledger = store.ledger.read()
    scrape.run_scrape(spark, folder, store.root, run_time)

    final_by_source = store.ledger.read().groupBy("source")
    counts = final_by_source.agg(
        F.count("*").alias("n_after"), F.count_distinct("hash_id").alias("n_hashes")
    )
    for count_col, ledger in (
        ("n_before", initial_ledger),
        ("n_recovered", recovered_ledger),
    ):
        counts = counts.join(
            ledger.groupBy("source").agg(F.count("*").alias(count_col)),
            "source",
            "left",
        )
    return counts.fillna(0).selectExpr(
        "source", "n_before", "n_recovered - n_before as n_added", "n_after", "n_hashes"
    )


def concurrent_store_writes(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate concurrent writes to one ledger by a full scrape and a batch load of raw rows.

    One job commits first and the other recomputes its write against that commit. Return the
    inserted trades with the jobs that submitted (`offered_by`) and wrote (`stored_by`) each one.
    """
    store = trial_store(spark, folder)
    raw_rows = read_raw_rows(spark, folder)
    max_existing_id = store.ledger.greatest_id()
    jobs = {
        "scrape": lambda job_store: _create_full_scrape(
            job_store, folder, run_time
        ).finish(),
        "batch": lambda job_store: loads.store_raw_rows(job_store, raw_rows, run_time),
    }
    scraped, loaded = (
        trades.select("hash_id", F.lit(job_name).alias("job"))
        for job_name, trades in run_concurrent_writes(store, jobs).items()
    )
    offered_by = F.expr("if(min(job) = max(job), min(job), 'both') as offered_by")
    submissions = scraped.union(loaded).groupBy("hash_id").agg(offered_by)
    inserted = (
        store.ledger.read()
        .filter(F.col("id") > max_existing_id)
        .join(submissions, "hash_id", "left")
    )
    stored_by = F.nvl2("snapshot_id", F.lit("scrape"), F.lit("batch")).alias(
        "stored_by"
    )
    return inserted.select("hash_id", "id", *TRADE_FIELDS, "offered_by", stored_by)


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty store from all snapshots and return its ledger."""
    store = trial_store(spark)
    scrape.run_backfill(spark, folder, store.root)
    return store.ledger.read().select(*LEDGER_COLUMNS)


def _create_full_scrape(
    store: Store, folder: str, run_time: datetime
) -> scrape.ScrapeJob:
    return scrape.ScrapeJob(
        store, select(store, folder, None, unset_counts=False), run_time
    )


def _read_run_requests(spark: SparkSession, folder: str, command: str) -> DataFrame:
    return read_table(spark, folder, "run_requests").filter(F.col("command") == command)

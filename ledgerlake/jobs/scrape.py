"""Scrape trades from each source's landed pages into the ledger."""

import logging
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.jobs import page_writes
from ledgerlake.jobs.selection import Selection, SourceNames, select
from ledgerlake.operators import changes
from ledgerlake.operators.pages import SELECTED, Choice
from ledgerlake.runtime import alongside
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScrapeReport:
    """Results of a scrape."""

    added: DataFrame
    """The inserted ledger rows."""
    n_added: int
    sources: DataFrame
    """One row per source, with its `outcome`, `n_parsed`, `n_valid` and `n_inserted`."""


def run_scrape(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    run_time: datetime,
    sources: SourceNames | None = None,
    force: bool = False,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> ScrapeReport:
    """Store new trades from each source's current page, skipping unchanged pages.

    Processes all active sources, or only the named ones. `force` deletes their state first, so
    pages that appear unchanged are parsed as well.
    """
    store = Store.open(spark, store_folder)
    selection = select(store, input_folder, sources, unset_counts=False)
    if force:
        store.forget_sources(selection.sources)
    return ScrapeJob(store, selection, run_time, site).finish()


def run_backfill(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> DataFrame:
    """Store every snapshot's trades as of its fetch time and return the inserted ledger rows."""
    store = Store.open(spark, store_folder)
    fetch_time = F.col("fetched_at")
    snapshots = read_table(spark, input_folder, "page_snapshots")
    rows = page_writes.parse_landed_pages(snapshots, None, site)
    inserted = page_writes.store_trades(store, rows, fetch_time)
    page_writes.store_visits(store, page_writes.summarize_visits(rows), fetch_time)
    return inserted


class ScrapeJob:
    """A single scrape. The constructor parses changed pages; trades and state are written later.

    Unchanged pages are identified by the hash in the store's listing, so their HTML is never read.
    """

    def __init__(
        self,
        store: Store,
        selection: Selection,
        run_time: datetime,
        site: SiteConfig = DEFAULT_SITE_CONFIG,
    ) -> None:
        self._store = store
        self._sources = selection.sources
        self._now = F.lit(run_time)
        current = changes.with_state(selection.current, store.state.read())
        changed = Choice.of(current.filter(changes.content_changed()))
        self._rows = page_writes.parse_pages(changed.fetch(selection.snapshots), site)
        unchanged = current.filter(~changes.content_changed()).select(
            selection.current.columns
        )
        self._visits = page_writes.summarize_visits(self._rows).unionByName(
            unchanged.withColumn("parsed", F.lit(False)), allowMissingColumns=True
        )

    def finish(self) -> ScrapeReport:
        """Commit the trades, then the state that marks their pages as processed.

        If a run fails between the commits, the next run reparses those pages and finds their trades
        already in the ledger. The reverse order would lose them. Both writes are computed
        concurrently.
        """
        with alongside(self._store.spark, self.write_trades) as trades_future:
            self.write_state(after=trades_future)
        inserted = trades_future.result()
        n_inserted = inserted.count()
        log.info("The scrape stored %d new trades.", n_inserted)
        return ScrapeReport(inserted, n_inserted, self._outcomes(inserted))

    def write_trades(self) -> DataFrame:
        """Write the rejected rows and new trades, and return the inserted ledger rows."""
        return page_writes.store_trades(self._store, self._rows, self._now)

    def write_state(self, after: Future | None = None) -> None:
        """Record a visit for every source that had a page, along with hashes for parsed pages."""
        page_writes.store_visits(self._store, self._visits, self._now, after=after)

    def _outcomes(self, inserted: DataFrame) -> DataFrame:
        insert_counts = inserted.groupBy("snapshot_id").agg(
            F.count("*").alias("n_inserted")
        )
        visits = self._visits.join(insert_counts, "snapshot_id", "left")
        outcome = (
            F.when(F.col("verdict") != SELECTED, F.col("verdict"))
            .when(F.isnull("parsed"), "no_page")
            .when(F.col("parsed"), "scraped")
            .otherwise("unchanged")
        )
        counts = [
            F.zeroifnull(name).alias(name)
            for name in ("n_parsed", "n_valid", "n_inserted")
        ]
        sources = self._sources.join(visits, "source_name", "left")
        return sources.select("source_name", outcome.alias("outcome"), *counts)

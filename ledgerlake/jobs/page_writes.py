"""Shared steps for page ingestion jobs: parse pages once, write trades, and write source state."""

from concurrent.futures import Future
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import SiteConfig
from ledgerlake.operators import changes, trade_pages
from ledgerlake.operators.merge import fetch
from ledgerlake.runtime import materialize_with_metrics
from ledgerlake.schemas import PAGE_ORDER, ROW_ORDER, TRADE_FIELDS
from ledgerlake.sources.store import Store

_REQUIRED_COLUMNS = (
    *ROW_ORDER,
    "source_name",
    "hash_id",
    *TRADE_FIELDS,
    "reason",
    "payload",
)


class ParsedRows(NamedTuple):
    """Materialized `trade_pages.page_rows` output, with counts of storable and rejected rows."""

    rows: DataFrame
    n_storable: int
    n_rejected: int

    @classmethod
    def of(cls, rows: DataFrame, *extra_columns: str) -> "ParsedRows":
        """Materialize the rows, keeping the columns needed for writing plus `extra_columns`."""
        materialized, metrics = materialize_with_metrics(
            rows.select(*_REQUIRED_COLUMNS, *extra_columns),
            n_storable=F.count_if(trade_pages.is_storable()),
            n_rejected=F.count("reason"),
        )
        return cls(materialized, metrics.n_storable, metrics.n_rejected)


def parse_pages(pages: DataFrame, site: SiteConfig) -> ParsedRows:
    """Parse pages that already have a `content_hash` column."""
    return ParsedRows.of(trade_pages.page_rows(pages, site=site), "content_hash")


def parse_duplicate_pages(
    tables: DataFrame, duplicates: DataFrame, at_most: int, site: SiteConfig
) -> ParsedRows:
    """Parse duplicate pages by reusing their originals' `cut_tables`, joined on `first_id`."""
    originals = tables.withColumnRenamed("snapshot_id", "first_id").drop("fetched_at")
    matched = fetch(
        originals, duplicates.select("first_id", *PAGE_ORDER), "first_id", at_most
    )
    # Repartition to avoid skew: otherwise all copies of a page are parsed in its table's partition.
    repartitioned = matched.repartition(
        max(tables.rdd.getNumPartitions(), 1), "snapshot_id"
    )
    return ParsedRows.of(trade_pages.rows_of_tables(repartitioned, site=site))


def parse_landed_pages(
    snapshots: DataFrame, listing: DataFrame | None, site: SiteConfig
) -> ParsedRows:
    """Parse all snapshots, or only those in `listing`, including old and unchanged ones."""
    return ParsedRows.of(
        trade_pages.parse_archive_rows(snapshots, listing, site), "content_hash"
    )


def summarize_visits(parsed: ParsedRows) -> DataFrame:
    """Summarize each usable page in the parsed rows and flag it as `parsed`."""
    usable_rows = parsed.rows.filter(F.isnotnull("content_hash"))
    summaries = trade_pages.summarize_pages(
        usable_rows, "source_name", "fetched_at", "content_hash"
    )
    return summaries.drop("trades").withColumn("parsed", F.lit(True))


def store_trades(
    store: Store, parsed: ParsedRows, stored_at: Column, label: str | None = None
) -> DataFrame:
    """Write the rejected rows and new trades of parsed pages; return the inserted ledger rows."""
    trades = trade_pages.filter_storable_trades(parsed.rows)
    n_trades = parsed.n_storable
    insert = partial(
        store.add_trades, trades, ROW_ORDER, stored_at, label=label, at_most=n_trades
    )
    if not parsed.n_rejected:
        return insert()
    with store.quarantining(
        trade_pages.rejects(parsed.rows), label
    ) as quarantine_future:
        return insert(after=quarantine_future)


def store_visits(
    store: Store,
    visits: DataFrame,
    visited_at: Column,
    label: str | None = None,
    after: Future | None = None,
) -> None:
    """Update the source state to mark pages as processed; see `changes.apply_visits_to_state`.

    The update commits only once `after`, the write of those pages' trades, has succeeded.
    """
    if "is_full_refresh" not in visits.columns:
        visits = visits.withColumn("is_full_refresh", F.lit(None).cast("boolean"))
    timestamped = visits.withColumn("visited_at", visited_at)
    store.state.after(after).update(
        lambda state: state.patch(
            changes.apply_visits_to_state(state.read(), timestamped), label
        )
    )

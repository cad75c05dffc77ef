"""Continuous monitoring: periodic full refreshes, with lightweight checks that scrape on change."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.defaults import (
    CHECK_INTERVAL_SECONDS,
    FULL_REFRESH_INTERVAL_SECONDS,
    DEFAULT_SITE_CONFIG,
    SiteConfig,
)
from ledgerlake.jobs.page_writes import (
    parse_duplicate_pages,
    store_trades,
    store_visits,
)
from ledgerlake.operators import changes, pages, trade_pages
from ledgerlake.operators.merge import fetch, skew_safe_join, prefilter_by_keys
from ledgerlake.operators.ordered import with_global_index
from ledgerlake.runtime import (
    alongside,
    repartition_evenly,
    materialize,
    materialize_with_metrics,
    materialize_sized,
    release_materialized,
)
from ledgerlake.schemas import BOOLEAN, LONG, PAGE_ORDER, STRING, schema
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table
from ledgerlake.streaming import control

PAGES_PER_SLICE = 500_000
"""A larger backlog is processed and committed in slices of this many pages, oldest first."""

_PAGES_PER_TASK = 10_000
_CONTENT_KEY = ["source_name", "content_hash"]
_CYCLE_LOG_SCHEMA = schema(
    snapshot_id=LONG, source_name=STRING, cycle=STRING, parsed=BOOLEAN, n_inserted=LONG
)


def get_cycle_log_table(store: Store) -> Table:
    """Return the table that logs each page's cycle type (`full` or `check`) and outcome."""
    return store.table(
        "monitor_cycles", _CYCLE_LOG_SCHEMA, ["snapshot_id"], sort_by=["snapshot_id"]
    )


def start_monitor(
    store: Store,
    snapshots: DataFrame,
    registry: DataFrame,
    check_interval: int | None = CHECK_INTERVAL_SECONDS,
    full_refresh_interval: int = FULL_REFRESH_INTERVAL_SECONDS,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> StreamingQuery:
    """Monitor the active sources in a stream of snapshots using `changes.replay_monitor_cycles`.

    New pages are processed every `check_interval` seconds; with None the monitor catches up and
    stops. As long as pages arrive in fetch order, results don't depend on batch boundaries. A page
    that arrives after a newer one from its source is logged as a check and its new trades are
    stored, but the state is not updated. Registry changes take effect on restart.
    """
    handler = partial(monitor_batch, store, registry, full_refresh_interval, site=site)
    return control.start(
        store, "monitor", snapshots.filter(pages.is_usable()), handler, check_interval
    )


def monitor_batch(
    store: Store,
    registry: DataFrame,
    full_refresh_interval: int,
    snapshots: DataFrame,
    label: str,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> None:
    """Process one batch of usable snapshots, resuming after the last committed slice.

    Each slice commits the state last, so a retried slice starts from the same state, reaches
    the same decisions and skips the writes it has already committed.
    """
    state = store.state.pinned()
    pages_with_state, metrics = _join_source_state(
        pages.to_page_metadata(snapshots), registry, state
    )
    labels = [
        f"{label}.{index}"
        for index in range(math.ceil(metrics.n_rows / PAGES_PER_SLICE))
    ]
    committed_indices = [
        index
        for index, slice_label in enumerate(labels)
        if state.written(slice_label) is not None
    ]
    pending_indices = range(max(committed_indices, default=-1) + 1, len(labels))
    if not pending_indices:
        return
    process_slice = partial(_process_slice, store, full_refresh_interval, site)
    if len(labels) == 1:
        process_slice(snapshots, pages_with_state, metrics, labels[0])
        return
    page_metadata = pages_with_state.select(pages.to_page_metadata(snapshots).columns)
    with backlog_slices(snapshots, page_metadata, pending_indices) as slices:
        for index, (slice_snapshots, slice_metadata) in zip(pending_indices, slices):
            process_slice(
                slice_snapshots,
                *_join_source_state(slice_metadata, registry, store.state),
                labels[index],
            )


@contextmanager
def backlog_slices(
    snapshots: DataFrame, listed: DataFrame, numbers: range
) -> Iterator[Iterator[tuple[DataFrame, DataFrame]]]:
    """For each slice in `numbers`, provide the snapshots in its time range and its page metadata.

    Filters are not pushed down to a micro-batch's files, so every slice would scan the whole
    backlog. It is therefore materialized once in its existing order, letting each slice skip row
    groups outside its time range. That copy is removed when the context exits.
    """
    time_columns = {"fetch_micros": F.unix_micros("fetched_at")}
    materialized_snapshots = materialize_sized(snapshots.withColumns(time_columns))
    indexed_metadata = materialize_sized(
        with_global_index(listed, PAGE_ORDER).withColumns(time_columns)
    )

    def get_slice(index: int) -> tuple[DataFrame, DataFrame]:
        offset = index * PAGES_PER_SLICE
        slice_metadata = indexed_metadata.filter(
            F.col("place").between(offset, offset + PAGES_PER_SLICE - 1)
        )
        time_range = slice_metadata.agg(
            F.min("fetch_micros"), F.max("fetch_micros")
        ).first()
        slice_snapshots = materialized_snapshots.filter(
            F.col("fetch_micros").between(*time_range)
        )
        return slice_snapshots.drop(*time_columns), slice_metadata.drop(
            "place", *time_columns
        )

    try:
        yield map(get_slice, numbers)
    finally:
        release_materialized(materialized_snapshots, indexed_metadata)


def _join_source_state(
    listed: DataFrame, registry: DataFrame, state: Table
) -> tuple[DataFrame, Row]:
    """Return pages of active sources joined to their state, plus input and late page counts."""
    sources_with_state = changes.with_state(
        pages.active_sources(registry), state.read()
    )
    joined_df = skew_safe_join(listed, sources_with_state, ["source_name"], "left")
    pages_with_state, metrics = materialize_with_metrics(
        joined_df, n_late=F.count_if(changes.is_late())
    )
    return pages_with_state.filter(F.isnotnull("has_state")), metrics


def _process_slice(
    store: Store,
    full_refresh_interval: int,
    site: SiteConfig,
    snapshots: DataFrame,
    landed: DataFrame,
    figures: Row,
    label: str,
) -> None:
    """Process one slice. Every Spark action is a write that also collects the next step's metrics."""
    n_pages = figures.n_rows
    html_tables = materialize(
        trade_pages.cut_tables(_select_pages_to_parse(snapshots, landed, n_pages), site)
    )
    top_hashes = trade_pages.get_top_trade_hashes(html_tables, *_CONTENT_KEY, site=site)
    pages_with_hashes = skew_safe_join(
        landed,
        top_hashes.withColumnRenamed("snapshot_id", "first_id"),
        _CONTENT_KEY,
        "left",
    )
    in_order_pages = pages_with_hashes.filter(~changes.is_late())
    visits = cycles = materialize(
        changes.replay_monitor_cycles(in_order_pages, full_refresh_interval, n_pages)
    )
    if figures.n_late:
        late_pages, late_ids = (
            df.filter(changes.is_late()) for df in (pages_with_hashes, landed)
        )
        logged_cycles = prefilter_by_keys(
            get_cycle_log_table(store).read(), late_ids, ["snapshot_id"]
        )
        unlogged_pages = late_pages.join(logged_cycles, "snapshot_id", "left_anti")
        late_cycles = unlogged_pages.withColumn("parsed", changes.content_changed())
        cycles = visits.unionByName(materialize(late_cycles), allowMissingColumns=True)

    def scrape() -> None:
        parsed_df = parse_duplicate_pages(
            html_tables, cycles.filter("parsed"), n_pages, site
        )
        inserted_trades = store_trades(store, parsed_df, F.col("fetched_at"), label)
        get_cycle_log_table(store).append(_outcomes(cycles, inserted_trades), label)

    with alongside(store.spark, scrape) as scrape_future:
        store_visits(store, visits, F.col("fetched_at"), label, after=scrape_future)


def _outcomes(cycles: DataFrame, inserted_trades: DataFrame) -> DataFrame:
    insert_counts = inserted_trades.groupBy("snapshot_id").count()
    return cycles.join(insert_counts, "snapshot_id", "left").withColumns(
        {
            "cycle": F.when(F.col("is_full_refresh"), "full").otherwise("check"),
            "n_inserted": F.zeroifnull("count"),
        }
    )


def _select_pages_to_parse(
    snapshots: DataFrame, landed: DataFrame, n_pages: int
) -> DataFrame:
    """Deduplicate pages by source and content, skipping sources whose content is unchanged.

    A time range tends to be concentrated in a few scan partitions. All parsing runs in the
    partitions returned here, so the pages are repartitioned by `snapshot_id` to avoid skew.
    """
    source_changed = F.max(changes.content_changed()).over(
        Window.partitionBy("source_name")
    )
    changed_source_pages = landed.withColumn("is_changing", source_changed).filter(
        "is_changing"
    )
    first_ids = changed_source_pages.groupBy(*_CONTENT_KEY).agg(
        F.min("snapshot_id").alias("snapshot_id")
    )
    page_contents = snapshots.select("snapshot_id", "source_name", "status", "html")
    selected_pages = fetch(
        page_contents, first_ids.drop("source_name"), "snapshot_id", n_pages
    )
    return repartition_evenly(selected_pages, "snapshot_id", n_pages, _PAGES_PER_TASK)

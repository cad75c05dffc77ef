"""Queries that run the streaming jobs until all files in an input folder are processed."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import files
from ledgerlake.operators.pages import filter_by_files
from ledgerlake.plans.trial import trial_store
from ledgerlake.runtime import work_folder
from ledgerlake.schemas import STATE_COLUMNS, TRADE_FIELDS
from ledgerlake.sources.inputs import read_table, stream_table, table_path
from ledgerlake.sources.store import Store
from ledgerlake.streaming import alerts, control, ledger_feeds, monitor


def continuous_monitor(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Run the monitor over the snapshots in fetch order and return the outcome for each page."""
    store = trial_store(spark, folder)
    registry = read_table(spark, folder, "source_registry")
    snapshots = _replay_archive_stream(spark, folder, n_batches)
    monitor.start_monitor(
        store, snapshots, registry, check_interval=None
    ).awaitTermination()
    return monitor.get_cycle_log_table(store).read()


def monitor_restart(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Simulate recovery: stop the monitor while pages are pending, then restart it.

    Return the final state with each source's trade count in the ledger.
    """
    store = trial_store(spark, folder)
    registry = read_table(spark, folder, "source_registry")
    snapshots = _replay_archive_stream(spark, folder, n_batches)
    first_run = monitor.start_monitor(store, snapshots, registry)
    control.await_first_batch(first_run)
    control.stop_cleanly(first_run)
    monitor.start_monitor(
        store, snapshots, registry, check_interval=None
    ).awaitTermination()

    trade_counts = (
        store.ledger.read().groupBy(F.col("source").alias("source_name")).count()
    )
    state_with_counts = store.state.read().join(trade_counts, "source_name", "left")
    return state_with_counts.select(
        *STATE_COLUMNS, F.zeroifnull("count").alias("n_trades")
    )


def ingest_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the page stream and return the inserted trades with their snapshot IDs."""
    store = trial_store(spark, folder)
    registry = read_table(spark, folder, "source_registry")
    snapshots = stream_table(spark, folder, "page_snapshots")
    ledger_feeds.start_page_ingest(store, snapshots, registry).awaitTermination()
    inserted = store.ledger.read().filter(F.isnotnull("snapshot_id"))
    return inserted.select("hash_id", *TRADE_FIELDS, "snapshot_id")


def upsert_trades_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of trade updates and return the affected ledger rows."""
    store = trial_store(spark, folder)
    updates = stream_table(spark, folder, "trade_updates")
    ledger_feeds.start_corrections(store, updates).awaitTermination()
    upserted = store.ledger.read().filter(F.isnotnull("update_id"))
    was_stored = (~F.col("added_by_update")).alias("was_stored")
    return upserted.select(
        "hash_id", *TRADE_FIELDS, "scraped_at", "updated_at", was_stored
    )


def fetch_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fetch log stream and return hourly health metrics with alerts."""
    store = Store(spark, work_folder(spark, "store"))
    alerts.start_fetch_health(
        store, stream_table(spark, folder, "fetch_log")
    ).awaitTermination()
    return alerts.fetch_health(store).read()


def cluster_buy_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process the raw row stream and return the stocks and weeks whose buyer cluster has grown."""
    store = trial_store(spark, folder)
    raw_rows = stream_table(spark, folder, "raw_trade_rows")
    alerts.start_cluster_alerts(store, raw_rows).awaitTermination()
    return alerts.cluster_alerts(store).read()


def _replay_archive_stream(
    spark: SparkSession, folder: str, n_batches: int
) -> DataFrame:
    """Replay the archive as a stream of micro-batches in fetch time order.

    A file stream reads a fixed number of files per trigger, in write order. Each time range is
    therefore written as exactly that many files, padded with empty ones. Each file is written by
    one task, so the file count is chosen to keep all cores busy. Only the input files that contain
    a range are split across its tasks; otherwise most tasks would have nothing to write.
    """
    snapshots = read_table(spark, folder, "page_snapshots")
    landing_dir = work_folder(spark, "landing")
    output_path = table_path(landing_dir, "page_snapshots")
    fetch_time = F.unix_micros("fetched_at")
    n_partitions = snapshots.rdd.getNumPartitions()
    n_cores = spark.sparkContext.defaultParallelism
    files_per_batch = max(n_partitions // n_batches, min(n_partitions, n_cores), 1)
    quantiles = [i / n_batches for i in range(n_batches + 1)]
    boundaries = (
        snapshots.agg(F.percentile_approx(fetch_time, quantiles)).first()[0] or []
    )
    time_ranges = pairwise([-(2**63), *boundaries[1:-1], 2**63 - 1])
    batch_filters = [
        (fetch_time > start) & (fetch_time <= end) for start, end in time_ranges
    ]
    path_aggs = [
        F.collect_set(F.when(in_batch, F.col("_metadata.file_path")))
        for in_batch in batch_filters
    ]
    for batch_filter, paths in zip(batch_filters, snapshots.agg(*path_aggs).first()):
        batch = filter_by_files(snapshots, paths).filter(batch_filter)
        batch.coalesce(files_per_batch).write.option("maxRecordsPerFile", 0).parquet(
            output_path, "append"
        )
        for _ in range(
            -len(files.glob(spark, f"{output_path}/part-*")) % files_per_batch
        ):
            batch.limit(0).write.parquet(output_path, "append")
    return stream_table(spark, landing_dir, "page_snapshots", files_per_batch)

"""Compact each table in a store into a single write."""

from pyspark.sql import SparkSession

from ledgerlake.jobs.heads import page_heads
from ledgerlake.sources.listing import get_listing_table
from ledgerlake.sources.store import Store
from ledgerlake.streaming import alerts, monitor


def run_compaction(spark: SparkSession, store_folder: str) -> list[str]:
    """Compact every table in the store and return the superseded folders that can be expired.

    The data is unchanged, readers always see complete tables, and other jobs can write
    concurrently. Tables already bound their number of writes automatically; this job also merges
    the oldest write and any linked seed, and removes rows superseded by patches and deletes.
    """
    store = Store.open(spark, store_folder)
    core_tables = (
        store.ledger,
        store.state,
        store.rejects,
        get_listing_table(store),
        page_heads(store),
    )
    tables = [
        table
        for table in (
            *core_tables,
            monitor.get_cycle_log_table(store),
            *alerts.tables(store),
        )
        if table.exists()
    ]
    for table in tables:
        table.compact()
    return [folder for table in tables for folder in table.superseded()]

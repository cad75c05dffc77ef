"""Read-only reports on a store's current contents. No input folder is required."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.store import LEDGER, STATE, Store
from ledgerlake.sources.table import Table


def summarize_sources(
    spark: SparkSession, store_folder: str, run_time: datetime
) -> DataFrame:
    """Return each source's trade count, count ingested at `run_time`, latest trade and state."""
    store = Store(spark, store_folder)
    latest = F.max(F.struct("filing_date", "id", "hash_id"))
    by_source = store.read_core_table(LEDGER).groupBy(
        F.col("source").alias("source_name")
    )
    trade_stats = by_source.agg(
        F.count("*").alias("n_trades"),
        F.count_if(F.col("scraped_at") == run_time).alias("n_fresh"),
        latest["filing_date"].alias("latest_filing_date"),
        latest["hash_id"].alias("latest_hash"),
    )
    joined = trade_stats.join(
        store.read_core_table(STATE), "source_name", "full"
    ).fillna(0)
    return joined.select(
        *trade_stats.columns, "last_scraped_newest_trade_hash", "last_checked_at"
    )


def get_table_stats(table: Table, key: str) -> DataFrame:
    """Return one row with the table's row count, distinct `key` count and data file count."""
    df = table.read()
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(key).alias("n_keys"),
        F.lit(len(df.inputFiles())).cast("bigint").alias("n_files"),
    )

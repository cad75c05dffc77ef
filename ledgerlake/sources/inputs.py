"""Read tables from an input directory using their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.runtime import repartition_if_small
from ledgerlake.schemas import INPUT_SCHEMAS

# Feeds may deliver a row more than once. Rows with the same key are duplicates.
_DEDUP_KEYS = {
    "fetch_log": "attempt_id",
    "raw_trade_rows": "record_id",
    "trade_updates": "update_id",
    "source_metadata_updates": "update_id",
}


@dataclass(frozen=True)
class InputOverlay:
    """An input directory with overrides: uses `tables` first and falls back to `folder`."""

    tables: Mapping[str, DataFrame]
    folder: str | None = None


def table_path(folder: str | InputOverlay, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    base_path = folder.folder if isinstance(folder, InputOverlay) else folder
    if base_path is None:
        raise ValueError(f"The table {name} can only be read from an input folder.")
    return f"{base_path}/{name}.parquet"


def read_table(spark: SparkSession, folder: str | InputOverlay, name: str) -> DataFrame:
    """Read a table declared in `schemas.INPUT_SCHEMAS` as is, without deduplication."""
    if isinstance(folder, InputOverlay) and name in folder.tables:
        return folder.tables[name].select(INPUT_SCHEMAS[name].names)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed or log, deduplicated by its key."""
    return read_table(spark, folder, name).dropDuplicates([_DEDUP_KEYS[name]])


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page snapshots, repartitioning small inputs for parallel parsing."""
    return repartition_if_small(read_table(spark, folder, "page_snapshots"))


def read_raw_rows(
    spark: SparkSession, folder: str, name: str = "raw_trade_rows"
) -> DataFrame:
    """Read and deduplicate a raw text feed, repartitioning small inputs for parallel parsing."""
    return repartition_if_small(
        read_table(spark, folder, name), by=["record_id"]
    ).dropDuplicates(["record_id"])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger from the input directory."""
    return read_table(spark, folder, "insider_trades")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = 1_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files.

    With `max_files_per_batch=None`, each micro-batch includes all pending files. Jobs that sort
    their backlog require this.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file stream source only accepts a single file if its path is a glob, hence the braces.
    return reader.parquet(table_path(folder, f"{{{name}}}"))

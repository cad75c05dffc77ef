"""Parse pages saved as HTML files rather than landed in the snapshot table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import trade_pages
from ledgerlake.runtime import materialize
from ledgerlake.schemas import TRADE_FIELDS
from ledgerlake.sources.html_files import read_pages


def ingest_folder(
    spark: SparkSession, html_folder: str, trades_folder: str
) -> DataFrame:
    """Parse trades from `.html` files and write them, with file names, to a new Parquet folder.

    Returns one row per file, with its size, content hash, trade count and top trade's hash.
    """
    file_columns = ["file_name", "n_bytes", "content_hash"]
    trade_columns = ["row_idx", "hash_id", *TRADE_FIELDS]
    rows = trade_pages.page_rows(read_pages(spark, html_folder))
    rows = materialize(
        rows.select("snapshot_id", *file_columns, *trade_columns, "reason")
    )
    trade_pages.parsed(rows).select("file_name", *trade_columns).write.parquet(
        trades_folder
    )
    return trade_pages.summarize_pages(rows, *file_columns).selectExpr(
        "snapshot_id",
        *file_columns,
        "n_parsed as n_trades",
        "newest_hash as newest_trade_hash"
    )

"""Queries for each stage of extracting trades from raw HTML pages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.defaults import MAX_ROWS_PER_SOURCE, DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions.headers import HEADER_FIELDS
from ledgerlake.functions.links import absolute_url
from ledgerlake.functions.locators import TRADE_TABLE_CLASS, TRADE_TABLE_ID
from ledgerlake.jobs.saved_pages import ingest_folder
from ledgerlake.operators import salvage, tables, trade_pages
from ledgerlake.operators.pages import get_latest_pages, fetch_succeeded
from ledgerlake.runtime import repartition_if_small, work_folder
from ledgerlake.schemas import TRADE_FIELDS
from ledgerlake.sources import html_files
from ledgerlake.sources.inputs import read_snapshots, read_table
from ledgerlake.sources.store import Store

IDENTIFIERS = {
    "by_id": {"id": TRADE_TABLE_ID},
    "by_attributes": {"class": TRADE_TABLE_CLASS, "cellpadding": "0"},
}

_SALVAGED_COLUMNS = ("table_idx", "row_idx", "col_idx", "is_header", "text", "href")


def locate_trade_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index of each page's trade table and the rule that matched it."""
    located = tables.locate_trade_table(
        tables.with_segments(read_snapshots(spark, folder))
    )
    return located.select("snapshot_id", "n_tables", "table_idx", "rule")


def locate_generic_table(
    spark: SparkSession,
    folder: str,
    identifiers: Mapping[str, Mapping[str, str]] = IDENTIFIERS,
) -> DataFrame:
    """Find the table matching each named attribute set on each page, in a single scan."""

    def append_match(pages: DataFrame, name: str) -> DataFrame:
        table_match = F.struct(F.lit(name).alias("identifier"), "table_idx", "rule")
        located = tables.locate_table(pages, identifiers[name])
        return located.withColumn("found", F.array_append("found", table_match))

    empty_array = F.array().cast(
        "array<struct<identifier:string,table_idx:int,rule:string>>"
    )
    pages = tables.with_segments(read_snapshots(spark, folder)).withColumn(
        "found", empty_array
    )
    return reduce(append_match, identifiers, pages).select(
        "snapshot_id", F.inline("found")
    )


def table_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade table's headers and the part of the table they came from."""
    headers = F.posexplode("headers").alias("col_idx", "header")
    return _read_trade_tables(spark, folder).select("snapshot_id", headers, "origin")


def header_fields(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Return the field each header maps to and its match type (exact, partial or unmatched)."""
    fields = F.posexplode("fields").alias("col_idx", "field")
    columns = _read_trade_tables(spark, folder, site).select(
        "snapshot_id", fields, "matched_by"
    )
    return columns.withColumn("matched_by", F.get("matched_by", "col_idx"))


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trade table row with its cell count and whether it is a data row."""
    rows = tables.split_rows(_read_trade_tables(spark, folder)).filter(
        F.isnotnull("row_idx")
    )
    return rows.select(
        "snapshot_id", "row_idx", F.size("cells").alias("n_cells"), "verdict"
    )


def table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text and first link of every cell in a data row."""
    cells = tables.split_cells(
        tables.extract_data_rows(_read_trade_tables(spark, folder))
    )
    return cells.select(
        "snapshot_id", "row_idx", "col_idx", "text", "anchor_text", "href"
    )


def generic_table_records(
    spark: SparkSession,
    folder: str,
    identifier: Mapping[str, str] = IDENTIFIERS["by_id"],
    dictionary: Mapping[str, str] = HEADER_FIELDS,
) -> DataFrame:
    """Extract a table per page as text, one row per record and field, without trade parsing."""
    records = tables.extract_table_records(
        _read_fetched_pages(spark, folder), identifier, dictionary
    )
    return records.select(
        "snapshot_id", "row_idx", F.explode("record").alias("field", "text")
    )


def parse_trade_pages(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Parse every page into typed trades with their hashes."""
    trades = trade_pages.parse_trades(read_snapshots(spark, folder), site)
    return trades.select("snapshot_id", "row_idx", "hash_id", *TRADE_FIELDS)


def cluster_page_records(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Parse cluster-buy pages, including the counts and links not in the ledger schema."""
    cluster_tables = _read_trade_tables(spark, folder, site).filter(
        F.array_contains("fields", "insider_count")
    )
    return trade_pages.parsed(
        trade_pages.parse_trade_rows(cluster_tables, site=site)
    ).select(
        "snapshot_id",
        "row_idx",
        "ticker",
        "company_name",
        "filing_date",
        "trade_date",
        "value",
        "insider_count",
        "trade_count",
        absolute_url("detail_href", site.base_url).alias("detail_page_url"),
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine pages and rows that yield no storable trade and return the rejects table."""
    store = Store(spark, work_folder(spark, "store"))
    store.quarantine(
        trade_pages.rejects(trade_pages.page_rows(read_snapshots(spark, folder)))
    )
    return (
        store.rejects.read()
        .drop("origin")
        .withColumnRenamed("origin_id", "snapshot_id")
    )


def repair_irregular_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and trades recovered from each page with unclosed or nested table markup."""
    irregular_pages = salvage.filter_irregular_pages(_read_fetched_pages(spark, folder))
    rows = trade_pages.parse_trade_rows(
        tables.read_headers(tables.locate_trade_table(irregular_pages))
    )
    return rows.groupBy("snapshot_id", "unbalanced", "nested").agg(
        F.count("row_idx").alias("n_rows"),
        F.count_if(F.col("verdict") == "kept").alias("n_kept"),
        F.count_if(trade_pages.is_trade()).alias("n_trades"),
    )


def recover_tag_soup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all table cells from every page using best-effort parsing."""
    return salvage.salvage_cells(read_snapshots(spark, folder)).select(
        "snapshot_id", *_SALVAGED_COLUMNS
    )


def salvage_broken_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all recoverable cells from pages with malformed HTML."""
    pages = repartition_if_small(read_table(spark, folder, "broken_pages"))
    return salvage.salvage_cells(pages).select("page_id", *_SALVAGED_COLUMNS)


def cap_source_rows(
    spark: SparkSession, folder: str, cap: int = MAX_ROWS_PER_SOURCE
) -> DataFrame:
    """Return the first `cap` trades from each source's latest page."""
    latest_pages = get_latest_pages(read_table(spark, folder, "page_snapshots"))
    row_number = F.row_number().over(
        Window.partitionBy("snapshot_id").orderBy("row_idx")
    )
    ranked = trade_pages.parse_trades(latest_pages).withColumn("place", row_number)
    capped = ranked.filter(F.col("place") <= cap)
    return capped.select("source_name", "place", "snapshot_id", "row_idx", "hash_id")


def ingest_html_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Save each source's latest page to a file, ingest the folder and return per-file results."""
    work_dir = work_folder(spark, "saved-pages")
    latest_pages = get_latest_pages(read_table(spark, folder, "page_snapshots"))
    html_files.save_pages(latest_pages, f"{work_dir}/pages")
    return ingest_folder(spark, f"{work_dir}/pages", f"{work_dir}/trades").drop(
        "file_name"
    )


def _read_fetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshots(spark, folder).filter(fetch_succeeded())


def _read_trade_tables(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    return tables.extract_trade_tables(_read_fetched_pages(spark, folder), site)

"""Standalone queries for each cleaning step, from raw cell strings to valid, hashed trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions import dates, links, numbers, text, trades
from ledgerlake.functions.times import utc_date
from ledgerlake.jobs.loads import validate_and_quarantine_raw_rows
from ledgerlake.operators import records
from ledgerlake.reports import raw_rows
from ledgerlake.runtime import work_folder
from ledgerlake.schemas import TRADE_FIELDS
from ledgerlake.sources.inputs import read_raw_rows
from ledgerlake.sources.store import Store

_DATE_FIELDS = ("filing_date", "trade_date")


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize whitespace in names and titles."""
    cleaned = [
        text.clean_text(name).alias(name)
        for name in ("company_name", "insider_name", "title")
    ]
    return read_raw_rows(spark, folder).select("record_id", *cleaned)


def parse_share_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the traded and owned share counts as integers."""
    counts = [numbers.parse_count(name).alias(name) for name in ("quantity", "owned")]
    return read_raw_rows(spark, folder).select("record_id", *counts)


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse price, ownership change and value as doubles."""
    amounts = [
        numbers.parse_amount(name).alias(name)
        for name in ("price", "delta_own", "value")
    ]
    return read_raw_rows(spark, folder).select("record_id", *amounts)


def parse_dates(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse filing and trade dates in the site's formats. If `strict`, fail on unparseable dates."""
    parsed = [dates.parse_date(name, strict).alias(name) for name in _DATE_FIELDS]
    return read_raw_rows(spark, folder).select("record_id", *parsed)


def parse_free_form_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-form filing and trade dates, inferring a missing year or century from `scraped_at`."""
    scrape_date = utc_date("scraped_at")
    parsed = [
        dates.parse_free_form_date(name, scrape_date).alias(name)
        for name in _DATE_FIELDS
    ]
    return read_raw_rows(spark, folder).select("record_id", *parsed)


def read_worded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse human-written dates and flag those that also match the site's date formats."""
    return read_raw_rows(spark, folder, "free_form_dates").select(
        "record_id",
        "date_text",
        dates.parse_free_form_date("date_text", utc_date("scraped_at")).alias("date"),
        dates.parse_date("date_text").isNotNull().alias("in_site_layout"),
    )


def normalize_trade_types(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw trade type into a code and a description."""
    return read_raw_rows(spark, folder).select(
        "record_id",
        trades.trade_type_code("trade_type_raw").alias("trade_type"),
        trades.trade_type_description("trade_type_raw").alias("description"),
    )


def split_ticker_company(spark: SparkSession, folder: str) -> DataFrame:
    """Split each ticker cell into symbol and company, and resolve the trade's company name."""
    cell_company = trades.extract_company_name("ticker")
    return read_raw_rows(spark, folder).select(
        "record_id",
        trades.ticker_symbol("ticker").alias("ticker"),
        cell_company.alias("cell_company"),
        F.coalesce(cell_company, text.clean_text("company_name")).alias("company_name"),
    )


def resolve_form_links(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Extract the form URL from both the ticker link and the link cell."""
    ticker_form_url = links.extract_form_url("ticker_href", site.form_link_marker)
    return read_raw_rows(spark, folder).select(
        "record_id",
        ticker_form_url.alias("ticker_form_url"),
        links.first_link_url("link_html", site.base_url).alias("link_url"),
    )


def type_raw_trades(
    spark: SparkSession, folder: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Cast every raw row to a typed trade, including incomplete rows."""
    typed = records.cast_trade_fields(read_raw_rows(spark, folder), site)
    return typed.select("record_id", *TRADE_FIELDS, "value_derived")


def trade_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deduplication key (`hash_id`) for every raw row."""
    return records.prepare_raw_trades(read_raw_rows(spark, folder)).select(
        "record_id", "hash_id"
    )


def validate_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid records, quarantine invalid ones, and return each record's missing fields."""
    store = Store(spark, work_folder(spark, "store"))
    validated = validate_and_quarantine_raw_rows(store, read_raw_rows(spark, folder))
    valid_trades = records.valid(validated).select(
        "record_id", "hash_id", *TRADE_FIELDS
    )
    store.table("valid_trades", valid_trades.schema).append(valid_trades)
    return validated.select(
        "record_id", F.isnull("missing").alias("is_valid"), "missing"
    )


def dedupe_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid trades across sources, keeping the first record and an occurrence count."""
    prepared = records.prepare_raw_trades(read_raw_rows(spark, folder))
    return raw_rows.get_first_occurrences(records.valid(prepared))


def field_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, unparseable and parseable raw cells per day and field."""
    return raw_rows.compute_parse_quality(read_raw_rows(spark, folder))

"""Analytical queries over the ledger: lookups, market reports and insider network analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.trades import PURCHASE
from ledgerlake.reports import estimates, ledger, market, networks
from ledgerlake.runtime import work_folder
from ledgerlake.reports.track_records import (
    compute_daily_quotes,
    join_entry_exit_quotes,
    compute_track_records,
)
from ledgerlake.sources.inputs import read_ledger, read_table
from ledgerlake.sources.table import Table


def latest_trade_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently filed trade for each source."""
    return ledger.get_latest_trades(read_ledger(spark, folder))


def ledger_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trade count and registry status of each source in the ledger."""
    registry = read_table(spark, folder, "source_registry")
    return ledger.count_trades_by_source(read_ledger(spark, folder), registry)


def ledger_screen(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Return the largest purchases filed since 2024, excluding penny stocks and small trades."""
    sort_order = [F.desc("value"), F.desc("filing_date"), F.asc("id")]
    top_purchases = ledger.screen_table(
        read_ledger(spark, folder),
        columns=[
            "id",
            "filing_date",
            "ticker",
            "insider_name",
            "price",
            "quantity",
            "value",
        ],
        conditions={
            "trade_type": PURCHASE,
            "filing_date": (">=", date(2024, 1, 1)),
            "price": (">=", 5),
            "value": (">", 25_000),
        },
        order_by=sort_order,
        limit=limit,
    )
    # The unpartitioned window processes at most `limit` rows.
    return top_purchases.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def cluster_buys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stocks that several insiders bought within a week."""
    return market.find_buying_clusters(read_ledger(spark, folder))


def top_officer_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's ten largest purchases and sales by CEOs and CFOs."""
    return market.get_largest_officer_trades(read_ledger(spark, folder))


def ticker_monthly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate insider purchases and sales by stock and month."""
    return market.compute_monthly_flow(read_ledger(spark, folder))


def insider_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each insider's latest position per stock and the discontinuities in its history."""
    return market.get_latest_positions(read_ledger(spark, folder))


def amended_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Find filings superseded by a later filing of the same trade."""
    return market.find_superseded_filings(read_ledger(spark, folder))


def filing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute filing and ingestion delays by month and trade type."""
    return market.compute_filing_delays(read_ledger(spark, folder))


def insider_track_records(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock returns in the quarter after each insider disclosed a purchase or sale."""
    trades = read_ledger(spark, folder)
    return compute_track_records(
        join_entry_exit_quotes(trades, compute_daily_quotes(trades))
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find price outliers for each stock, such as misplaced decimal points."""
    return market.find_price_outliers(read_ledger(spark, folder))


def insider_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of each insider's name within a stock."""
    return networks.group_name_variants(read_ledger(spark, folder))


def linked_company_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies connected by shared insiders."""
    return networks.group_linked_companies(read_ledger(spark, folder))


def insider_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centrality of each insider and company in the trading graph."""
    return networks.compute_centrality(read_ledger(spark, folder))


def approx_active_insiders(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches and estimate distinct insiders and stocks per period from them alone."""
    sketches = estimates.build_monthly_sketches(read_ledger(spark, folder))
    table = Table(spark, work_folder(spark, "monthly-sketches"), sketches.schema)
    return estimates.estimate_active_per_period(table.replace(sketches))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade value quantiles by month and trade type."""
    return estimates.estimate_value_quantiles(read_ledger(spark, folder))

"""Insider track records: stock performance after an insider's trades were publicly filed.

The ledger has no market prices, so insider trade prices are used as a proxy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.common import finite_or_null
from ledgerlake.functions.trades import PURCHASE, SALES, insider_key
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.ordered import exact_medians
from ledgerlake.runtime import materialize_sized

ENTRY_DAYS = (1, 30)
"""Inclusive range of days after a filing in which a simulated position is opened."""

EXIT_DAYS = (91, 120)
"""Inclusive range of days after the filing in which that position is closed."""


def compute_daily_quotes(ledger: DataFrame) -> DataFrame:
    """Return the lower median purchase or sale price per `ticker` and `day` as `quote`."""
    priced_trades = _filter_market_trades(ledger).filter(finite_or_null("price") > 0)
    medians = exact_medians(
        priced_trades, ["ticker", "trade_date"], "price", of_two=F.min
    )
    return medians.selectExpr("ticker", "trade_date as day", "median as quote")


def join_entry_exit_quotes(
    ledger: DataFrame,
    quotes: DataFrame,
    entry_days: tuple[int, int] = ENTRY_DAYS,
    exit_days: tuple[int, int] = EXIT_DAYS,
) -> DataFrame:
    """Return purchases and sales with their `side` and first `entry` and `exit` quotes (or null).

    Quotes are looked up once per ticker and filing date, so each ticker's window partition has at
    most two rows per calendar day, regardless of its trade count.
    """

    def first_quote_in_range(day_range: tuple[int, int]) -> Column:
        window = Window.partitionBy("ticker").orderBy(F.unix_date("day").cast("long"))
        return F.first("quote", ignorenulls=True).over(window.rangeBetween(*day_range))

    trades = _filter_market_trades(ledger)
    filings = trades.selectExpr(
        "ticker", "filing_date", "filing_date as day"
    ).distinct()
    timeline = filings.unionByName(quotes, allowMissingColumns=True)
    with_quotes = timeline.withColumns(
        {
            "entry": first_quote_in_range(entry_days),
            "exit": first_quote_in_range(exit_days),
        }
    )
    filing_quotes = with_quotes.filter(F.isnotnull("filing_date")).select(
        "ticker", "filing_date", "entry", "exit"
    )
    return skew_safe_join(trades, filing_quotes, ["ticker", "filing_date"], "left")


def compute_track_records(quoted_trades: DataFrame) -> DataFrame:
    """Aggregate the output of `join_entry_exit_quotes` into performance per insider and side.

    `n_measured` counts trades with both quotes. `n_right` counts purchases with exit > entry and
    sales with exit < entry. `median_ratio` is the lower median of exit / entry.
    """
    group_keys = ["insider", "side"]
    is_right = F.expr("if(side = 'buy', exit > entry, exit < entry) as is_right")
    outcomes = materialize_sized(
        quoted_trades.select(insider_key(), "side", is_right, _exit_entry_ratio())
    )
    counts = outcomes.groupBy(*group_keys).agg(
        F.count("*").alias("n_trades"),
        F.count("ratio").alias("n_measured"),
        F.count_if("is_right").alias("n_right"),
    )
    medians = exact_medians(
        outcomes.filter(F.isnotnull("ratio")), group_keys, "ratio", of_two=F.min
    )
    return counts.join(
        medians.selectExpr(*group_keys, "median as median_ratio"), group_keys, "left"
    )


def _filter_market_trades(ledger: DataFrame) -> DataFrame:
    side = F.when(F.col("trade_type") == PURCHASE, "buy").otherwise("sell")
    return ledger.filter(F.col("trade_type").isin(PURCHASE, *SALES)).withColumn(
        "side", side
    )


def _exit_entry_ratio() -> Column:
    return (F.col("exit") / F.col("entry")).alias("ratio")

"""Insider and stock analytics over the trades in the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.common import differs, finite_or_null, first_matching_label
from ledgerlake.functions.times import month_start, utc_date, week_start
from ledgerlake.functions.trades import PURCHASE, SALES, insider_key
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.ordered import Ordered, exact_medians

_CEO_CFO_PATTERN = r"(?i)(?<![a-z])(?:CEO|CFO|Chief Executive|Chief Financial)(?![a-z])"


def find_buying_clusters(
    ledger: DataFrame, window_days: int = 7, min_insiders: int = 2
) -> DataFrame:
    """Find each ticker's purchase dates with at least `min_insiders` buyers in the trailing window.

    Purchases are pre-aggregated per insider and day, then exploded into the few windows that
    contain that day. This avoids both a self-join and a window function partitioned by ticker.
    """
    daily_purchases = (
        ledger.filter(_is_buy())
        .groupBy("ticker", F.col("trade_date").alias("day"), insider_key())
        .agg(
            F.count("*").alias("n_trades"),
            F.sum(_share_count()).alias("quantity"),
            F.sum(_abs_trade_value()).alias("value"),
        )
    )
    window_ends = F.array(*[F.date_add("day", offset) for offset in range(window_days)])
    windows = (
        daily_purchases.withColumn("trade_date", F.explode(window_ends))
        .groupBy("ticker", "trade_date")
        .agg(
            F.min("day").alias("first_trade_date"),
            F.count_distinct("insider").alias("insider_count"),
            F.sum("n_trades").alias("trade_count"),
            F.sum("quantity").try_cast("bigint").alias("total_quantity"),
            F.sum("value").alias("total_value"),
            F.max("day").alias("last_day"),
        )
    )
    ends_on_purchase = F.col("last_day") == F.col("trade_date")
    return windows.filter(
        ends_on_purchase & (F.col("insider_count") >= min_insiders)
    ).drop("last_day")


def get_largest_officer_trades(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest CEO and CFO trades per filing week and side (buy or sell).

    Spark applies the rank limit within each task before the shuffle.
    """
    trades = ledger.filter(
        F.col("title").rlike(_CEO_CFO_PATTERN) & finite_or_null("value").isNotNull()
    )
    buys_and_sells = trades.filter(_is_buy() | _is_sell()).withColumns(
        {
            "week": week_start("filing_date"),
            "side": first_matching_label({"buy": _is_buy()}, "sell"),
        }
    )
    rank_window = Window.partitionBy("week", "side").orderBy(
        F.abs("value").desc(), "id"
    )
    ranked = buys_and_sells.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_n).select(
        "week", "side", "place", "id", "ticker", "insider_name", "title", "value"
    )


def compute_monthly_flow(ledger: DataFrame) -> DataFrame:
    """Aggregate insider buys and sells per ticker and month, with a running total of net shares."""
    monthly_totals = (
        ledger.filter(_is_buy() | _is_sell())
        .groupBy("ticker", month_start("trade_date").alias("month"))
        .agg(
            F.count_if(_is_buy()).alias("n_buys"),
            F.count_if(_is_sell()).alias("n_sells"),
            F.count_distinct(insider_key()).alias("n_insiders"),
            F.sum(F.when(_is_buy(), _abs_trade_value()).otherwise(0)).alias("bought"),
            F.sum(F.when(_is_sell(), _abs_trade_value()).otherwise(0)).alias("sold"),
            F.sum(F.when(_is_buy(), _share_count()).otherwise(-_share_count())).alias(
                "net_shares"
            ),
        )
    )
    # Each window partition has only one row per month, so heavily traded tickers cause no skew.
    running_total = F.sum("net_shares").over(
        Window.partitionBy("ticker").orderBy("month")
    )
    return monthly_totals.withColumns(
        {
            "net_shares": F.col("net_shares").try_cast("bigint"),
            "running_net_shares": running_total.try_cast("bigint"),
        }
    )


def get_latest_positions(ledger: DataFrame) -> DataFrame:
    """Return the latest reported position per insider and ticker.

    A reconciliation break is a trade whose reported position differs from the previous position
    plus its quantity, which suggests that a trade is missing from the ledger.
    """
    keys = ["ticker", "insider"]
    order_by = ["trade_date", "filing_date", "id"]

    def latest_value(name: str, required_column: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(required_column), F.struct(*order_by)))

    trades = ledger.select(
        "ticker", insider_key(), *order_by, "title", "quantity", "owned"
    )
    lagged = (
        Ordered.of(trades, keys, order_by).with_previous(before=F.struct("owned")).rows
    )
    is_break = F.col("owned") != F.col("before.owned").cast("decimal(20,0)") + F.col(
        "quantity"
    )
    return lagged.groupBy(*keys).agg(
        F.count("*").alias("n_trades"),
        latest_value("owned", required_column="owned").alias("owned"),
        latest_value("trade_date", required_column="owned").alias("as_of"),
        latest_value("title", required_column="title").alias("title"),
        F.count(is_break).alias("n_checked"),
        F.count_if(is_break).alias("n_breaks"),
    )


def find_superseded_filings(ledger: DataFrame) -> DataFrame:
    """Return superseded filings, each paired with the latest filing of the same trade."""
    keys = ["ticker", "insider", "trade_date", "trade_type", "quantity"]
    filings = ledger.filter(F.isnotnull("quantity")).withColumn(
        "insider", insider_key()
    )
    groups = filings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.max(F.struct("filing_date", "id", "price")).alias("standing"),
    )
    refiled = skew_safe_join(filings, groups.filter(F.col("n") > 1), keys)
    return refiled.filter(F.col("id") != F.col("standing.id")).select(
        "id",
        F.col("standing.id").alias("standing_id"),
        F.datediff("standing.filing_date", "filing_date").alias("days_later"),
        differs("price", "standing.price").alias("price_changed"),
    )


def compute_filing_delays(ledger: DataFrame) -> DataFrame:
    """Compute trade-to-filing delay and ingestion lag in days, per filing month and trade type."""
    delay = F.datediff("filing_date", "trade_date")
    valid_delay = F.when(delay >= 0, delay)
    return ledger.groupBy(month_start("filing_date").alias("month"), "trade_type").agg(
        F.count("*").alias("n_trades"),
        F.count_if(delay < 0).alias("n_negative"),
        # An exact median keeps one counter per distinct value, and delays have low cardinality.
        F.median(valid_delay).alias("median_delay"),
        F.max(valid_delay).alias("max_delay"),
        F.avg(F.datediff(utc_date("scraped_at"), "filing_date")).alias(
            "mean_store_lag"
        ),
    )


def find_price_outliers(
    ledger: DataFrame, factor: float = 5.0, min_trades: int = 5
) -> DataFrame:
    """Find buys and sells priced over `factor` times above or below the ticker's monthly median."""
    keys = ["ticker", "month"]
    price = F.col("price")
    median = F.col("median")
    priced_trades = ledger.filter(
        (_is_buy() | _is_sell()) & (finite_or_null(price) > 0)
    )
    trades = priced_trades.select(
        "id", "ticker", month_start("trade_date").alias("month"), price
    )
    monthly_medians = exact_medians(trades, keys, "price").filter(
        F.col("n") >= min_trades
    )
    return (
        skew_safe_join(trades, monthly_medians, keys)
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "id",
            "ticker",
            price,
            median.alias("median_price"),
            (price / median).alias("ratio"),
        )
    )


def _is_buy() -> Column:
    return F.col("trade_type") == PURCHASE


def _is_sell() -> Column:
    return F.col("trade_type").isin(*SALES)


def _abs_trade_value() -> Column:
    return F.coalesce(F.abs(finite_or_null("value")), F.lit(0.0))


def _share_count() -> Column:
    """Return the absolute quantity as a decimal, so an outlier can't overflow and fail the job."""
    return F.abs(F.zeroifnull("quantity").cast("decimal(19,0)"))

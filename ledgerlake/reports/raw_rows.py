"""Data quality reports for the raw trade feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import let, null_if
from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.numbers import parse_amount, parse_count
from ledgerlake.functions.text import clean_text
from ledgerlake.functions.times import utc_date
from ledgerlake.functions.trades import UNKNOWN, ticker_symbol, trade_type_code

_FIELD_PARSERS = {
    "filing_date": parse_date,
    "trade_date": parse_date,
    "ticker": ticker_symbol,
    "trade_type_raw": lambda text: null_if(trade_type_code(text), UNKNOWN),
    "price": parse_amount,
    "quantity": parse_count,
    "owned": parse_count,
    "delta_own": parse_amount,
    "value": parse_amount,
}


def get_first_occurrences(trades: DataFrame) -> DataFrame:
    """Return the ID and source of each trade's first record, with record and source counts."""
    return trades.groupBy("hash_id").agg(
        F.min("record_id").alias("record_id"),
        F.min_by("source", "record_id").alias("source"),
        F.count("*").alias("n_records"),
        F.count_distinct("source").alias("n_sources"),
    )


def compute_parse_quality(raw_rows: DataFrame) -> DataFrame:
    """Count blank, unparseable and parsed cells per UTC day and field.

    Each row also includes the most frequent unparseable value.
    """

    def validate_field(field: str) -> Column:
        def validate_text(text: Column) -> Column:
            unparseable_text = F.when(_FIELD_PARSERS[field](text).isNull(), text).alias(
                "unreadable"
            )
            return F.struct(
                F.lit(field).alias("field"),
                text.isNull().alias("is_blank"),
                unparseable_text,
            )

        return let(clean_text(field), validate_text)

    def count_cells(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    day = utc_date("scraped_at").alias("day")
    cells = raw_rows.select(
        day, F.inline(F.array(*[validate_field(field) for field in _FIELD_PARSERS]))
    )
    is_blank = F.col("is_blank")
    is_unparseable = F.isnotnull("unreadable")
    frequency_order = F.when(
        is_unparseable, F.struct((-F.col("count")).alias("rarity"), "unreadable")
    )
    return (
        cells.groupBy("day", "field", "is_blank", "unreadable")
        .count()
        .groupBy("day", "field")
        .agg(
            count_cells(is_blank).alias("n_blank"),
            count_cells(is_unparseable).alias("n_unreadable"),
            count_cells(~is_blank & ~is_unparseable).alias("n_read"),
            F.min_by("unreadable", frequency_order).alias("top_unreadable"),
        )
    )

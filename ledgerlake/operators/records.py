"""Cast, hash and validate trades from pages, feeds or dumps."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions.common import concat_matching_names
from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.hashing import trade_hash
from ledgerlake.functions.links import extract_form_url
from ledgerlake.functions.numbers import parse_amount, parse_count
from ledgerlake.functions.text import clean_text
from ledgerlake.functions.trades import (
    extract_company_name,
    ticker_symbol,
    trade_type_code,
)
from ledgerlake.runtime import with_expensive_columns, with_sequential_columns

REQUIRED_FIELDS = (
    "filing_date",
    "trade_date",
    "ticker",
    "company_name",
    "insider_name",
    "trade_type",
    "source",
)
"""Fields that must be non-null for a trade to be written to the ledger."""


def cast_trade_fields(
    raw_rows: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Parse raw cell strings (`schemas.RAW_CELLS`) into typed fields. No rows are dropped.

    A missing or unparseable `value` is derived as price * quantity and flagged in `value_derived`.
    """
    computed_value = F.col("price") * F.col("quantity")
    derived_columns = {
        "value": F.coalesce("value", computed_value),
        "value_derived": F.isnull("value") & computed_value.isNotNull(),
    }
    return with_sequential_columns(
        raw_rows, _typed_fields(site.form_link_marker), derived_columns
    )


def with_trade_hash(trades: DataFrame) -> DataFrame:
    """Add `hash_id`, the deduplication key for typed trades."""
    return with_expensive_columns(trades, {"hash_id": trade_hash()})


def validate(trades: DataFrame) -> DataFrame:
    """Add `missing`, which lists a row's missing required fields, or is null if the row is valid.

    An empty `hash_id` is treated as missing.
    """
    return trades.withColumn("missing", _missing_fields())


def valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed `validate`."""
    return validated.filter(F.isnull("missing"))


def to_quarantine_records(
    validated: DataFrame, origin: str, id_column: str, payload_columns: Sequence[str]
) -> DataFrame:
    """Convert rows that failed `validate` to quarantine records, with `payload_columns` as JSON."""
    reason = F.concat(
        F.lit("missing_"), F.replace("missing", F.lit(","), F.lit(",missing_"))
    )
    return validated.filter(F.isnotnull("missing")).select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("origin_id"),
        F.lit("validation").alias("stage"),
        reason.alias("reason"),
        F.to_json(F.struct(*payload_columns)).alias("payload"),
    )


def prepare_raw_trades(
    raw_rows: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Cast, hash and validate raw rows."""
    return validate(with_trade_hash(cast_trade_fields(raw_rows, site)))


@cache
def _typed_fields(form_link_marker: str) -> dict[str, Column]:
    return {
        "filing_date": parse_date("filing_date"),
        "trade_date": parse_date("trade_date"),
        "ticker": ticker_symbol("ticker"),
        "company_name": F.coalesce(
            extract_company_name("ticker"), clean_text("company_name")
        ),
        "insider_name": clean_text("insider_name"),
        "title": clean_text("title"),
        "trade_type": trade_type_code("trade_type_raw"),
        "price": parse_amount("price"),
        "quantity": parse_count("quantity"),
        "owned": parse_count("owned"),
        "delta_own": parse_amount("delta_own"),
        "value": parse_amount("value"),
        "form_url": extract_form_url("ticker_href", form_link_marker),
    }


@cache
def _missing_fields() -> Column:
    def is_missing(name: str) -> Column:
        return F.isnull(F.nullif(name, F.lit("")) if name == "hash_id" else name)

    return concat_matching_names(("hash_id", *REQUIRED_FIELDS), is_missing)

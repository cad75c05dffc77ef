"""Hash keys that identify trades and pages."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName
from ledgerlake.functions.numbers import format_shortest_decimal
from ledgerlake.functions.text import strip_whitespace
from ledgerlake.schemas import DOUBLE, STORED_LEDGER_SCHEMA, STRING

# Natural key of a trade. The order must match the one used to compute stored hashes. Source,
# company, holding and link are excluded because they vary across pages showing the same trade.
IDENTITY_FIELDS = (
    "filing_date",
    "insider_name",
    "price",
    "quantity",
    "ticker",
    "title",
    "trade_date",
    "trade_type",
    "value",
)


@cache
def trade_hash() -> Column:
    """Return the SHA-256 of the typed identity fields joined by `|`, encoding nulls as `none`."""
    parts = [
        F.coalesce(_canonical_text(name), F.lit("none")) for name in IDENTITY_FIELDS
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def content_hash(content: ColumnOrName) -> Column:
    """Return the SHA-256 of page content, given as text or UTF-8 bytes."""
    return F.sha2(content, 256)


def _canonical_text(col_name: str) -> Column:
    data_type = STORED_LEDGER_SCHEMA[col_name].dataType
    if data_type == STRING:
        return F.lower(strip_whitespace(col_name))
    if data_type == DOUBLE:
        return format_shortest_decimal(F.col(col_name))
    return F.col(col_name).cast("string")

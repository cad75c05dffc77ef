"""Column functions for normalizing trade types, tickers and insider names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, first_matching_label, let, null_if
from ledgerlake.functions.text import SPACE, clean_text

PURCHASE = "P"
SALE = "S"
SALE_AFTER_EXERCISE = "S+"
GIFT = "G"
AWARD = "A"
OTHER = "O"
UNKNOWN = "UNK"

SALES = (SALE, SALE_AFTER_EXERCISE)

_LEADING_CODE = r"(?iu)^(?!.- ?-)(S\+|[PSGAO]) ?- ?"

# Fallback patterns for text that doesn't start with a code and a hyphen. The first match wins.
_TRADE_TYPE_PATTERNS = {
    PURCHASE: r"P - Purchase|^P\z",
    SALE: r"^[^+]*S - Sale[^+]*\z|^S\z",
    SALE_AFTER_EXERCISE: r"S \+ |Sale \+ Option Exercise|^S\+\z",
    GIFT: r"G - Gift|^G\z",
    AWARD: r"A - Award|^A\z",
    OTHER: r"^O\z",
}

_LEADING_TICKER = rf"^{SPACE}*+((?=\.*+[A-Z])[A-Z.]{{1,6}})(?:{SPACE}|\z)"


def trade_type_code(text: ColumnOrName) -> Column:
    """Map text such as `S - Sale+OE` to P, S, S+, G, A, O or UNK. Return null for blank text."""

    def classify(cleaned: Column) -> Column:
        leading_code = F.upper(null_if(F.regexp_extract(cleaned, _LEADING_CODE, 1), ""))
        rules = {
            code: cleaned.rlike(f"(?iu){pattern}")
            for code, pattern in _TRADE_TYPE_PATTERNS.items()
        }
        return F.coalesce(
            leading_code, first_matching_label(rules | {UNKNOWN: cleaned.isNotNull()})
        )

    return let(clean_text(text), classify)


def trade_type_description(text: ColumnOrName) -> Column:
    """Return the trade type text with its leading code, if any, removed."""
    other_pattern = _TRADE_TYPE_PATTERNS[OTHER]
    return null_if(
        F.regexp_replace(clean_text(text), f"{_LEADING_CODE}|{other_pattern}", ""), ""
    )


def ticker_symbol(cell: ColumnOrName) -> Column:
    """Return the cell's first word if it is a ticker: up to six capitals and dots, e.g. `BCD.B`."""
    return null_if(F.regexp_extract(cell, _LEADING_TICKER, 1), "")


def extract_company_name(cell: ColumnOrName) -> Column:
    """Return the ticker cell's text without the symbol, or null if nothing remains."""
    return clean_text(F.regexp_replace(cell, _LEADING_TICKER, ""))


def insider_key() -> Column:
    """Return the lowercased `insider_name` as a case-insensitive key for the insider."""
    return F.lower("insider_name").alias("insider")

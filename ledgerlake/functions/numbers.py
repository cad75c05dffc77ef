"""Column functions for parsing share counts and amounts, and formatting doubles as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import INFINITY, ColumnOrName, null_if
from ledgerlake.functions.text import SPACE

# Characters allowed anywhere in an amount: the thousands separator and three currency symbols.
_AMOUNT_DECORATION = "[,$£€]"

_WHOLE_PART = rf"^{SPACE}*+([+-]?\d++){SPACE}*+(?:\.|\z)"
_DECIMAL = (
    rf"^{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+%?{SPACE}*+\z"
)


def parse_count(text: ColumnOrName) -> Column:
    """Parse `+5,000` or `-1.9` as a bigint, truncating decimals; null if invalid or too large."""
    digits = F.regexp_extract(F.replace(text, F.lit(",")), _WHOLE_PART, 1)
    return null_if(digits, "").try_cast("bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse `-$1,234.50` or `+10%` (giving 0.1) as a double; null if invalid or too large."""
    literal = F.regexp_extract(
        F.regexp_replace(text, _AMOUNT_DECORATION, ""), _DECIMAL, 1
    )
    number = null_if(null_if(literal, "").cast("double"), INFINITY, -INFINITY)
    return number / F.when(F.contains(text, F.lit("%")), 100.0).otherwise(1.0)


def format_shortest_decimal(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip, matching Python's `repr`.

    Magnitudes in [0.0001, 1e16) use fixed-point notation (`12345678.0`). Others use scientific
    notation with a signed exponent of at least two digits (`5e-05`). A cast to string uses
    fixed-point notation only in [0.001, 1e7).
    """
    magnitude = F.abs(number)
    padded = number.cast("decimal(38,21)").cast("string")
    return (
        F.when(
            ((magnitude >= 1e-3) & (magnitude < 1e7)) | (magnitude == 0),
            number.cast("string"),
        )
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            F.regexp_replace(padded, r"(\.\d+?)0*\z", "$1"),
        )
        .when(magnitude < INFINITY, _format_scientific(number))
        .when(F.isnan(number), "nan")
        .when(number > 0, "inf")
        .when(number < 0, "-inf")
    )


def _format_scientific(number: Column) -> Column:
    # Before Java 19, a cast emits extra digits at these magnitudes. The Jackson formatter bundled
    # with Spark does not, but it always emits two digits even when one would round-trip.
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    formatted = F.java_method(formatter_class, F.lit("toString"), number, F.lit(True))
    mantissa = F.substring_index(formatted, "E", 1)
    exponent = F.substring_index(formatted, "E", -1)
    one_digit = F.format_string("%.0e", number)
    return F.when(one_digit.cast("double") == number, one_digit).otherwise(
        F.format_string("%se%+03d", mantissa, exponent.cast("int"))
    )

"""Column functions for normalizing whitespace in scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, null_if

# Unicode's White_Space characters plus the ASCII separators U+001C to U+001F.
SPACE_CHARACTERS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARACTERS}]"
_ALL_WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def clean_text(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to one space and trim. Return null for blank text."""
    return null_if(F.trim(F.regexp_replace(text, f"{SPACE}+", " ")), "")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, preserving internal whitespace."""
    return F.btrim(text, F.lit(_ALL_WHITESPACE))

"""Date parsing expressions, independent of the current date and the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, let, null_if
from ledgerlake.functions.text import SPACE, clean_text

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

_MINUTES = r":[0-5]\d(?::[0-5]\d)?"
_TIME = rf"(?:(?:[01]?\d|2[0-3]){_MINUTES}|(?:0?[1-9]|1[0-2]){_MINUTES}{SPACE}*[ap]m)"
_ISO_DATE = (
    rf"(?i)^{SPACE}*((?!0000)\d{{4}}-\d\d?-\d\d?)(?:(?:{SPACE}+|t){_TIME})?{SPACE}*\z"
)

# Layouts are regexes with named groups year, month and day; a space matches any whitespace.
# The first layout that matches the entire string is used.
_OTHER_SITE_LAYOUTS = (
    r"(?<month>0?\d|1[0-2])/(?<day>\d\d?)/(?<year>\d{4})",
    r"(?<day>\d\d)/(?<month>\d\d?)/(?<year>\d{4})",
    rf"(?<month>{'|'.join(_SHORT_MONTHS)}) (?<day>\d\d?), (?<year>\d{{4}})",
    r"(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)",
)

_MONTH_WORDS = "|".join([*_MONTHS, *_SHORT_MONTHS, "sept"])
_MONTH_NAME = rf"(?=(?:{_MONTH_WORDS})\b)(?<month>...)[a-z]*"
_MONTH = rf"(?=(?:0?[1-9]|1[0-2]|{_MONTH_WORDS})\b)(?<month>\w{{1,3}})\w*"
_DAY = r"(?<day>0?[1-9]|[12]\d|3[01])"
_YEAR = r"['’]?(?<year>\d{4}|\d\d)"
_FULL_YEAR = r"(?<year>\d{4})"

# Applied after stripping `_NOISE`, which leaves only space-separated words and numbers.
_FREE_LAYOUTS = (
    f"{_MONTH} {_DAY} {_YEAR}",
    f"{_DAY} {_MONTH} {_YEAR}",
    f"{_YEAR} {_MONTH} {_DAY}",
    f"{_MONTH_NAME} {_FULL_YEAR} {_DAY}",
    f"{_FULL_YEAR} {_DAY} {_MONTH_NAME}",
    rf"{_YEAR}(?<month>0[1-9]|1[0-2])(?<day>\d\d)(?:\d{{4}}|\d{{6}})?",
    f"{_MONTH} {_DAY}(?<year>)",
    f"{_DAY} {_MONTH}(?<year>)",
    f"{_MONTH} {_YEAR}(?<day>)",
    f"{_FULL_YEAR} {_MONTH}(?<day>)",
    f"{_MONTH_NAME}(?<day>)(?<year>)",
    f"{_FULL_YEAR}(?<month>)(?<day>)",
)

_AM_PM = r" ?[ap]\.?m\b\.?"
_TIME_PATTERNS = (
    rf"(?:(?<=\d)t|(?<![\d:]))(?:[01]?\d|2[0-3]){_MINUTES}(?:[.,]\d+)?(?!\d)(?:{_AM_PM})?",
    r"(?<=\d)t(?:\d\d){1,3}",
    rf"\b(?:0?[1-9]|1[0-2]){_AM_PM}",
    r"\b\d\d?h(?:\d\dm?)?\b",
)
_OFFSET = r" ?[+-]\d\d?(?::?\d\d)?\b"
_ZONE = r"(?<![a-z])(?!st\b|oct|sept|last|next)(?:z|utc|msk|[a-z]{1,3}t)\b"
_WEEKDAYS = "mon|tue|tues|wed|wednes|thu|thur|thurs|fri|sat|satur|sun"
_NOISE = (
    f"(?:{'|'.join(_TIME_PATTERNS)})(?:{_OFFSET})?",  # 17:05:59+02:00, T1705, 5 p.m., 17h05
    rf"{_ZONE}(?:{_OFFSET}(?= \(|\z))?",  # Z, EDT, GMT+3
    r"\b(?:africa|america|asia|australia|europe|pacific|us)/[a-z_/]+",  # America/New_York
    rf"\b(?:(?:{_WEEKDAYS})(?:day)?|noon|midnight|at|of|on|the)\b",
    r"(?<=\d)(?:st|nd|rd|th)\b",
    r"[-/.,()\[\]]",
    r"(?<=\d)(?=[a-z'’])|(?<=[a-z])(?=[\d'’])",  # Token boundaries in 25Dec'23
)
_ORDINAL = r"(?i)\b(0?[1-9]|[12]\d|3[01])(?:st|nd|rd|th)\b"
_WEEKDAY = rf"(?i)\b(?=(?:{_WEEKDAYS})(?:day)?\b)(...)"


def parse_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date in one of the site's formats, returning null for anything else.

    Supported formats are `2023-12-25` with an optional time, `12/25/2023` (day first only if the
    first number is above 12), `Dec 25, 2023` and `20231225`. With `strict`, non-blank text that
    cannot be parsed fails the job instead.
    """
    date = F.coalesce(
        null_if(F.regexp_extract(text, _ISO_DATE, 1), "").try_cast("date"),
        let(
            _extract_date_parts(text, _OTHER_SITE_LAYOUTS),
            lambda parts: _to_date(parts[0], parts[1], parts[2]),
        ),
    )
    if not strict:
        return date
    error_message = F.concat(F.lit("Unreadable date: "), clean_text(text))
    return F.coalesce(
        date, F.when(error_message.isNotNull(), F.raise_error(error_message))
    )


def parse_free_form_date(text: ColumnOrName, as_of: Column) -> Column:
    """Parse a free-form date such as `Mon, 3rd of June '24, 5 p.m. EDT` or `June 2024`.

    Weekdays, times and time zones are ignored. A missing day or month defaults to 1. A missing year
    defaults to the year of `as_of`, and a two-digit year resolves to the year closest to it.

    Text with no month or year is resolved relative to `as_of`: `3rd` is that day of the same month,
    if it exists, and `Friday` is the first Friday on or after `as_of`. A time alone returns null.
    """
    reference_year = F.year(as_of)

    def build_date(parts: Column) -> Column:
        nearest_year = (
            reference_year
            - 50
            + F.pmod(parts[0].cast("int") - reference_year + 50, 100)
        )
        year = (
            F.when(parts[0] == "", reference_year)
            .when(F.length(parts[0]) == 2, nearest_year)
            .otherwise(parts[0].cast("int"))
        )
        month, day = (F.coalesce(null_if(parts[idx], ""), F.lit("1")) for idx in (1, 2))
        date = _to_date(F.lpad(year.cast("string"), 4, "0"), month, day)
        return F.when(F.array_join(parts, "") != "", date)

    normalized_text = F.regexp_replace(clean_text(text), "(?i)" + "|".join(_NOISE), " ")
    free_form_date = let(
        _extract_date_parts(normalized_text, _FREE_LAYOUTS), build_date
    )
    return F.coalesce(
        parse_date(text),
        free_form_date,
        _resolve_relative_date(as_of, clean_text(text), normalized_text),
    )


def _resolve_relative_date(
    as_of: Column, text: Column, normalized_text: Column
) -> Column:
    """Resolve an ordinal day or a weekday relative to `as_of`.

    Applies only if `normalized_text` (`text` without `_NOISE`) is blank or just the day number.
    """
    day = F.regexp_extract(text, _ORDINAL, 1)
    weekday = F.regexp_extract(text, _WEEKDAY, 1)
    date_in_month = F.concat(F.date_format(as_of, "yyyy-MM-"), day).try_cast("date")
    weekday_idx = (
        F.find_in_set(F.lower(weekday), F.lit("mon,tue,wed,thu,fri,sat,sun")) - 1
    )
    return (
        F.when(F.trim(normalized_text) != day, None)
        .when(day != "", date_in_month)
        .when(
            weekday != "", F.date_add(as_of, F.pmod(weekday_idx - F.weekday(as_of), 7))
        )
    )


def _extract_date_parts(text: ColumnOrName, layouts: Sequence[str]) -> Column:
    """Extract raw year, month and day strings in one pass; all are empty if no layout matches."""
    parts = ("year", "month", "day")
    alternatives = []
    for idx, layout in enumerate(layouts):
        for part in parts:
            layout = layout.replace(f"<{part}>", f"<{part}{idx}>")
        alternatives.append(layout.replace(" ", f"{SPACE}++"))
    pattern = rf"(?is)^(?:{SPACE}*+(?:{'|'.join(alternatives)}){SPACE}*+\z|.*)"
    groups = [
        "".join(f"${{{part}{idx}}}" for idx in range(len(layouts))) for part in parts
    ]
    return F.split(F.regexp_replace(text, pattern, "-".join(groups)), "-")


def _to_date(year: Column, month: Column, day: Column) -> Column:
    month_number = F.find_in_set(F.lower(month), F.lit(",".join(_SHORT_MONTHS))).cast(
        "string"
    )
    month = F.when(F.length(month) == 3, month_number).otherwise(month)
    return F.when(year > "0000", F.concat_ws("-", year, month, day).try_cast("date"))

"""Detect pages with malformed HTML and extract their table cells on a best-effort basis."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import structure
from ledgerlake.functions.common import differs, let
from ledgerlake.operators.tables import split_cells, with_segments
from ledgerlake.runtime import with_expensive_columns

_PAIRED_TAGS = ("table", "tr", "td", "th")

# Malformed HTML that would make a browser lose subsequent cells, and the replacements that fix it.
_UNCLOSED_COMMENT = r"(?s)<!--(?=(?:(?!-->|<!--).)*+(?:<!--|\z))[^<]*"
_UNCLOSED_QUOTE = (
    r"""(?i)=\s*(["'])((?:(?!\1)[^<>])*+)(?=>(?:(?!\1)[^<])*+</(?:a|td|th)>)"""
)
_UNCLOSED_TAG = (
    r"""(?i)</?(?:t[dhr]|table|tbody|thead|a)\b(?:[^<>"']+|"[^"<]*"|'[^'<]*')*+(?=<)"""
)
_HTML_REPAIRS = {
    _UNCLOSED_COMMENT: "<!---->",
    _UNCLOSED_QUOTE: "=$1$2$1",
    _UNCLOSED_TAG: "$0>",
}


def filter_irregular_pages(pages: DataFrame) -> DataFrame:
    """Filter to pages with `unbalanced` table tags or `nested` tables.

    The result includes `segments` and can be passed directly to a table locator.
    """
    flagged = with_expensive_columns(with_segments(pages), _irregularity_flags())
    return flagged.filter("unbalanced or nested")


def salvage_cells(pages: DataFrame) -> DataFrame:
    """Extract every cell of every table on each page, regardless of headers or malformed markup.

    Unclosed tags, quotes and comments are closed, misnested and unmatched tags are ignored, cells
    outside a row get an implicit row, and rows outside a table get an implicit table. Text is
    assigned only to its innermost cell. Returns `table_idx`, `row_idx`, `is_header` and the columns
    of `split_cells`.
    """
    repaired = with_segments(pages.withColumn("html", _repair_html()))
    passthrough_columns = [name for name in pages.columns if name != "html"]
    tables = repaired.select(
        *passthrough_columns, F.posexplode(_rows_by_table()).alias("table_idx", "rows")
    )
    rows = tables.select(
        *passthrough_columns, "table_idx", F.posexplode("rows").alias("row_idx", "row")
    )
    cell_tags = F.regexp_extract_all("row", F.lit("<(t[dh])[ >]"))
    cells = split_cells(
        with_expensive_columns(
            rows, {"cells": structure.all_cells("row"), "names": cell_tags}
        )
    )
    return cells.withColumn("is_header", F.get("names", "col_idx") == "th").drop(
        "names"
    )


@cache
def _irregularity_flags() -> dict[str, Column]:
    def is_unbalanced(tag_name: str) -> Column:
        n_opening, n_closing = (
            F.regexp_count("markup", F.lit(f"<{tag}[ >]"))
            for tag in (tag_name, f"/{tag_name}")
        )
        return n_opening != n_closing

    return {
        "unbalanced": F.greatest(
            *[is_unbalanced(tag_name) for tag_name in _PAIRED_TAGS]
        ),
        "nested": structure.has_nested_table("segments"),
    }


@cache
def _repair_html() -> Column:
    html = F.col("html")
    for pattern, replacement in _HTML_REPAIRS.items():
        html = F.regexp_replace(html, pattern, replacement)
    return html


@cache
def _rows_by_table() -> Column:
    """Group rows by table. Sorting by depth and position makes each table's segments contiguous."""

    def split_tables(sorted_segments: Column) -> Column:
        def index_if_table_start(segment: Column, idx: Column) -> Column:
            # Content outside any table starts at the top of the page and after each unmatched end tag.
            depth_changed = differs(
                segment["depth"], F.get(sorted_segments, idx - 1)["depth"]
            )
            return F.when(depth_changed | (segment["name"] == "table"), idx)

        def build_table(start: Column, end: Column) -> Column:
            indices = F.sequence(start, F.coalesce(end, F.size(sorted_segments)) - 1)
            table_markup = F.array_join(
                F.transform(indices, lambda idx: sorted_segments[idx]["markup"]), "<"
            )
            markup = F.regexp_replace(table_markup, "</table[^>]*>", "<>")
            fragments = F.split(markup, "</?t(?:r|head|body|foot)[ >]")
            rows = F.filter(fragments, lambda fragment: fragment.rlike("<t[dh][ >]"))
            return F.struct(
                sorted_segments[start]["place"].alias("place"), rows.alias("rows")
            )

        def build_tables(starts: Column) -> Column:
            return F.transform(
                starts, lambda start, idx: build_table(start, F.get(starts, idx + 1))
            )

        return let(
            F.array_compact(F.transform(sorted_segments, index_if_table_start)),
            build_tables,
        )

    def to_sortable_struct(segment: Column) -> Column:
        return F.struct(
            *[
                segment[field].alias(field)
                for field in ("depth", "place", "name", "markup")
            ]
        )

    all_tables = F.sort_array(
        let(F.sort_array(F.transform("segments", to_sortable_struct)), split_tables)
    )
    return F.filter(all_tables["rows"], lambda table_rows: F.size(table_rows) > 0)

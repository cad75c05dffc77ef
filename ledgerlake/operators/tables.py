"""Parse HTML tables: locate a table, read its headers, and split it into rows and cells.

Every step is a narrow transformation that adds columns to its input, so no shuffle is needed.
Building the larger expressions takes many calls into the JVM, so each is built once and cached.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions import headers, locators, markup, structure
from ledgerlake.functions.common import (
    first_matching_label,
    last_occurrence_indices,
    let,
)
from ledgerlake.functions.headers import HEADER_FIELDS
from ledgerlake.operators.pages import fetch_succeeded
from ledgerlake.runtime import with_expensive_columns, with_sequential_columns

# Intermediate columns, and page-sized columns that should not be copied to every exploded row.
_TEMP_COLUMNS = ("picked", "tbody", "header_row", "matches")
_LARGE_COLUMNS = ("html", "markup", "segments", "table", "body")

_Pairs = tuple[tuple[str, str], ...]
_Steps = list[dict[str, Column]]


def with_segments(pages: DataFrame, tags: Mapping[str, str] | None = None) -> DataFrame:
    """Add `markup` (the sanitized `html`) and its `segments`, which the table locators use.

    `tags` maps custom tags to standard table tags, e.g. `{"row": "tr", "cell": "td"}`.
    """
    return with_sequential_columns(pages, *_segment_steps(tuple((tags or {}).items())))


def locate_trade_table(pages: DataFrame) -> DataFrame:
    """Locate each page's trade table among legend, layout and lookalike tables.

    Adds `n_tables`, `table_idx`, the `table` itself and the matching `rule`. Rules in priority
    order: `id_and_class`, `id`, `headers` (class plus identifying headers), `first_class`, `none`.
    """
    return with_expensive_columns(pages, *_trade_table_steps(), drop=_TEMP_COLUMNS)


def locate_table(pages: DataFrame, identifier: Mapping[str, str]) -> DataFrame:
    """Locate the first table matching all `identifier` attributes, falling back to the first table.

    Adds the columns of `locate_trade_table`; `rule` is `matched`, `first_table` or `none`.
    """
    steps = _identified_table_steps(tuple(identifier.items()))
    return with_expensive_columns(pages, *steps, drop=_TEMP_COLUMNS)


def read_headers(
    located_tables: DataFrame, dictionary: Mapping[str, str] = HEADER_FIELDS
) -> DataFrame:
    """Add the located table's `headers`, their `origin` and count (`n_headers`), and its `body`.

    The `fields` and `matched_by` arrays (see `headers.match_fields`) align with `headers` by
    index, and `layout` is the field names as a pipe-delimited string.
    """
    steps = _header_steps(tuple(dictionary.items()))
    return with_expensive_columns(located_tables, *steps, drop=_TEMP_COLUMNS)


def extract_trade_tables(
    snapshots: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Locate each snapshot's trade table and read its headers. Error pages are treated as empty."""
    mask_error_html = {"html": F.when(fetch_succeeded(), F.col("html"))}
    located_tables = with_sequential_columns(
        snapshots, mask_error_html, *_segment_steps(), *_trade_table_steps()
    )
    return read_headers(located_tables, HEADER_FIELDS | dict(site.extra_headers))


def split_rows(
    tables_with_headers: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Explode tables into rows, adding `row_idx`, the `row` markup, its `cells` and a `verdict`.

    The verdict is `header`, `empty`, `width` (cell count differs from header count) or `kept`.
    A page with no table rows yields one row with nulls in these columns, so that callers can
    account for every page in a single pass. `max_rows` limits each table to its first rows.
    """
    return with_sequential_columns(
        _explode_rows(tables_with_headers, max_rows), *_row_steps()
    )


def extract_data_rows(tables_with_headers: DataFrame) -> DataFrame:
    """Return the rows of `split_rows` whose verdict is `kept`."""
    rows = with_expensive_columns(
        _explode_rows(tables_with_headers, max_rows=None), *_row_steps()
    )
    return rows.filter(F.col("verdict") == "kept")


def split_cells(rows: DataFrame) -> DataFrame:
    """Explode rows into cells, with `col_idx`, `text`, and the first link's `anchor_text` and `href`."""
    exploded = rows.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return with_sequential_columns(exploded, *_cell_steps()).drop(
        "row", "cells", "link"
    )


def text_record(fields: Column, cells: Column) -> Column:
    """Map each field to its cell's text, using the rightmost cell for duplicate fields."""

    def build_entry(idx: Column) -> Column:
        return F.struct(fields[idx], let(cells[idx], markup.visible_text))

    return F.map_from_entries(
        F.transform(F.array_distinct(last_occurrence_indices(fields)), build_entry)
    )


def extract_table_records(
    pages: DataFrame,
    identifier: Mapping[str, str],
    dictionary: Mapping[str, str] = HEADER_FIELDS,
    to_record: Callable[[Column, Column], Column] = text_record,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one `record` per data row from any table, without trade-specific rules.

    `to_record` receives two arrays: the row's field names and the markup of its cells.
    Rows for which it returns null are dropped. For `tags`, see `with_segments`.
    """
    rows = extract_data_rows(
        read_headers(locate_table(with_segments(pages, tags), identifier), dictionary)
    )
    records = with_expensive_columns(
        rows, {"record": to_record(F.col("fields"), F.col("cells"))}
    )
    return records.filter(F.isnotnull("record"))


def _explode_rows(tables_with_headers: DataFrame, max_rows: int | None) -> DataFrame:
    rows = F.when(F.col("n_headers") > 0, structure.child_rows("body"))
    if max_rows is not None:
        rows = F.slice(rows, 1, max_rows)
    passthrough_columns = [
        name for name in tables_with_headers.columns if name not in _LARGE_COLUMNS
    ]
    return tables_with_headers.select(
        *passthrough_columns, F.posexplode_outer(rows).alias("row_idx", "row")
    )


@cache
def _segment_steps(tags: _Pairs = ()) -> _Steps:
    normalized = markup.sanitize("html")
    for custom_tag, standard_tag in tags:
        normalized = markup.rename_tags(normalized, custom_tag, standard_tag)
    return [{"markup": normalized}, {"segments": structure.split_segments("markup")}]


@cache
def _trade_table_steps() -> _Steps:
    return _locating_steps(locators.find_trade_table("segments"))


@cache
def _identified_table_steps(identifier: _Pairs) -> _Steps:
    return _locating_steps(
        locators.find_table_by_attributes("segments", dict(identifier))
    )


def _locating_steps(table_match: Column) -> _Steps:
    return [
        {"picked": table_match},
        {
            "n_tables": F.zeroifnull(F.array_size(structure.table_starts("segments"))),
            "table_idx": F.col("picked.table_idx"),
            "rule": F.coalesce("picked.rule.name", F.lit("none")),
            "table": structure.element("segments", F.col("picked.start")),
        },
    ]


@cache
def _header_steps(dictionary: _Pairs) -> _Steps:
    has_headers = F.size("headers") > 0
    default_headers = headers.generate_default_headers(
        F.when(F.isnotnull("tbody"), structure.first_row("body"))
    )
    return [
        {"tbody": structure.first_section("table", "tbody")},
        {
            "body": let(F.coalesce("tbody", "table"), structure.content),
            "header_row": headers.find_header_row(F.col("table"), F.col("tbody")),
        },
        {"headers": headers.extract_header_texts("header_row.markup")},
        {
            "origin": F.when(has_headers, F.col("header_row.origin")).otherwise(
                "generated"
            ),
            "headers": F.when(has_headers, F.col("headers")).otherwise(default_headers),
        },
        {"matches": headers.match_fields("headers", dict(dictionary))},
        {
            "fields": F.col("matches.field"),
            "matched_by": F.col("matches.matched_by"),
            "layout": F.concat_ws("|", "matches.field"),
            "n_headers": F.zeroifnull(F.array_size("headers")),
        },
    ]


@cache
def _row_steps() -> _Steps:
    row = F.col("row")
    verdict = first_matching_label(
        {
            "header": structure.has_header_cell(row),
            "empty": ~markup.has_text(row),
            "width": F.size("cells") != F.col("n_headers"),
        },
        otherwise="kept",
    )
    return [
        {"cells": structure.child_cells(row)},
        {"verdict": F.when(row.isNotNull(), verdict)},
    ]


@cache
def _cell_steps() -> _Steps:
    return [
        {"link": markup.first_link("cell")},
        {
            "text": markup.visible_text(F.col("cell")),
            "anchor_text": markup.link_text("link"),
            "href": markup.link_target("link"),
        },
    ]

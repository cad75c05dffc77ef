"""Parse pages into typed, hashed trades, recording a reason for every rejected page and row."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import HEAD_ROWS, DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions import markup
from ledgerlake.functions.common import first_matching_label
from ledgerlake.functions.hashing import trade_hash
from ledgerlake.functions.links import extract_form_url
from ledgerlake.functions.numbers import parse_count
from ledgerlake.operators import tables
from ledgerlake.operators.merge import fetch
from ledgerlake.operators.pages import parse_once_per_content, fetch_succeeded
from ledgerlake.operators.records import cast_trade_fields
from ledgerlake.runtime import (
    materialize_with_metrics,
    with_expensive_columns,
    with_sequential_columns,
)

ORIGIN = "page_snapshots"
"""The quarantine `origin` value for rejected pages and table rows."""

# A row missing an essential field is not a trade; a trade missing a validated field can't be stored.
_ESSENTIAL_FIELDS = ("ticker", "filing_date", "trade_date")
_VALIDATED_FIELDS = ("company_name", "insider_name", "trade_type")

# A page's first trade almost always appears within this many rows.
_PROBE_ROWS = 5

_REJECT_REASONS_BY_STAGE = {
    "page": ["fetch_failed", "no_content", "no_table", "no_headers"],
    "row": ["header", "empty", "width"],
    "essential": [f"missing_{field}" for field in _ESSENTIAL_FIELDS],
    "validation": [f"missing_{field}" for field in _VALIDATED_FIELDS],
}

# Fields read directly from the rightmost column mapped to them.
_PLAIN_FIELDS = [
    "filing_date",
    "trade_date",
    "ticker",
    "insider_name",
    "title",
    "trade_type_raw",
    "price",
    "quantity",
    "owned",
    "delta_own",
    "value",
    "insider_count",
    "trade_count",
]


def page_rows(
    pages: DataFrame,
    max_rows: int | None = None,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> DataFrame:
    """Parse pages in one pass without a shuffle, accounting for every page and table row.

    Returns one row per trade table row, or a single row with a null `row_idx` for a page with none.
    Each row has its page's columns and those added by `parse_trade_rows`.
    """
    return parse_trade_rows(tables.extract_trade_tables(pages, site), max_rows, site)


def parse_archive_rows(
    snapshots: DataFrame,
    selected_metadata: DataFrame | None = None,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> DataFrame:
    """Return `page_rows` for all or only the selected snapshots, parsing each distinct page once."""
    return parse_once_per_content(
        snapshots, partial(page_rows, site=site), selected_metadata
    )


def parse_trade_rows(
    tables_with_headers: DataFrame,
    max_rows: int | None = None,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> DataFrame:
    """Split tables with parsed headers into rows and parse each row as a trade.

    Adds the trade fields; `hash_id`, which is null unless the row is a trade; and the rejection
    `reason`, which is null for storable rows. Cluster pages also populate `insider_count`,
    `trade_count` and `detail_href`.
    """
    return rows_of_tables(
        tables_with_headers.withColumns(_field_position_columns()), max_rows, site
    )


def cut_tables(pages: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG) -> DataFrame:
    """Replace each page's `html` with the body and layout of its trade table.

    This is the more expensive step of `page_rows`, so jobs that read pages twice materialize it.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    tables_with_positions = tables.extract_trade_tables(pages, site).withColumns(
        _field_position_columns()
    )
    return tables_with_positions.select(
        *passthrough_columns, "body", "fields", "n_headers", *_field_position_columns()
    )


def rows_of_tables(
    cut: DataFrame, max_rows: int | None = None, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Parse `cut_tables` output into typed rows. This is the second step of `page_rows`."""
    rows = tables.split_rows(cut, max_rows)
    typed = cast_trade_fields(
        with_sequential_columns(rows, *_cell_steps(site.form_link_marker)), site
    )
    return with_expensive_columns(
        typed,
        _outcome_columns(),
        drop=[*_field_position_columns(), "texts", "ticker_links"],
    )


def is_trade() -> Column:
    """Check whether a `page_rows` row is a data row with a ticker and both dates, storable or not."""
    has_essential_fields = F.isnull("reason") | F.col("reason").isin(
        _REJECT_REASONS_BY_STAGE["validation"]
    )
    return F.isnotnull("row_idx") & has_essential_fields


def is_storable() -> Column:
    """Check whether a `page_rows` row is a trade with all fields required by the ledger."""
    return F.isnotnull("row_idx") & F.isnull("reason")


def parsed(rows: DataFrame) -> DataFrame:
    """Filter `page_rows` output to trades."""
    return rows.filter(is_trade())


def filter_storable_trades(rows: DataFrame) -> DataFrame:
    """Filter `page_rows` output to trades with all fields required by the ledger."""
    return rows.filter(is_storable())


def parse_trades(pages: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG) -> DataFrame:
    """Parse all trades from the pages, including duplicates."""
    return parsed(page_rows(pages.filter(fetch_succeeded()), site=site))


def rejects(rows: DataFrame) -> DataFrame:
    """Convert rejected pages (`row_idx` -1) and rows from `page_rows` to quarantine records."""
    stage = first_matching_label(
        {
            name: F.col("reason").isin(reasons)
            for name, reasons in _REJECT_REASONS_BY_STAGE.items()
        }
    )
    return rows.filter(F.isnotnull("reason")).select(
        F.lit(ORIGIN).alias("origin"),
        F.col("snapshot_id").alias("origin_id"),
        F.coalesce("row_idx", F.lit(-1)).alias("row_idx"),
        stage.alias("stage"),
        "reason",
        "payload",
    )


def is_missing_field_reject() -> Column:
    """Match table rows quarantined for a missing field, which a different site config might fix."""
    return (F.col("origin") == ORIGIN) & F.col("stage").isin("essential", "validation")


def summarize_pages(
    rows: DataFrame, *page_columns: str, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Aggregate `page_rows` output per page, with `page_columns`, trade counts and hashes.

    `newest_hash` is the hash of the page's first trade; `head_hash` is the same, but only if that
    trade is within the first `head_rows` rows. `trades` holds the page's distinct hashes.
    """
    trade_row_idx = F.when(is_trade(), F.col("row_idx"))
    top_hash = F.min_by("hash_id", trade_row_idx)
    is_in_head = F.min(trade_row_idx) < head_rows
    return rows.groupBy("snapshot_id", *page_columns).agg(
        F.count_if(is_trade()).alias("n_parsed"),
        F.count_if(is_storable()).alias("n_valid"),
        top_hash.alias("newest_hash"),
        F.when(is_in_head, top_hash).alias("head_hash"),
        F.collect_set("hash_id").alias("trades"),
    )


def get_top_trade_hashes(
    cut: DataFrame, *page_columns: str, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Compute `newest_hash` and `head_hash` (see `summarize_pages`) from materialized `cut_tables`.

    Only the first few rows are parsed. A table is parsed in full only if those contain no trade,
    it may have more rows, and it has a column for every essential field.
    """
    n_probe_rows = min(_PROBE_ROWS, site.head_rows)
    output_columns = ["snapshot_id", *page_columns, "newest_hash", "head_hash"]
    has_essential_columns = (
        F.size(F.array_except(F.lit(list(_ESSENTIAL_FIELDS)), "fields")) == 0
    )
    probe_rows_by_page = rows_of_tables(cut, n_probe_rows, site).groupBy(
        "snapshot_id", *page_columns
    )
    needs_full_parse = F.isnull("head_hash") & F.col("has_more")
    probe_results, metrics = materialize_with_metrics(
        probe_rows_by_page.agg(
            F.min_by("hash_id", F.when(is_trade(), F.col("row_idx"))).alias(
                "head_hash"
            ),
            (
                F.count(F.when(has_essential_columns, F.col("row_idx"))) == n_probe_rows
            ).alias("has_more"),
        ),
        n_longer=F.count_if(needs_full_parse),
    )
    resolved = (
        probe_results.filter(~needs_full_parse)
        .withColumn("newest_hash", F.col("head_hash"))
        .select(output_columns)
    )
    if not metrics.n_longer:
        return resolved
    unresolved_ids = probe_results.filter(needs_full_parse).select("snapshot_id")
    rows = rows_of_tables(
        fetch(cut, unresolved_ids, "snapshot_id", metrics.n_longer), site=site
    )
    full_summaries = summarize_pages(rows, *page_columns, head_rows=site.head_rows)
    return resolved.union(full_summaries.select(output_columns))


@cache
def _field_position_columns() -> dict[str, Column]:
    """Build columns for each field's cell indices, computed once per page instead of per row."""

    def last_index_of(field: Column) -> Column:
        return (F.size("fields") - F.array_position(F.reverse("fields"), field)).cast(
            "int"
        )

    def indices_of(name: str, after: Column | int = -1) -> Column:
        indices = F.transform(
            "fields", lambda field, idx: F.when((field == name) & (idx > after), idx)
        )
        return F.array_compact(indices)

    reason = first_matching_label(
        {
            "fetch_failed": ~F.coalesce(fetch_succeeded(), F.lit(False)),
            "no_content": F.isnull("html") | (F.col("html") == ""),
            "no_table": F.isnull("table_idx"),
            "no_headers": F.col("n_headers") == 0,
        }
    )
    return {
        "page_reason": reason,
        "places": F.transform(F.lit(_PLAIN_FIELDS), last_index_of),
        "ticker_places": indices_of("ticker"),
        # A ticker cell also sets the company, so only company columns to its right are considered.
        "company_places": indices_of(
            "company_name", after=last_index_of(F.lit("ticker"))
        ),
        "detail_places": indices_of("view_link"),
    }


@cache
def _cell_steps(marker: str) -> list[dict[str, Column]]:
    def get_cell(idx: Column) -> Column:
        return F.get("cells", idx)

    def extract_links(indices_column: str) -> Column:
        return F.transform(indices_column, lambda idx: markup.first_link(get_cell(idx)))

    def get_last(values: Column) -> Column:
        return F.try_element_at(values, F.lit(-1))

    texts = {field: F.get("texts", idx) for idx, field in enumerate(_PLAIN_FIELDS)}
    ticker_link = get_last(F.col("ticker_links"))
    links_with_marker = F.filter("ticker_links", lambda link: link.contains(marker))
    form_links = F.filter(
        F.transform(links_with_marker, markup.link_target),
        lambda href: extract_form_url(href, marker).isNotNull(),
    )
    company_cells = F.filter(F.transform("company_places", get_cell), markup.has_text)
    return [
        {
            "texts": F.transform(F.transform("places", get_cell), markup.strip_tags),
            "ticker_links": extract_links("ticker_places"),
        },
        texts
        | {
            "ticker": F.nvl2(
                ticker_link, markup.link_text(ticker_link), texts["ticker"]
            ),
            "ticker_href": get_last(form_links),
            "company_name": F.get(F.transform(company_cells, markup.strip_tags), 0),
            "insider_count": parse_count(texts["insider_count"]),
            "trade_count": parse_count(texts["trade_count"]),
            "detail_href": get_last(
                F.array_compact(
                    F.transform(extract_links("detail_places"), markup.link_target)
                )
            ),
            "source": F.col("source_name"),
        },
    ]


@cache
def _outcome_columns() -> dict[str, Column]:
    def label_first_missing(fields: tuple[str, ...]) -> Column:
        return first_matching_label(
            {f"missing_{field}": F.isnull(field) for field in fields}
        )

    is_data_row = F.col("verdict") == "kept"
    missing_essential = label_first_missing(_ESSENTIAL_FIELDS)
    reason = F.when(
        is_data_row,
        F.coalesce(missing_essential, label_first_missing(_VALIDATED_FIELDS)),
    ).otherwise(F.coalesce("page_reason", "verdict"))
    return {
        "hash_id": F.when(is_data_row & missing_essential.isNull(), trade_hash()),
        "reason": reason,
        "payload": F.when(reason.isNotNull(), F.col("row")),
    }

"""Table header extraction and header-to-field mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions import markup, structure
from ledgerlake.functions.common import (
    ColumnOrName,
    last_occurrence_indices,
    let,
    null_if,
)
from ledgerlake.functions.text import clean_text

# Maps the site's column headers to field names.
HEADER_FIELDS = {
    "X": "delete_marker",
    "Filing Date": "filing_date",
    "Trade Date": "trade_date",
    "Ticker": "ticker",
    "Company Name": "company_name",
    "Insider Name": "insider_name",
    "Title": "title",
    "Trade Type": "trade_type_raw",
    "Price": "price",
    "Qty": "quantity",
    "Owned": "owned",
    "ΔOwn": "delta_own",
    "Value": "value",
    "Insider Cnt": "insider_count",
    "Trade Cnt": "trade_count",
    "View": "view_link",
}


def find_header_row(table: Column, tbody: Column) -> Column:
    """Return the header row's `markup` and `origin`, given the segments of a table and its body.

    Tries the first `thead` row, then the first `tbody` row if it has a `th`, then the table's
    `first_row`. Returns null if the table has no rows.
    """

    def try_candidate(acc: Column, candidate: Column) -> Column:
        def build_header(row: Column) -> Column:
            is_header = F.when(
                candidate["origin"] == "tbody", structure.has_header_cell(row)
            )
            result = F.struct(candidate["origin"].alias("origin"), row.alias("markup"))
            return F.when(is_header.otherwise(row.isNotNull()), result)

        row = structure.first_row(structure.content(candidate["segments"]))
        return F.coalesce(acc, let(row, build_header))

    segments_by_origin = {
        "thead": structure.first_section(table, "thead"),
        "tbody": tbody,
        "first_row": table,
    }
    candidates = [
        F.struct(F.lit(origin).alias("origin"), segments.alias("segments"))
        for origin, segments in segments_by_origin.items()
    ]
    null_header = F.lit(None).cast("struct<origin:string,markup:string>")
    return F.aggregate(F.array(*candidates), null_header, try_candidate)


def extract_header_texts(row: ColumnOrName) -> Column:
    """Extract the text of each cell in a header row, using `unknown_header_N` for blank cells."""

    def extract_cell_text(cell: Column, idx: Column) -> Column:
        cell_text = null_if(markup.join_text_nodes(cell, " "), "")
        return F.coalesce(cell_text, F.format_string("unknown_header_%d", idx))

    return F.transform(structure.all_cells(row), extract_cell_text)


def generate_default_headers(data_row: ColumnOrName) -> Column:
    """Generate a default header (`column_0`, `column_1`, ...) for each cell of a data row."""
    cells = structure.all_cells(data_row, "td")
    return F.transform(cells, lambda _, idx: F.format_string("column_%d", idx))


def match_fields(headers: ColumnOrName, header_mapping: Mapping[str, str]) -> Column:
    """Map each header to a struct of `field` and `matched_by` (`exact`, `partial` or `none`).

    Case and whitespace are normalized before matching. Partial matches use the longest key found in
    the header. An unmatched header is named from the index of its last occurrence and its text,
    such as `column_5_industry`.
    """
    fields = {
        " ".join(header.lower().split()): field
        for header, field in header_mapping.items()
    }
    keys_longest_first = F.lit(sorted(fields, key=len, reverse=True))
    field_lookup = F.map_from_arrays(F.lit(list(fields)), F.lit(list(fields.values())))

    def build_match(field: Column, match_type: str) -> Column:
        label = F.lit(match_type).alias("matched_by")
        return let(
            field, lambda x: F.when(x.isNotNull(), F.struct(x.alias("field"), label))
        )

    def match_header(header: Column, idx: Column) -> Column:
        partial_key = F.get(
            F.filter(keys_longest_first, lambda key: header.contains(key)), 0
        )
        return F.coalesce(
            build_match(F.try_element_at(field_lookup, header), "exact"),
            build_match(F.try_element_at(field_lookup, partial_key), "partial"),
            build_match(
                F.format_string("column_%d_%s", idx, F.translate(header, " ", "_")),
                "none",
            ),
        )

    normalized_headers = F.transform(
        headers, lambda header: F.lower(clean_text(header))
    )
    return F.zip_with(
        normalized_headers, last_occurrence_indices(headers), match_header
    )

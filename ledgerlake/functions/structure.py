"""Column functions for extracting table sections, rows and cells from sanitized markup.

Regular expressions can't track nesting, so it is resolved first. A page is split into segments at
its table and section tags, and each segment is annotated with its table nesting depth. A table or
section is then a slice of the segments. When a slice is concatenated, the tags of its nested tables
are prefixed with their depth (`<1td>`, `<1/td>`). A row or cell therefore ends at the next tag of
the same depth that closes it, even if its own end tag was omitted.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, regexp_extract_or_null, let

_SECTIONS = ("thead", "tbody", "tfoot")

# Tags that close an open row. Within a section's `content`, any section end tag is unmatched and
# can be ignored, but a search across all depths must treat it as closing the row.
_CHILD_ROW_ENDS = "/?tr|t(?:head|body|foot)"
_ROW_ENDS = "/?t(?:r|head|body|foot|able)"


def _build_until_tag_pattern(terminators: str) -> str:
    """Build a regex matching everything up to the first tag whose name matches `terminators`."""
    return f"[^<]*(?:<(?!(?:{terminators})[ >])[^<]*)*+"


def _build_child_pattern(name: str, content_pattern: str) -> str:
    """Build a regex matching successive direct children, capturing their content in group 2.

    Text, end tags and other complete elements between children are skipped. Tags of nested tables
    have a depth prefix, so they never match as children.
    """
    section = f"<t(?:head|foot)[ >]{_build_until_tag_pattern('/?t(?:head|foot)')}"
    wrapper = rf"<(?!t[dh][ >])([a-z]\w*)[ >]{_build_until_tag_pattern(r'/?\1')}</"
    skipped = f"[^<]+|</[^<]*|{section}|{wrapper}|<"
    return rf"\G(?:(?!<{name}[ >])(?:{skipped}))*+<{name}[^>]*>({content_pattern})(?:</{name}>)?"


_ROWS = _build_child_pattern(
    "tr", f"[^<]*(?:(?:</td><td>|<(?!(?:{_CHILD_ROW_ENDS})[ >]))[^<]*)*+"
)
_CELLS = _build_child_pattern(
    "td", _build_until_tag_pattern(f"/td|t[dh]|{_CHILD_ROW_ENDS}")
)
_FIRST_ROW = (
    rf"(?s)^.*?<(\d*)tr(?=[ >])[^>]*>({_build_until_tag_pattern(rf'\1{_ROW_ENDS}')})"
)


def split_segments(markup: ColumnOrName) -> Column:
    """Split a page before every start and end tag of a table or section.

    Each segment holds its index (`place`), its tag `name` (`table`, `/thead`), its `markup` from
    that name onward, and the table nesting `depth` after the tag. The first segment holds the
    markup before the first such tag.
    """

    def extract_tag_name(chunk: Column, index: Column) -> Column:
        tag_name = F.regexp_extract(F.left(chunk, F.lit(len("/table"))), r"^/?\w*", 0)
        return F.when(index > 0, tag_name).otherwise("")

    def build_segments(chunks: Column, tag_names: Column) -> Column:
        return F.transform(
            _nesting_depths(tag_names),
            lambda depth, index: F.struct(
                index.alias("place"),
                tag_names[index].alias("name"),
                depth.alias("depth"),
                chunks[index].alias("markup"),
            ),
        )

    split_markup = F.split(markup, "<(?=/?t(?:able|head|body|foot)[ >])")
    return let(
        split_markup,
        lambda chunks: let(
            F.transform(chunks, extract_tag_name), partial(build_segments, chunks)
        ),
    )


def _nesting_depths(tag_names: Column) -> Column:
    """Return the nesting depth after each tag: tables opened minus tables closed."""

    def compute_depths(brackets: Column) -> Column:
        opened = _running_count(brackets, r"\(")
        closed = _running_count(brackets, r"\)")
        return F.zip_with(
            opened, closed, lambda n_opened, n_closed: n_opened - n_closed
        )

    def to_bracket(name: Column) -> Column:
        return F.when(name == "table", "(").when(name == "/table", ")").otherwise(".")

    return let(F.array_join(F.transform(tag_names, to_bracket), ""), compute_depths)


def _running_count(text: Column, char_pattern: str) -> Column:
    """Return the cumulative count of a character at each position in `text`."""
    parts = F.split(text, f"(?={char_pattern})")
    return F.flatten(
        F.transform(parts, lambda part, n: F.array_repeat(n, F.length(part)))
    )


def table_starts(segments: ColumnOrName) -> Column:
    """Return the segments that open a table, including nested tables."""
    return F.filter(segments, lambda segment: segment["name"] == "table")


def has_nested_table(segments: ColumnOrName) -> Column:
    """Check whether any table is nested, i.e. starts at a greater depth than the previous one."""

    def has_depth_increase(depths: Column) -> Column:
        increases = F.transform(
            depths, lambda depth, index: depth > F.get(depths, index - 1)
        )
        return F.coalesce(F.array_max(increases), F.lit(False))

    return let(table_starts(segments)["depth"], has_depth_increase)


def element(
    segments: ColumnOrName, start: Column, closed_by: tuple[str, ...] = ()
) -> Column:
    """Return the segments from `start` to the end of its table or a sibling tag in `closed_by`."""

    def slice_from(first: Column) -> Column:
        def closes_element(segment: Column) -> Column:
            is_sibling = (segment["depth"] == first["depth"]) & segment["name"].isin(
                *closed_by
            )
            is_outside = segment["depth"] < first["depth"]
            return (segment["place"] > first["place"]) & (is_outside | is_sibling)

        offset = F.get(segments, 0)["place"]
        end = F.coalesce(
            F.get(F.filter(segments, closes_element), 0)["place"],
            offset + F.size(segments),
        )
        return F.slice(segments, first["place"] - offset + 1, end - first["place"])

    return let(start, slice_from)


def first_section(table: ColumnOrName, name: str) -> Column:
    """Return the segments of a table's first `thead` or `tbody` at any depth, or null if absent."""
    start = F.get(F.filter(table, lambda segment: segment["name"] == name), 0)
    return element(table, start, closed_by=(f"/{name}", *_SECTIONS))


def content(segments: Column) -> Column:
    """Return the inner markup of a table or section, prefixing nested tables' tags with depth."""

    def render_segment(segment: Column, index: Column) -> Column:
        depth = segment["depth"] - F.get(segments, 0)["depth"]
        markup = segment["markup"]
        tag_depth = depth + (segment["name"] == "/table").cast("int")
        depth_prefix = F.when(tag_depth > 0, tag_depth.cast("string"))
        tag = F.concat_ws("", F.lit("<"), depth_prefix, segment["name"], F.lit(">"))
        body = F.substr(markup, F.instr(markup, ">") + 1)
        prefixed = F.replace(body, F.lit("<"), F.format_string("<%d", depth))
        return F.concat_ws(
            "", F.when(index > 0, tag), F.when(depth > 0, prefixed).otherwise(body)
        )

    return F.array_join(F.transform(segments, render_segment), "")


def first_row(markup: ColumnOrName) -> Column:
    """Return the content of the first row at any depth, or null if there is none."""
    return regexp_extract_or_null(markup, _FIRST_ROW, 2)


def child_rows(markup: ColumnOrName) -> Column:
    """Return the contents of the direct child rows in a table's or section's `content`."""
    return F.regexp_extract_all(markup, F.lit(_ROWS), 2)


def child_cells(row: ColumnOrName) -> Column:
    """Return the contents of the direct child `td` cells of a row from `child_rows`."""
    return F.regexp_extract_all(row, F.lit(_CELLS), 2)


def all_cells(markup: ColumnOrName, name: str = "t[dh]") -> Column:
    """Return the contents of all cells, at any depth, whose tag name matches the regex `name`."""
    body = _build_until_tag_pattern(rf"\1(?:/\2|t[dh]|{_ROW_ENDS})")
    return F.regexp_extract_all(
        markup, F.lit(rf"<(\d*)({name})(?=[ >])[^>]*>(?=({body}))"), 3
    )


def has_header_cell(markup: Column) -> Column:
    """Check for a `th` at any depth. Two cheap substring checks skip the regex for most rows."""
    return (markup.contains("th>") | markup.contains("th ")) & markup.rlike(
        r"<\d*th[ >]"
    )

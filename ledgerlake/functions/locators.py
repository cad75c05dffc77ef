"""Select a table from a page using rules applied in priority order."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions import markup, structure
from ledgerlake.functions.common import ColumnOrName, let

# HTML id and class of the trade table, and the headers that identify it when the id is missing.
TRADE_TABLE_ID = "insidertrades"
TRADE_TABLE_CLASS = "tinytable"
_EXPECTED_HEADERS = ["filing date", "ticker", "insider name", "trade type"]
_MIN_HEADER_MATCHES = 3


def find_trade_table(segments: ColumnOrName) -> Column:
    """Find the trade table among legend, layout and other similar-looking tables.

    See `_find_table_by_rules` for the return value.
    """

    def build_rules(start: Column) -> dict[str, Column]:
        has_id = _has_attribute(start, "id", TRADE_TABLE_ID)
        has_class = _has_attribute(start, "class", TRADE_TABLE_CLASS)
        has_headers = let(structure.element(segments, start), _has_expected_headers)
        return {
            "id_and_class": has_id & has_class,
            "id": has_id,
            "headers": F.when(has_class, has_headers),
            "first_class": has_class,
        }

    return _find_table_by_rules(segments, build_rules)


def find_table_by_attributes(
    segments: ColumnOrName, attributes: Mapping[str, str]
) -> Column:
    """Find the first table matching all `attributes`, falling back to the page's first table.

    See `_find_table_by_rules` for the return value.
    """

    def build_rules(start: Column) -> dict[str, Column]:
        conditions = [
            _has_attribute(start, name, value) for name, value in attributes.items()
        ]
        return {
            "matched": reduce(and_, conditions, F.lit(True)),
            "first_table": F.lit(True),
        }

    return _find_table_by_rules(segments, build_rules)


def _find_table_by_rules(
    segments: ColumnOrName, build_rules: Callable[[Column], dict[str, Column]]
) -> Column:
    """Return the first table with the highest-priority rule match, or null if no table matches.

    The result is a struct of `table_idx`, the `start` segment and the `rule` (`rank` and `name`).
    """

    def build_candidate(start: Column, table_idx: Column) -> Column:
        rule_matches = [
            F.when(
                condition,
                F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("name")),
            )
            for rank, (name, condition) in enumerate(build_rules(start).items())
        ]
        rule = F.coalesce(*rule_matches).alias("rule")
        return F.struct(rule, table_idx.alias("table_idx"), start.alias("start"))

    candidates = F.transform(structure.table_starts(segments), build_candidate)
    return F.array_min(
        F.filter(candidates, lambda candidate: candidate["rule"].isNotNull())
    )


def _has_attribute(start: Column, name: str, value: str) -> Column:
    tag = F.left(start["markup"], F.instr(start["markup"], ">"))
    actual_value = markup.get_attribute(tag, name)
    if name.lower() == "class":
        return (
            F.size(F.array_except(F.lit(value.split()), F.split(actual_value, r"\s+")))
            == 0
        )
    return actual_value == value


def _has_expected_headers(table: Column) -> Column:
    thead = let(structure.first_section(table, "thead"), structure.content)
    header_texts = F.transform(
        structure.all_cells(thead, "th"),
        lambda cell: F.translate(
            F.lower(markup.join_text_nodes(cell, "")), "\xa0", " "
        ),
    )
    return (
        F.size(F.array_intersect(header_texts, F.lit(_EXPECTED_HEADERS)))
        >= _MIN_HEADER_MATCHES
    )

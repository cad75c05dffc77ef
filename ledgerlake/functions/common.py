"""Helpers shared by the other expression modules."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INFINITY = float("inf")


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside lambdas or across `when` branches, so
    nested text functions would otherwise be evaluated repeatedly.
    """
    return F.get(F.transform(F.array(value), body), 0)


def null_if(value: ColumnOrName, *null_values: object) -> Column:
    """Replace any of `null_values` with null. Unlike `nullif`, evaluates `value` only once."""
    filtered = F.array(value)
    for null_value in null_values:
        filtered = F.array_remove(filtered, null_value)
    return F.get(filtered, 0)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first regex match, or null (not an empty string) if none matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def finite_or_null(number: ColumnOrName) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(
        F.abs(number) < INFINITY, F.col(number) if isinstance(number, str) else number
    )


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def concat_matching_names(
    names: Iterable[str], condition: Callable[[str], Column]
) -> Column:
    """Return the comma-separated names that satisfy `condition`, or null if none do."""
    return null_if(
        F.concat_ws(",", *[F.when(condition(name), name) for name in names]), ""
    )


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: null equals only null, and the result is never null."""
    return ~F.equal_null(left, right)


def last_occurrence_indices(values: ColumnOrName) -> Column:
    """Return the zero-based index of the last occurrence of each array element.

    Sorts to avoid a quadratic search, since a malformed table can have tens of thousands of
    columns.
    """

    def find_last_indices(entries: Column) -> Column:
        def mark_run_end(entry: Column, sorted_idx: Column) -> Column:
            return F.when(
                differs(entry["value"], F.get(entries, sorted_idx + 1)["value"]),
                sorted_idx,
            )

        def expand_runs(run_ends: Column) -> Column:
            def repeat_last_index(run_end: Column, run_idx: Column) -> Column:
                run_length = run_end - F.coalesce(
                    F.get(run_ends, run_idx - 1), F.lit(-1)
                )
                return F.array_repeat(entries[run_end]["place"], run_length)

            return F.flatten(F.transform(run_ends, repeat_last_index))

        last_indices = let(
            F.array_compact(F.transform(entries, mark_run_end)), expand_runs
        )
        pairs = F.arrays_zip(
            entries["place"].alias("place"), last_indices.alias("last")
        )
        return F.sort_array(pairs)["last"]

    indices = F.transform(values, lambda _, idx: idx)
    entries = F.transform(
        values, lambda value, idx: F.struct(value.alias("value"), idx.alias("place"))
    )
    has_duplicates = F.size(F.array_distinct(values)) < F.size(values)
    return F.when(
        has_duplicates, let(F.sort_array(entries), find_last_indices)
    ).otherwise(indices)

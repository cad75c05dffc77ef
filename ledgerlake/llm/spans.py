"""Column expressions for text spans. Offsets are zero-based code points with an exclusive end."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Each step doubles the stride, so n values take O(n log n) operations. Appending to an array in
    a fold would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans of `text` with `marker`. `spans` must be an array of structs sorted by `start`.

    Overlapping spans share one marker. Text with no spans, including null, is returned unchanged.
    """

    def rebuild_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substr(
                utf32_bytes, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        def emit_gap_and_marker(span: Column, index: Column) -> Column:
            cursor = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= cursor,
                F.concat(slice_text(cursor, span.start), F.lit(marker)),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, emit_gap_and_marker), ""), suffix
        )

    # UTF-32 allows direct indexing by code point; in UTF-8 every slice would rescan the text.
    replaced = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: rebuild_text(encoded, ends),
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)

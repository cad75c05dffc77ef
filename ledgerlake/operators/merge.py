"""Key-based operations: deduplication, lookups, upserts and deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ledgerlake.functions.common import first_matching_label

# At 8 bytes per hash, this caps the broadcast at 32 MB before it is indexed.
MAX_BROADCAST_KEYS = 4_000_000
# Default key limit for a pushed-down IN filter, which lets Parquet skip row groups and pages.
MAX_PUSHED_KEYS = 500

_KEYS_PER_NARROW_ROW = 8
_MAX_PROBED_KEYS = 20_000


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the smallest `order` value.

    Uses an aggregation rather than a window: partial aggregation keeps one row per key in each
    task before the shuffle, so hot keys do not cause skew.
    """
    return _deduplicate_by_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the largest `order` value. See `first_per_key`."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def skew_safe_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table aggregated by the join key.

    Adaptive query execution splits a hot key across tasks only if both join inputs come directly
    from a shuffle and no downstream step relies on the join's partitioning. Wrapping the key in a
    no-op expression that is opaque to the optimizer ensures both, at the cost of one shuffle of
    `table`.
    """
    opaque_keys = {name: F.greatest(name, name) for name in key}
    return df.join(table.withColumns(opaque_keys), list(key), how).withColumns(
        opaque_keys
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table to avoid shuffling all of it in a later join with a small `keys_df`.

    Returns a superset of the matching rows, so an exact join must follow. If `keys_df` has at most
    `MAX_BROADCAST_KEYS` rows, its key hashes are broadcast and the table is filtered without a
    shuffle. Otherwise the later join shuffles as usual.
    """
    pruned, n_keys = _prune_scan(table, keys_df, key[0])
    if n_keys > MAX_BROADCAST_KEYS:
        return pruned
    hashes = keys_df.select(F.xxhash64(*key).alias("wanted_hash"))
    return pruned.join(
        F.broadcast(hashes), F.xxhash64(*key) == F.col("wanted_hash"), "left_semi"
    )


def matching(table: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return exactly the rows of a large table whose key appears in `keys_df` (a semi join)."""
    return skew_safe_join(
        prefilter_by_keys(table, keys_df, key),
        keys_df.select(*key).distinct(),
        key,
        "left_semi",
    )


def fetch(
    table: DataFrame, keys_df: DataFrame, key: str, at_most: int | None = None
) -> DataFrame:
    """Join a table of wide rows to `keys_df`, which holds only an id and optionally a hash.

    The wide rows are never sorted, and are not shuffled if `keys_df` is small enough to broadcast.
    `keys_df` is counted first unless `at_most` gives an upper bound on its row count.
    """
    if at_most is None:
        table, at_most = _prune_scan(table, keys_df, key)
    return table.join(
        keys_df.hint("broadcast" if fits_broadcast(at_most) else "shuffle_hash"), key
    )


def fits_broadcast(n_rows: int) -> bool:
    """Check whether `n_rows` narrow (id, hash) rows fit within the broadcast limit."""
    return n_rows * _KEYS_PER_NARROW_ROW <= MAX_BROADCAST_KEYS


def pushdown_key_limit(n_table_rows: int = 0) -> int:
    """Return the maximum number of keys to push down. Larger tables gain more from pruning."""
    return min(
        max(MAX_PUSHED_KEYS, min(n_table_rows // 1_000, _MAX_PROBED_KEYS)),
        MAX_BROADCAST_KEYS,
    )


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Collect a small single-column DataFrame into an IN filter for predicate pushdown."""
    return F.col(keys_df.columns[0]).isin(
        {value for (value,) in keys_df.collect()} - {None}
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    keep_untouched: bool = True,
) -> DataFrame:
    """Upsert `source_df` (at most one row per key) into `target_df`, adding an `action` column.

    Matched rows take every source column, including nulls, except those in `insert_only`, and are
    marked `updated`. Rows with a new key are marked `inserted`. Unmatched target rows are marked
    `kept`, or omitted if `keep_untouched` is false.
    """
    target_rows = target_df.select(*key, F.struct(*target_df.columns).alias("old"))
    source_rows = source_df.select(*key, F.struct(*source_df.columns).alias("new"))
    in_target = F.isnotnull("old")
    in_source = F.isnotnull("new")

    def merge_column(name: str) -> Column:
        if name not in source_df.columns:
            return F.col(f"old.{name}")
        use_source = ~in_target if name in insert_only else in_source
        return (
            F.when(use_source, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    action = first_matching_label(
        {"kept": ~in_source, "updated": in_target}, otherwise="inserted"
    )
    joined = source_rows.join(
        target_rows, list(key), "full" if keep_untouched else "left"
    )
    return joined.select(
        *[merge_column(name) for name in target_df.columns], action.alias("action")
    )


def _prune_scan(
    table: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, int]:
    """Return `table` with a key filter pushed down if possible, and the row count of `keys_df`."""
    if not isinstance(keys_df.schema[column].dataType, IntegralType | StringType):
        return table, keys_df.count()
    n_keys, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(column), F.max(column)
    ).first()
    if n_keys > pushdown_key_limit():
        return table.filter(F.col(column).between(min_key, max_key)), n_keys
    return table.filter(build_pushdown_filter(keys_df.select(column))), n_keys


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in key])
    deduplicated = df.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *[name if name in key else f"picked.{name}" for name in df.columns]
    )

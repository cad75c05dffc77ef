"""Skew-resistant window operations over the preceding rows of each key.

A window partitioned by source or ticker sorts the hottest key on a single core. This module instead
range-partitions rows by key and order into evenly sized slices. Windows run within each slice, and
only carry-over aggregates cross slice boundaries: at most one value per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.runtime import materialize, materialize_with_metrics

MAX_SLICE_ROWS = 100_000
"""Inputs known to have at most this many rows skip range partitioning."""

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordered:
    """Rows ordered by `order` within each `key`. Null keys and ordering ties are not allowed."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_one_slice: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ) -> "Ordered":
        """Range-partition `df` into slices. `at_most` is an optional upper bound on its row count.

        The last stage of `df` runs twice, because Spark samples it to find the range boundaries.
        """
        if _fits_one_slice(at_most):
            return cls(
                df.withColumn(_SLICE_COLUMN, F.lit(0)), key, order, is_one_slice=True
            )
        partitioned = df.repartitionByRange(*key, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        sliced, metrics = materialize_with_metrics(
            partitioned, last_slice=F.max(_SLICE_COLUMN)
        )
        return cls(sliced, key, order, is_one_slice=not metrics.last_slice)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Ordered":
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def with_previous(self, **values: Column) -> "Ordered":
        """Add each expression's last non-null value over the key's preceding rows.

        To get the immediately preceding value even if it is null, wrap the expression in a struct.
        """
        sort_key = F.struct(*self.order)
        return self._scan(
            values,
            running=lambda value: F.last(value, ignorenulls=True),
            of_slice=lambda value: F.max_by(value, F.when(value.isNotNull(), sort_key)),
            combine=F.coalesce,
        )

    def with_total_before(self, **values: Column) -> "Ordered":
        """Add each expression's running sum over the key's preceding rows (0 for the first row)."""

        def sum_null_safe(*terms: Column) -> Column:
            return sum(F.coalesce(term, F.lit(0)) for term in terms)

        return self._scan(values, running=F.sum, of_slice=F.sum, combine=sum_null_safe)

    def _scan(
        self,
        values: dict[str, Column],
        running: Callable[[Column], Column],
        of_slice: Callable[[Column], Column],
        combine: Callable[..., Column],
    ) -> "Ordered":
        row_window = _preceding_rows_window([_SLICE_COLUMN, *self.key], self.order)
        local_aggs = {
            name: running(value).over(row_window) for name, value in values.items()
        }
        if self.is_one_slice:
            return self.with_columns(
                **{name: combine(value) for name, value in local_aggs.items()}
            )

        slice_totals = self.sliced.groupBy(_SLICE_COLUMN, *self.key).agg(
            *[of_slice(value).alias(name) for name, value in values.items()]
        )
        slice_window = _preceding_rows_window(self.key, [_SLICE_COLUMN])
        carry_over = F.struct(
            *[running(F.col(name)).over(slice_window).alias(name) for name in values]
        )
        has_prior_slice = F.count("*").over(slice_window) > 0
        # Only a slice's first key can start earlier, so at most one row per slice is broadcast.
        carry_over_df = slice_totals.select(
            _SLICE_COLUMN,
            *self.key,
            F.when(has_prior_slice, carry_over).alias("_carried"),
        )
        joined = self.sliced.join(
            F.broadcast(carry_over_df.filter(F.isnotnull("_carried"))),
            [_SLICE_COLUMN, *self.key],
            "left",
        )
        combined_aggs = {
            name: combine(local_aggs[name], F.col(f"_carried.{name}"))
            for name in values
        }
        return replace(self, sliced=joined.withColumns(combined_aggs).drop("_carried"))


def with_global_index(
    df: DataFrame, order: Sequence[Column | str], at_most: int | None = None
) -> DataFrame:
    """Add `place`, a consecutive zero-based index over all rows in the given order.

    Rows are numbered within each sorted partition, and only per-partition counts are collected.
    Inputs known to fit in one slice are numbered lazily, without being materialized.
    """
    if _fits_one_slice(at_most):
        single_partition = df.repartition(1).sortWithinPartitions(*order)
        return single_partition.withColumn("place", F.monotonically_increasing_id())
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(id_columns))
    offsets = [0] * indexed.rdd.getNumPartitions()
    n_preceding = 0
    partition_stats = (
        indexed.groupBy(_SLICE_COLUMN).agg(F.min("place"), F.count("*")).collect()
    )
    for partition, first_id, n_rows in sorted(partition_stats):
        offsets[partition] = n_preceding - first_id
        n_preceding += n_rows
    offset = F.get(F.lit(offsets).cast("array<bigint>"), _SLICE_COLUMN)
    return indexed.withColumn("place", F.col("place") + offset).drop(_SLICE_COLUMN)


def as_of_join(
    probes: DataFrame, history: DataFrame, key: Sequence[str], time: str, tie_break: str
) -> DataFrame:
    """Add `found`, the key's latest history row at or before each probe's time, or null if none.

    Both inputs must have the `key` and `time` columns. Among history rows with the same time, the
    one with the largest `tie_break` is used. Each probe matches at most one history row.
    """
    event_rows = history.select(*key, time, tie_break, F.struct("*").alias("event"))
    probe_rows = probes.select(*key, time, F.struct("*").alias("probe"))
    # `scatter` acts as a salt, so probes with the same key and time can be split across slices.
    timeline = event_rows.unionByName(probe_rows, allowMissingColumns=True).withColumns(
        {"is_probe": F.isnotnull("probe"), "scatter": F.xxhash64("probe")}
    )
    ordered = Ordered.of(timeline, key, [time, "is_probe", tie_break, "scatter"])
    forward_filled = ordered.with_previous(found=F.col("event")).rows
    return forward_filled.filter("is_probe").select("probe.*", "found")


def exact_medians(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    of_two: Callable[[str], Column] = F.avg,
) -> DataFrame:
    """Compute each key's row count `n` and the exact `median` of `value`, which must be non-null.

    `of_two` aggregates the two middle values into one. Unlike Spark's built-in `median`, this never
    holds all of a key's values in memory.
    """
    value_counts = df.groupBy(*key, value).agg(F.count("*").alias("weight"))
    ordered = Ordered.of(value_counts, key, [value])
    group_sizes = ordered.rows.groupBy(*key).agg(F.sum("weight").alias("n"))
    ranked = skew_safe_join(
        ordered.with_total_before(below=F.col("weight")).rows, group_sizes, key
    )
    middle_values = ranked.filter("below * 2 <= n and n <= (below + weight) * 2")
    return middle_values.groupBy(*key, "n").agg(of_two(value).alias("median"))


def _fits_one_slice(at_most: int | None) -> bool:
    return at_most is not None and at_most <= MAX_SLICE_ROWS


def _preceding_rows_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

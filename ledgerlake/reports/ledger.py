"""Ledger queries and audit reports."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import (
    differs,
    finite_or_null,
    first_matching_label,
    concat_matching_names,
)
from ledgerlake.functions.hashing import trade_hash
from ledgerlake.operators import records
from ledgerlake.operators.merge import (
    first_per_key,
    last_per_key,
    skew_safe_join,
    prefilter_by_keys,
)
from ledgerlake.operators.ordered import Ordered, as_of_join
from ledgerlake.runtime import materialize, with_expensive_columns
from ledgerlake.schemas import DOUBLE, TRADE_FIELDS, UPDATE_ORDER

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.ilike,
    "is": F.equal_null,
    "is not": differs,
}


def screen_table(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    conditions: Mapping[str, object] | None = None,
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Select the rows that satisfy all conditions.

    A condition is a value that the column must equal, or an (operator, value) pair such as
    `(">=", 5)`. NaN and infinite values fail every comparison with a number. Filters are pushed
    down to the Parquet scan, and `order_by` with `limit` keeps only the top `limit` rows per task.
    """
    for name, condition in (conditions or {}).items():
        op, value = condition if isinstance(condition, tuple) else ("=", condition)
        if op.lower() not in _COMPARISONS:
            raise ValueError(
                f"Unknown comparison {op!r}; use one of {list(_COMPARISONS)}."
            )
        df = df.filter(_COMPARISONS[op.lower()](F.col(name), F.lit(value)))
        if df.schema[name].dataType == DOUBLE and value is not None:
            df = df.filter(finite_or_null(name).isNotNull())
    if order_by:
        df = df.orderBy(*order_by)
    return (df if limit is None else df.limit(limit)).select(*columns)


def get_latest_trades(ledger: DataFrame) -> DataFrame:
    """Return each source's latest trade by filing date, breaking ties by highest `id`."""
    trades = ledger.select("source", "hash_id", "id", "filing_date")
    return last_per_key(trades, ["source"], ["filing_date", "id"])


def count_trades_by_source(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Count ledger trades per source and add the source's registry status as `standing`."""
    counts = ledger.groupBy("source").agg(
        F.count("*").alias("n_trades"),
        F.count_if(_was_updated()).alias("n_edited"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    registry_status = first_matching_label(
        {"unregistered": F.isnull("source_name"), "disabled": ~F.col("enabled")},
        "enabled",
    )
    joined = counts.join(registry, F.col("source") == F.col("source_name"), "left")
    return joined.select(*counts.columns, registry_status.alias("standing"))


def find_hash_mismatches(ledger: DataFrame) -> DataFrame:
    """Find trades whose recomputed hash differs from `hash_id`, and flag rekeying collisions."""
    rehashed = with_expensive_columns(ledger, {"expected_hash": trade_hash()})
    mismatches = rehashed.filter(F.col("expected_hash") != F.col("hash_id"))
    existing_hashes = ledger.select(F.col("hash_id").alias("expected_hash")).distinct()
    joined = skew_safe_join(
        mismatches,
        existing_hashes.withColumn("is_taken", F.lit(True)),
        ["expected_hash"],
        "left",
    )
    return joined.select(
        "id",
        "hash_id",
        "expected_hash",
        _was_updated().alias("edited"),
        F.isnotnull("is_taken").alias("collides"),
    )


def build_change_log(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """List the fields that each distinct, valid update changes from the previous version."""
    fields = F.struct(*TRADE_FIELDS)
    valid_updates = records.valid(records.validate(updates))
    incoming = valid_updates.select("hash_id", *UPDATE_ORDER, fields.alias("new"))
    ordered = Ordered.of(incoming, ["hash_id"], UPDATE_ORDER)
    versions = ordered.with_previous(previous=F.col("new")).with_total_before(
        n_earlier=F.lit(1)
    )

    candidates = prefilter_by_keys(ledger, ordered.rows, ["hash_id"])
    stored = first_per_key(
        candidates.select("hash_id", "id", fields.alias("stored")), ["hash_id"], ["id"]
    )
    paired = skew_safe_join(versions.rows, stored, ["hash_id"], "left")
    paired = paired.withColumn("old", F.coalesce("previous", "stored"))

    changed_fields = concat_matching_names(
        TRADE_FIELDS, lambda name: differs(f"old.{name}", f"new.{name}")
    )
    change_type = first_matching_label(
        {"insert": F.isnull("old"), "touch": F.isnull("changed_fields")}, "change"
    )
    return paired.withColumn(
        "changed_fields", F.when(F.isnotnull("old"), changed_fields)
    ).select(
        "update_id",
        "hash_id",
        (F.col("n_earlier") + 1).cast("int").alias("version"),
        change_type.alias("effect"),
        "changed_fields",
    )


def infer_missing_company_names(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """For records missing only `company_name`, look it up by ticker as of the filing date."""
    missing_company = validated.filter(F.col("missing") == "company_name")
    lookup_keys = materialize(
        missing_company.select("record_id", "ticker", "filing_date")
    )
    known_names = ledger.select("ticker", "filing_date", "id", "company_name").dropna()
    daily_names = last_per_key(
        prefilter_by_keys(known_names, lookup_keys, ["ticker"]),
        ["ticker", "filing_date"],
        ["id"],
    )
    filled = as_of_join(
        lookup_keys, daily_names, ["ticker"], time="filing_date", tie_break="id"
    )
    return filled.select(
        *lookup_keys.columns, "found.company_name", F.col("found.id").alias("ledger_id")
    )


def _was_updated() -> Column:
    return F.col("updated_at") > F.col("scraped_at")

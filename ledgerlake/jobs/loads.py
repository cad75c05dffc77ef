"""Load records that don't come from pages: raw rows, typed updates, state reports and dumps."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.functions.common import first_matching_label
from ledgerlake.operators import records
from ledgerlake.operators.merge import last_per_key, skew_safe_join, upsert
from ledgerlake.runtime import materialize
from ledgerlake.schemas import RAW_CELLS, STATE_COLUMNS, TRADE_FIELDS, UPDATE_ORDER
from ledgerlake.sources.dumps import read_dump
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table

log = logging.getLogger(__name__)


def validate_and_quarantine_raw_rows(
    store: Store, raw_rows: DataFrame, site: SiteConfig = DEFAULT_SITE_CONFIG
) -> DataFrame:
    """Parse, hash and validate distinct raw rows, and quarantine invalid ones with their raw text.

    Returns all rows, with any missing fields listed in the `missing` column.
    """
    with_raw = raw_rows.withColumn("raw", F.struct("source", *RAW_CELLS))
    prepared = records.prepare_raw_trades(with_raw, site)
    raw_if_invalid = F.when(F.isnotnull("missing"), F.col("raw")).alias("raw")
    validated = materialize(
        prepared.select(
            "record_id", "hash_id", *TRADE_FIELDS, "missing", raw_if_invalid
        )
    )
    store.quarantine(
        records.to_quarantine_records(
            validated, "raw_trade_rows", "record_id", ["raw.*"]
        )
    )
    return validated


def validate_and_quarantine_updates(
    store: Store, updates: DataFrame, label: str | None = None
) -> DataFrame:
    """Deduplicate typed updates by `update_id`, validate them, and quarantine the invalid ones.

    Returns all deduplicated updates, with any missing fields listed in the `missing` column.
    """
    validated = materialize(records.validate(updates.dropDuplicates(["update_id"])))
    store.quarantine(
        records.to_quarantine_records(
            validated, "trade_updates", "update_id", updates.columns
        ),
        label,
    )
    return validated


def store_raw_rows(
    store: Store,
    raw_rows: DataFrame,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> DataFrame:
    """Insert new trades from raw rows into the ledger and return the inserted ledger rows."""
    trades = records.valid(validate_and_quarantine_raw_rows(store, raw_rows, site))
    inserted = store.add_trades(trades, ["record_id"], F.lit(run_time))
    log.info("The batch held %d new trades.", inserted.count())
    return inserted


def insert_missing(
    store: Store,
    updates: DataFrame,
    run_time: datetime,
    key: Sequence[str] = ("hash_id",),
) -> DataFrame:
    """Insert updates into the ledger, skipping conflicts on `key`, which must use required fields.

    Returns each update with its `outcome`: `rejected`, `already_stored`, `inserted`, or `repeat`
    if an earlier update in this batch inserted the same key.
    """
    if nullable_fields := set(key) - {"hash_id", *records.REQUIRED_FIELDS}:
        raise ValueError(
            f"A conflict key can't hold fields that may be null: {sorted(nullable_fields)}"
        )
    validated = validate_and_quarantine_updates(store, updates)
    valid_updates = records.valid(validated).withColumn("added_by_update", F.lit(True))
    inserted = store.add_trades(valid_updates, UPDATE_ORDER, F.lit(run_time), key)
    log.info("The offer held %d new trades.", inserted.count())

    outcome = first_matching_label(
        {
            "rejected": F.isnotnull("missing"),
            "already_stored": F.isnull("winner"),
            "inserted": F.col("winner") == F.col("update_id"),
        },
        otherwise="repeat",
    )
    inserted_keys = inserted.select(*key, F.col("update_id").alias("winner"))
    return (
        skew_safe_join(validated, inserted_keys, key, "left")
        .withColumn("outcome", outcome)
        .drop("winner")
    )


def upsert_trades(store: Store, updates: DataFrame, run_time: datetime) -> None:
    """Upsert the latest valid update for each trade into the ledger, writing only affected rows.

    Existing trades keep their id and original `scraped_at` timestamp.
    """
    valid_updates = records.valid(validate_and_quarantine_updates(store, updates))
    now = F.lit(run_time)
    latest_updates = last_per_key(valid_updates, ["hash_id"], UPDATE_ORDER).withColumns(
        {"scraped_at": now, "updated_at": now, "added_by_update": F.lit(True)}
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        insert_only = ["scraped_at", "added_by_update"]
        return upsert(
            existing, latest_updates, ["hash_id"], insert_only, keep_untouched=False
        )

    store.merge_trades(valid_updates, apply_updates, UPDATE_ORDER)


def upsert_state(store: Store, reports: DataFrame) -> DataFrame:
    """Upsert state rows reported by other workers, using the last one delivered for each source.

    Returns the resulting state, with the `action` taken on each row.
    """
    invalid_reports = reports.filter(F.isnull("source_name")).dropDuplicates(
        ["update_id"]
    )
    flagged = invalid_reports.withColumn("missing", F.lit("source_name"))
    store.quarantine(
        records.to_quarantine_records(
            flagged, "source_metadata_updates", "update_id", reports.columns
        )
    )

    latest_reports = last_per_key(
        reports.dropna(subset="source_name"), ["source_name"], ["update_id"]
    )

    def apply_reports(state: Table) -> DataFrame:
        merged = materialize(
            upsert(state.read(), latest_reports, state.key, keep_untouched=False)
        )
        state.patch(merged)
        return merged.select("source_name", "action")

    actions = store.state.update(apply_reports)
    updated_state = store.state.read().select(*STATE_COLUMNS)
    return updated_state.join(actions, "source_name", "left").fillna("kept", "action")


def purge_retired(store: Store, registry: DataFrame) -> int:
    """Delete the state of sources no longer in the registry and return the number deleted."""
    retired = store.state.read().join(registry, "source_name", "left_anti")
    n_deleted = store.forget_sources(retired)
    log.info("Deleted the state of %d retired sources.", n_deleted)
    return n_deleted


def import_dump(store: Store, dump_folder: str) -> None:
    """Load a JSON Lines dump into an empty ledger, preserving ids, hashes and timestamps."""
    ledger = store.ledger.pinned()
    if not ledger.read().isEmpty():
        raise ValueError(
            f"The ledger in {store.root} is not empty, so imported ids could clash."
        )
    validated = records.validate(read_dump(store.spark, dump_folder))
    is_accepted = F.col("is_readable") & F.isnull("missing")
    lines = materialize(
        validated.withColumn("line", F.when(~is_accepted, F.col("line")))
    )

    # Rejected lines have no reliable id, so key them in the quarantine by a hash of their content.
    rejected = (
        lines.filter(~is_accepted)
        .withColumn("id", F.xxhash64("line"))
        .dropDuplicates(["id"])
    )
    incomplete = records.to_quarantine_records(
        rejected.filter("is_readable"), "dump", "id", ["line"]
    )
    malformed = rejected.filter(~F.col("is_readable")).select(
        F.lit("dump").alias("origin"),
        F.col("id").alias("origin_id"),
        F.lit("line").alias("stage"),
        F.lit("unreadable").alias("reason"),
        F.to_json(F.struct("line")).alias("payload"),
    )
    store.quarantine(incomplete.unionByName(malformed))
    ledger.replace(lines.filter(is_accepted))

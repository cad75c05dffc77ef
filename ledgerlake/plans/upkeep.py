"""Store maintenance: loads, upserts, ledger import and export, and audits."""

from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import SiteConfig
from ledgerlake.functions.common import first_matching_label
from ledgerlake.jobs import loads, repairs
from ledgerlake.jobs.compaction import run_compaction
from ledgerlake.operators import trade_pages
from ledgerlake.operators.records import prepare_raw_trades
from ledgerlake.plans.trial import RUN_TIME, trial_store
from ledgerlake.reports import ledger
from ledgerlake.reports.health import check_store_health
from ledgerlake.reports.store import get_table_stats
from ledgerlake.runtime import materialize_sized, repartition_if_small, work_folder
from ledgerlake.schemas import LEDGER_COLUMNS, STATE_COLUMNS, TRADE_FIELDS
from ledgerlake.sources import dumps
from ledgerlake.sources.inputs import read_feed, read_ledger, read_raw_rows, read_table

REDESIGNED_SITE = SiteConfig(
    extra_headers=(
        ("Filed", "filing_date"),
        ("Symbol", "ticker"),
        ("Filer", "insider_name"),
        ("Role", "title"),
        ("Shares", "quantity"),
        ("Held After", "owned"),
    )
)
"""Site config with header mappings for the redesigned pages."""

ANY_FORM_LINK = SiteConfig(form_link_marker="form4url=")
"""Site config that treats any ticker link with a `form4url` parameter as a form link."""


def store_trade_batch(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the valid, new trades from the raw rows and return them."""
    inserted = loads.store_raw_rows(
        trial_store(spark, folder), read_raw_rows(spark, folder), run_time
    )
    return inserted.select(*LEDGER_COLUMNS).drop("id")


def insert_missing_trades(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the updates whose hash is not in the ledger and return each update's outcome."""
    updates = read_table(spark, folder, "trade_updates")
    outcomes = loads.insert_missing(trial_store(spark, folder), updates, run_time)
    return outcomes.select("update_id", "hash_id", "outcome")


def upsert_trades(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the trade updates and return the full ledger with each row's merge action."""
    store = trial_store(spark, folder)
    initial_ledger = store.ledger.read()
    loads.upsert_trades(store, read_table(spark, folder, "trade_updates"), run_time)
    rules = {"kept": F.isnull("update_id"), "inserted": F.col("added_by_update")}
    action = first_matching_label(rules, otherwise="updated").alias("action")
    merged = store.ledger.read()
    # If the initial ledger has duplicate hashes, keep only the row with the lowest ID.
    duplicates = initial_ledger.groupBy(F.col("hash_id").alias("copied")).agg(
        F.min("id"), F.max("id")
    )
    duplicates = duplicates.toDF("copied", "first_id", "last_id").filter(
        "first_id < last_id"
    )
    # Materialize so a small result can be broadcast, avoiding a shuffle and sort of the ledger.
    duplicates = materialize_sized(duplicates)
    deduplicated = merged.join(
        duplicates, F.expr("hash_id = copied and id > first_id"), "left_anti"
    )
    return deduplicated.select(
        "hash_id", "id", *TRADE_FIELDS, "scraped_at", "updated_at", action
    )


def upsert_source_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the workers' state updates and return the full state with each row's merge action."""
    state_updates = read_table(spark, folder, "source_metadata_updates")
    return loads.upsert_state(trial_store(spark, folder), state_updates)


def purge_retired_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the state of sources no longer in the registry and return the remaining state."""
    store = trial_store(spark, folder)
    loads.purge_retired(store, read_table(spark, folder, "source_registry"))
    return store.state.read().select(*STATE_COLUMNS)


def replay_rejected_rows(
    spark: SparkSession,
    folder: str,
    site: SiteConfig = REDESIGNED_SITE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Quarantine invalid archive rows, replay them with extra headers and return the outcomes."""
    store = trial_store(spark, folder)
    snapshots = read_table(spark, folder, "page_snapshots")
    store.quarantine(
        trade_pages.rejects(trade_pages.page_rows(repartition_if_small(snapshots)))
    )
    return repairs.replay_rejects(store, snapshots, site, run_time).rows


def backfill_form_links(
    spark: SparkSession,
    folder: str,
    site: SiteConfig = ANY_FORM_LINK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill missing form URLs from the archive and return the updated ledger rows."""
    store = trial_store(spark, folder)
    snapshots = read_table(spark, folder, "page_snapshots")
    backfilled = repairs.fill_form_links(store, snapshots, site, run_time).filled
    updated = store.ledger.read().drop("snapshot_id").join(backfilled, "id")
    return updated.select("id", "hash_id", "form_url", "snapshot_id", "updated_at")


def compact_store(
    spark: SparkSession, folder: str, n_batches: int = 3, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load raw rows in batches, compact the trial store, reload and return table stats per stage."""
    store = trial_store(spark, folder)
    raw_rows = read_raw_rows(spark, folder)

    def get_stage_stats(stage: str) -> list[DataFrame]:
        tables = {
            "ledger": (store.ledger, "hash_id"),
            "rejects": (store.rejects, "origin_id"),
        }
        return [
            get_table_stats(*table_and_key).selectExpr(
                f"'{stage}' as stage", f"'{name}' as table_name", "*"
            )
            for name, table_and_key in tables.items()
        ]

    record_id = F.col("record_id")
    quantiles = [i / n_batches for i in range(n_batches + 1)]
    boundaries = (
        raw_rows.agg(F.percentile_approx(record_id, quantiles)).first()[0] or []
    )
    boundary_filters = [
        F.lit(True),
        *[record_id > boundary for boundary in boundaries[1:-1]],
        F.lit(False),
    ]
    for is_after_start, is_after_end in pairwise(boundary_filters):
        loads.store_raw_rows(
            store, raw_rows.filter(is_after_start & ~is_after_end), run_time
        )
    loaded_stats = get_stage_stats("loaded")
    run_compaction(spark, store.root)
    compacted_stats = get_stage_stats("compacted")
    loads.store_raw_rows(store, raw_rows, run_time)
    return reduce(
        DataFrame.union, [*loaded_stats, *compacted_stats, *get_stage_stats("reloaded")]
    )


def export_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger by filing month and return control totals computed from the output."""
    export_dir = work_folder(spark, "export")
    dumps.export_by_month(read_ledger(spark, folder), export_dir)
    by_month = dumps.read_export(spark, export_dir).groupBy("filing_month")
    return by_month.agg(
        F.count("*").alias("n_trades"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count("price").alias("n_priced"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("hash_id").alias("min_hash"),
    )


def import_ledger_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the ledger into a new store via a text dump and return the imported ledger."""
    dump_dir = work_folder(spark, "dump")
    store = trial_store(spark)
    dumps.write_dump(repartition_if_small(read_ledger(spark, folder)), dump_dir)
    loads.import_dump(store, dump_dir)
    return store.ledger.read().select(*LEDGER_COLUMNS)


def store_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the folder's ledger and state for readability, key integrity and completeness."""
    return check_store_health(spark, partial(read_table, spark, folder))


def trade_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build an upsert audit trail listing the fields that each update changes."""
    return ledger.build_change_log(
        read_feed(spark, folder, "trade_updates"), read_ledger(spark, folder)
    )


def ledger_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored trades whose hash no longer matches their values."""
    return ledger.find_hash_mismatches(repartition_if_small(read_ledger(spark, folder)))


def fill_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Infer missing company names from the ledger for otherwise complete raw trades."""
    prepared = prepare_raw_trades(read_raw_rows(spark, folder))
    return ledger.infer_missing_company_names(prepared, read_ledger(spark, folder))

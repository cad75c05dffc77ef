"""Streams that write trades to the ledger, regardless of input order and batch boundaries.

Duplicate trades can arrive arbitrarily far apart, so they are deduplicated against the ledger.
The streams are stateless and need no watermark.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.defaults import DEFAULT_SITE_CONFIG, SiteConfig
from ledgerlake.jobs.loads import validate_and_quarantine_updates
from ledgerlake.jobs.page_writes import parse_landed_pages, store_trades
from ledgerlake.operators import records
from ledgerlake.operators.pages import active_sources, to_page_metadata
from ledgerlake.runtime import materialize
from ledgerlake.schemas import TRADE_FIELDS, UPDATE_ORDER
from ledgerlake.sources.store import Store
from ledgerlake.streaming import control


def start_page_ingest(
    store: Store,
    snapshots: DataFrame,
    registry: DataFrame,
    interval_seconds: int | None = None,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> StreamingQuery:
    """Ingest trades from each page of an active source as it lands, including late pages."""
    handler = partial(ingest_pages, store, registry, site=site)
    return control.start(store, "pages", snapshots, handler, interval_seconds)


def ingest_pages(
    store: Store,
    registry: DataFrame,
    snapshots: DataFrame,
    label: str,
    site: SiteConfig = DEFAULT_SITE_CONFIG,
) -> None:
    """Write the rejected rows and new trades from one batch of snapshots."""
    active_pages = to_page_metadata(snapshots).join(
        active_sources(registry), "source_name", "left_semi"
    )
    parsed_df = parse_landed_pages(snapshots, materialize(active_pages), site)
    store_trades(store, parsed_df, F.col("fetched_at"), label)


def start_corrections(
    store: Store, updates: DataFrame, interval_seconds: int | None = None
) -> StreamingQuery:
    """Apply a stream of trade updates. A late update never overwrites a newer one."""
    return control.start(
        store, "updates", updates, partial(apply_updates, store), interval_seconds
    )


def apply_updates(store: Store, updates: DataFrame, label: str) -> None:
    """Merge one batch of updates into the ledger.

    Each ledger row records its last applied update, so it is ranked with the batch as another
    version of its trade; a row that was never updated ranks below any update. For a trade
    inserted by updates, `scraped_at` is the earliest `issued_at` among them.
    """
    valid_updates = records.valid(
        validate_and_quarantine_updates(store, updates, label)
    )
    store.merge_trades(
        valid_updates,
        partial(_merge_latest_versions, valid_updates),
        UPDATE_ORDER,
        label,
    )


def _merge_latest_versions(offered: DataFrame, stored: DataFrame) -> DataFrame:
    incoming_versions = offered.withColumns(
        {"scraped_at": F.col("issued_at"), "added_by_update": F.lit(True)}
    )
    versions = stored.unionByName(incoming_versions, allowMissingColumns=True)

    is_added_by_update = F.col("added_by_update").eqNullSafe(True)
    original_scraped_at = F.min(F.when(~is_added_by_update, F.col("scraped_at")))
    merged_df = versions.groupBy("hash_id").agg(
        F.max_by(F.struct(*TRADE_FIELDS, *UPDATE_ORDER), F.struct(*UPDATE_ORDER)).alias(
            "newest"
        ),
        F.coalesce(original_scraped_at, F.min("scraped_at")).alias("scraped_at"),
        F.bool_and(is_added_by_update).alias("added_by_update"),
        F.min("id").alias("id"),
        F.min("snapshot_id").alias("snapshot_id"),
    )
    return merged_df.selectExpr("*", "newest.*", "newest.issued_at as updated_at").drop(
        "newest"
    )

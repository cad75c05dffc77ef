"""Reprocess archived pages with updated site settings to recover missed data."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import SiteConfig
from ledgerlake.functions.common import first_matching_label
from ledgerlake.operators import trade_pages
from ledgerlake.operators.merge import first_per_key, skew_safe_join
from ledgerlake.operators.pages import get_pages_by_id
from ledgerlake.runtime import (
    materialize,
    materialize_with_metrics,
    repartition_if_small,
)
from ledgerlake.schemas import ROW_ORDER, TRADE_FIELDS
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table

log = logging.getLogger(__name__)

_ROW_KEY = ["snapshot_id", "row_idx"]


@dataclass(frozen=True)
class ReplayReport:
    """Results of replaying quarantined rows."""

    rows: DataFrame
    """Each replayed row with its `outcome`, and its `reason` or, if recovered, its `hash_id`."""
    n_added: int


@dataclass(frozen=True)
class LinkReport:
    """Results of a form URL backfill."""

    filled: DataFrame
    """The `id` of each backfilled ledger row and the `snapshot_id` that supplied its URL."""
    n_filled: int


def replay_rejects(
    store: Store, snapshots: DataFrame, site: SiteConfig, run_time: datetime
) -> ReplayReport:
    """Reparse table rows quarantined for a missing field and store those that are now valid.

    A row's outcome is `rejected`, `already_stored`, `inserted`, or `repeat` if an earlier row in
    this replay inserted the same trade. Recovered rows are removed from the quarantine only after
    the trades are written, so a failed replay is safe to rerun.
    """
    quarantined = (
        store.rejects.read()
        .filter(trade_pages.is_missing_field_reject())
        .select("origin_id", "row_idx")
    )
    quarantined = materialize(quarantined.toDF(*_ROW_KEY))
    pages = get_pages_by_id(snapshots, quarantined.select("snapshot_id").distinct())
    reparsed = trade_pages.page_rows(pages, site=site).join(
        quarantined, _ROW_KEY, "left_semi"
    )
    hash_id = F.when(F.isnull("reason"), F.col("hash_id")).alias("hash_id")
    rows = materialize(reparsed.select(*ROW_ORDER, *TRADE_FIELDS, "reason", hash_id))

    recovered = trade_pages.filter_storable_trades(rows)
    inserted = store.add_trades(recovered, ROW_ORDER, F.lit(run_time))
    recovered_keys = recovered.select(F.lit(trade_pages.ORIGIN), *_ROW_KEY).toDF(
        *store.rejects.key
    )
    store.rejects.delete(recovered_keys)

    first_rows = recovered.groupBy("hash_id").agg(
        F.min(F.struct(*ROW_ORDER)).alias("winner")
    )
    inserted_keys = first_rows.join(inserted, "hash_id", "left_semi")
    outcome = first_matching_label(
        {
            "rejected": F.isnotnull("reason"),
            "already_stored": F.isnull("winner"),
            "inserted": F.col("winner") == F.struct(*ROW_ORDER),
        },
        otherwise="repeat",
    )
    results = skew_safe_join(rows, inserted_keys, ["hash_id"], "left").withColumn(
        "outcome", outcome
    )
    n_inserted = inserted.count()
    log.info("The replay stored %d new trades.", n_inserted)
    return ReplayReport(
        results.select(*_ROW_KEY, "outcome", "reason", "hash_id"), n_inserted
    )


def fill_form_links(
    store: Store, snapshots: DataFrame, site: SiteConfig, run_time: datetime
) -> LinkReport:
    """Backfill each stored trade's missing `form_url` with the first one found for it on any page.

    Only the affected rows are written, and only their `form_url` and `updated_at` change.
    """
    trades = trade_pages.parse_trades(repartition_if_small(snapshots), site).filter(
        F.isnotnull("form_url")
    )
    candidates = trades.select("hash_id", "form_url", *ROW_ORDER)
    first_urls, url_metrics = materialize_with_metrics(
        first_per_key(candidates, ["hash_id"], ROW_ORDER)
    )
    links = first_urls.select(
        "hash_id", "form_url", F.col("snapshot_id").alias("shown_on")
    )

    def backfill_urls(ledger: Table) -> LinkReport:
        without_url = ledger.matching(first_urls, url_metrics.n_rows).filter(
            F.isnull("form_url")
        )
        filled, fill_metrics = materialize_with_metrics(
            without_url.drop("form_url").join(links, "hash_id")
        )
        ledger.patch(filled.withColumn("updated_at", F.lit(run_time)))
        return LinkReport(
            filled.selectExpr("id", "shown_on as snapshot_id"), fill_metrics.n_rows
        )

    report = store.ledger.update(backfill_urls)
    log.info("Filled in the form addresses of %d trades.", report.n_filled)
    return report

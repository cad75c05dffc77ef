"""Incremental listing of the page archive, so a run scans new pages instead of the full history.

The listing records every file scanned so far, plus each source's latest page with a content hash
instead of its HTML. Each run updates it from newly arrived files, then uses it to detect changed
pages and read only the files that contain them.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import pages
from ledgerlake.operators.merge import last_per_key, matching
from ledgerlake.runtime import materialize_with_metrics
from ledgerlake.schemas import LONG, PAGE_ORDER, STRING, TIMESTAMP, schema
from ledgerlake.sources.inputs import read_table, table_path
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table

log = logging.getLogger(__name__)

_ARCHIVE_TABLE = "page_snapshots"
# A file overwritten at the same path is treated as a new file.
_FILE_METADATA_TYPES = dict(
    file_path=STRING, file_size=LONG, file_modification_time=TIMESTAMP
)
_PAGE_METADATA_TYPES = dict(
    source_name=STRING, fetched_at=TIMESTAMP, snapshot_id=LONG, content_hash=STRING
)


def get_listing_table(store: Store) -> Table:
    """Return the listing table: each source's latest page, plus a null-source row per file."""
    return store.table(
        "page_listing", schema(**_FILE_METADATA_TYPES, **_PAGE_METADATA_TYPES)
    )


def get_current_listing(store: Store, input_folder: str) -> DataFrame:
    """Return the latest usable page per source, with its `content_hash` and `file_path`.

    The store's listing is first synced with the input directory. If the file containing a source's
    latest page was removed, that source is looked up again in the remaining files.
    """
    listing = get_listing_table(store).update(
        lambda table: _update_listing(table, input_folder)
    )
    return listing.filter(F.isnotnull("source_name")).select(
        *_PAGE_METADATA_TYPES, "file_path"
    )


def _update_listing(table: Table, input_folder: str) -> DataFrame:
    # List files before reading pages, so pages arriving in between are picked up early, not missed.
    archive_files = table.spark.read.format("binaryFile").load(
        table_path(input_folder, _ARCHIVE_TABLE)
    )
    current_files = archive_files.select(
        *[f"_metadata.{name}" for name in _FILE_METADATA_TYPES]
    )
    snapshots = read_table(table.spark, input_folder, _ARCHIVE_TABLE)
    if not table.exists():
        return _rewrite_listing(table, current_files, _select_usable_pages(snapshots))

    listing = table.read()
    known_files = listing.filter(F.isnull("source_name")).select(
        *_FILE_METADATA_TYPES, F.lit(False).alias("is_new")
    )
    grouped_files = (
        current_files.withColumn("is_new", F.lit(True))
        .union(known_files)
        .groupBy(*_FILE_METADATA_TYPES)
    )
    # Safe to collect: the driver holds at least this many paths to plan any scan of the archive.
    file_diff = grouped_files.agg(
        F.min("is_new").alias("is_new"), F.count("*").alias("n")
    ).filter("n = 1")
    changed_files = file_diff.select("file_path", "is_new").collect()
    if not changed_files:
        return listing

    new_paths = [path for path, is_new in changed_files if is_new]
    log.info(
        "%d files of pages have landed and %d gone.",
        len(new_paths),
        len(changed_files) - len(new_paths),
    )
    current_pages = listing.filter(F.isnotnull("source_name"))
    candidates = _select_usable_pages(pages.filter_by_files(snapshots, new_paths))
    if len(new_paths) < len(changed_files):
        orphaned_pages, metrics = materialize_with_metrics(
            current_pages.join(current_files, list(_FILE_METADATA_TYPES), "left_anti")
        )
        current_pages = current_pages.join(
            current_files, list(_FILE_METADATA_TYPES), "left_semi"
        )
        if metrics.n_rows:
            fallback_pages = matching(
                _select_usable_pages(snapshots), orphaned_pages, ["source_name"]
            )
            candidates = candidates.unionByName(fallback_pages)
    return _rewrite_listing(table, current_files, candidates.unionByName(current_pages))


def _select_usable_pages(snapshots: DataFrame) -> DataFrame:
    return pages.usable(snapshots).select(
        *[f"_metadata.{name}" for name in _FILE_METADATA_TYPES], *_PAGE_METADATA_TYPES
    )


def _rewrite_listing(
    table: Table, current_files: DataFrame, candidates: DataFrame
) -> DataFrame:
    latest_pages = last_per_key(candidates, ["source_name"], PAGE_ORDER)
    return table.replace(
        latest_pages.unionByName(current_files, allowMissingColumns=True)
    )

"""Select the sources and pages to process in a run.

Pages are always selected using narrow metadata first; their HTML is then loaded by ID.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.common import first_matching_label
from ledgerlake.functions.fetches import HTTP_MIN_ERROR_STATUS
from ledgerlake.functions.hashing import content_hash
from ledgerlake.operators.merge import (
    fetch,
    build_pushdown_filter,
    skew_safe_join,
    pushdown_key_limit,
)
from ledgerlake.runtime import (
    materialize,
    materialize_with_metrics,
    repartition_if_small,
)
from ledgerlake.schemas import PAGE_ORDER

SELECTED = "selected"

# Multiplier for the number of pages read per source on each successive lookback pass.
_LOOKBACK_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class Choice:
    """A selection of archived pages, with the file paths and ID range used to prune the scan."""

    pages: DataFrame
    n_pages: int
    files: Sequence[str]
    id_range: tuple[int | None, int | None]

    @classmethod
    def of(cls, page_metadata: DataFrame) -> "Choice":
        """Build from rows with a unique `snapshot_id`, a `file_path` and optional `content_hash`."""
        columns = [
            name
            for name in page_metadata.columns
            if name in ("snapshot_id", "content_hash", "file_path")
        ]
        rows, metrics = materialize_with_metrics(
            page_metadata.select(columns),
            files=F.collect_set("file_path"),
            first=F.min("snapshot_id"),
            last=F.max("snapshot_id"),
        )
        id_range = metrics.first, metrics.last
        return cls(rows.drop("file_path"), metrics.n_rows, metrics.files, id_range)

    def rows(self, snapshots: DataFrame) -> DataFrame:
        """Load the selected pages with their HTML, pruning files by path and row groups by ID."""
        return fetch(self._scan(snapshots), self.pages, "snapshot_id", self.n_pages)

    def fetch(self, snapshots: DataFrame) -> DataFrame:
        """Return `rows`, repartitioned if needed for parallel parsing."""
        return repartition_if_small(
            self.rows(snapshots), scan=filter_by_files(snapshots, self.files)
        )

    def _scan(self, snapshots: DataFrame) -> DataFrame:
        if 0 < self.n_pages <= pushdown_key_limit():
            return filter_by_files(snapshots, self.files).filter(
                build_pushdown_filter(self.pages.select("snapshot_id"))
            )
        return filter_by_files(snapshots, self.files).filter(
            F.col("snapshot_id").between(*self.id_range)
        )


def fetch_succeeded() -> Column:
    """Check whether a fetch returned a non-error HTTP status."""
    return F.col("status") < HTTP_MIN_ERROR_STATUS


def is_usable() -> Column:
    """Check whether a snapshot was fetched without error and has content."""
    return fetch_succeeded() & (F.col("html") != "")


def with_content_hash(snapshots: DataFrame) -> DataFrame:
    """Add `content_hash`, which is null unless the snapshot is usable."""
    return snapshots.withColumn(
        "content_hash", F.when(is_usable(), content_hash("html"))
    )


def usable(snapshots: DataFrame) -> DataFrame:
    """Filter to usable snapshots and add `content_hash`."""
    return with_content_hash(snapshots.filter(is_usable()))


def filter_by_files(snapshots: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Filter a snapshot scan to the given files. Spark prunes all other files from the plan."""
    return snapshots.filter(F.col("_metadata.file_path").isin(list(paths)))


def get_latest_page_metadata(snapshots: DataFrame) -> DataFrame:
    """Return metadata for each source's latest usable page, with `content_hash` and `file_path`.

    Intended for scans of archives with no stored page metadata. Candidates are selected by status
    and time only, and older HTML is read only for sources whose latest pages are empty. A
    single-file archive has no files to prune, so it is read in one pass.
    """
    snapshots_with_path = snapshots.select("*", "_metadata.file_path")
    page = F.struct(*PAGE_ORDER, "content_hash", "file_path")
    if len(snapshots.inputFiles()) == 1:
        latest = (
            usable(snapshots_with_path)
            .groupBy("source_name")
            .agg(F.max(page).alias("page"))
        )
        return latest.select("source_name", "page.*")

    candidates = snapshots_with_path.filter(fetch_succeeded()).select(
        "source_name", *PAGE_ORDER, "file_path"
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("source_name").orderBy(*map(F.desc, PAGE_ORDER))
    )
    results, lookback = [], 1
    while True:
        latest = Choice.of(
            candidates.withColumn("age", recency_rank).filter(F.col("age") <= lookback)
        )
        by_source = with_content_hash(latest.rows(snapshots_with_path)).groupBy(
            "source_name"
        )
        latest_usable = F.max(F.when(F.isnotnull("content_hash"), page))
        source_summary = by_source.agg(
            latest_usable.alias("page"), F.count("*").alias("n_read")
        )
        is_unresolved = F.isnull("page") & (F.col("n_read") == lookback)
        source_summary, metrics = materialize_with_metrics(
            source_summary, n_open=F.count_if(is_unresolved)
        )
        results.append(
            source_summary.filter(F.isnotnull("page")).select("source_name", "page.*")
        )
        if not metrics.n_open:
            return reduce(DataFrame.union, results)
        candidates = skew_safe_join(
            candidates,
            source_summary.filter(is_unresolved),
            ["source_name"],
            "left_semi",
        )
        lookback *= _LOOKBACK_GROWTH_FACTOR


def get_pages_by_id(snapshots: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Load the snapshots for the unique IDs in `selected_ids`, partitioned for parallel parsing."""
    return repartition_if_small(
        fetch(snapshots, selected_ids.select("snapshot_id"), "snapshot_id"),
        scan=snapshots,
    )


def get_latest_pages(snapshots: DataFrame) -> DataFrame:
    """Return the latest usable snapshot of each source in a scan, with its `content_hash`."""
    return Choice.of(get_latest_page_metadata(snapshots)).fetch(snapshots)


def to_page_metadata(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's `html` with its `content_hash`."""
    return with_content_hash(snapshots).drop("html")


def deduplicate_pages(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by source, status and content hash, keeping the lowest ID."""
    return get_pages_by_id(
        snapshots, _first_snapshot_per_content(to_page_metadata(snapshots))
    )


def parse_once_per_content(
    snapshots: DataFrame,
    parse_fn: Callable[[DataFrame], DataFrame],
    selected_metadata: DataFrame | None = None,
) -> DataFrame:
    """Parse each source's distinct pages once and join the results to every snapshot's metadata.

    Polling often fetches the same unchanged page repeatedly. `parse_fn` receives the source, status
    and HTML of one copy of each, and must preserve `snapshot_id`. `selected_metadata` is a
    materialized subset of the page metadata that limits both parsing and the output.
    """
    page_metadata = (
        materialize(to_page_metadata(snapshots))
        if selected_metadata is None
        else selected_metadata
    )
    first_snapshots = _first_snapshot_per_content(page_metadata)
    pages = get_pages_by_id(
        snapshots.select("snapshot_id", "source_name", "status", "html"),
        first_snapshots,
    )
    results = (
        parse_fn(pages)
        .withColumnRenamed("snapshot_id", "first_id")
        .drop("source_name", "status")
    )

    first_ids = first_snapshots.toDF("content", "first_id").hint("shuffle_hash")
    metadata_with_first_id = skew_safe_join(
        page_metadata.select("*", _content_key()), first_ids, ["content"]
    )
    # Prevent a broadcast of the results: Spark's size estimate ignores that pages explode into rows.
    joined = skew_safe_join(
        metadata_with_first_id.drop("content").hint("shuffle_hash"),
        results,
        ["first_id"],
    )
    return joined.drop("first_id")


def active_sources(registry: DataFrame) -> DataFrame:
    """Return the sources included in a full run: those that have a path and are not disabled."""
    return registry.filter(
        F.coalesce("enabled", F.lit(True)) & (F.col("url_path") != "")
    )


def validate_requests(
    requests: DataFrame, registry: DataFrame, unset_counts: Column
) -> DataFrame:
    """Add a `verdict` to each source request: `unknown`, `disabled`, `no_path` or `selected`.

    `unset_counts` is the fallback for a null `enabled`. Such a source can be checked by name,
    but scraping it by name requires it to be explicitly enabled.
    """
    joined = skew_safe_join(
        requests, registry.withColumn("is_known", F.lit(True)), ["source_name"], "left"
    )
    verdict = first_matching_label(
        {
            "unknown": F.isnull("is_known"),
            "disabled": ~F.coalesce("enabled", unset_counts),
            "no_path": F.coalesce("url_path", F.lit("")) == "",
        },
        otherwise=SELECTED,
    )
    return joined.select(*requests.columns, verdict.alias("verdict"))


def _content_key() -> Column:
    return F.struct("source_name", "status", "content_hash").alias("content")


def _first_snapshot_per_content(page_metadata: DataFrame) -> DataFrame:
    by_content = page_metadata.groupBy("source_name", "status", "content_hash")
    first_snapshots = by_content.agg(F.min("snapshot_id").alias("snapshot_id"))
    return materialize(first_snapshots.select(_content_key(), "snapshot_id"))

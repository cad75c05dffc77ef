"""Select the sources for a run and load their current pages."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.pages import SELECTED, active_sources, validate_requests
from ledgerlake.runtime import materialize
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.listing import get_current_listing
from ledgerlake.sources.store import Store

SourceNames = Sequence[str] | DataFrame
"""A list of source names, or a DataFrame with a `source_name` column for large inputs."""


@dataclass(frozen=True)
class Selection:
    """The sources and pages to process in a run."""

    sources: DataFrame
    """Each source with its `verdict`: `selected` or the rejection reason."""
    current: DataFrame
    """The `get_current_listing` rows for selected sources that have a page."""
    snapshots: DataFrame
    """The snapshot table containing those pages."""

    def limited_to(self, sources: DataFrame) -> "Selection":
        """Restrict the selection to a revalidated subset of its sources."""
        current = self.current.join(
            _filter_selected(sources), "source_name", "left_semi"
        )
        return Selection(sources, current, self.snapshots)


def select(
    store: Store, input_folder: str, names: SourceNames | None, unset_counts: bool
) -> Selection:
    """Select all active sources, or validate the named ones with `pages.validate_requests`."""
    spark = store.spark
    registry = read_table(spark, input_folder, "source_registry")
    if names is None:
        sources = active_sources(registry).select(
            "source_name", F.lit(SELECTED).alias("verdict")
        )
    else:
        if not isinstance(names, DataFrame):
            names = spark.createDataFrame(
                pa.table({"source_name": pa.array(names, pa.string())})
            )
        requests = names.select("source_name").distinct()
        sources = materialize(
            validate_requests(requests, registry, F.lit(unset_counts))
        )
    current = get_current_listing(store, input_folder)
    unfiltered = Selection(
        sources, current, read_table(spark, input_folder, "page_snapshots")
    )
    return unfiltered.limited_to(sources)


def _filter_selected(sources: DataFrame) -> DataFrame:
    return sources.filter(F.col("verdict") == SELECTED)

"""Cache the hash of the top trade on each source's page to avoid probing a page twice."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import SiteConfig
from ledgerlake.jobs.selection import Selection
from ledgerlake.operators import pages, trade_pages
from ledgerlake.schemas import STRING, schema
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table

_PAGE_KEY = ["source_name", "content_hash"]
_PAGE_HEADS_SCHEMA = schema(
    source_name=STRING, content_hash=STRING, settings=STRING, head_hash=STRING
)


def page_heads(store: Store) -> Table:
    """Return the table of content, site settings and head hashes from each source's last probe."""
    return store.table("page_heads", _PAGE_HEADS_SCHEMA, ["source_name"])


def compute_head_hashes(
    store: Store, selection: Selection, site: SiteConfig
) -> DataFrame:
    """Return the current pages with their `head_hash`, which is null if the top rows have no trade.

    A page is fetched and parsed only if its content, or a setting that affects the result, has
    changed since its source was last probed.
    """
    settings_hash = hashlib.sha256(
        repr((site.head_rows, site.extra_headers)).encode()
    ).hexdigest()
    cached_heads = page_heads(store).read().filter(F.col("settings") == settings_hash)
    uncached = pages.Choice.of(
        selection.current.join(cached_heads, _PAGE_KEY, "left_anti")
    )
    if uncached.n_pages:
        top_rows = trade_pages.page_rows(
            uncached.fetch(selection.snapshots), site.head_rows, site
        )
        summaries = trade_pages.summarize_pages(
            top_rows, *_PAGE_KEY, head_rows=site.head_rows
        )
        new_heads = page_heads(store).patch(
            summaries.withColumn("settings", F.lit(settings_hash))
        )
        cached_heads = cached_heads.union(new_heads)
    return selection.current.join(cached_heads.drop("settings"), _PAGE_KEY)

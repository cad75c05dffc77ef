"""Change detection: compare pages with source state, and update that state after visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.defaults import FULL_REFRESH_INTERVAL_SECONDS
from ledgerlake.functions.common import differs, first_matching_label
from ledgerlake.functions.times import period_number
from ledgerlake.operators.ordered import Ordered
from ledgerlake.schemas import PAGE_ORDER


def with_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Left join the source state, adding `has_state` to distinguish missing from all-null state."""
    joined = df.join(state.withColumn("has_state", F.lit(True)), "source_name", "left")
    return joined.withColumn("has_state", F.isnotnull("has_state"))


def content_changed() -> Column:
    """Check whether a page's `content_hash` differs from that of the last parsed page, if any."""
    return differs("content_hash", "last_content_hash")


def is_late() -> Column:
    """Check whether an earlier monitor batch processed this page or a newer one from its source."""
    return F.coalesce(F.struct(*PAGE_ORDER) <= F.col("last_monitored"), F.lit(False))


def check_result() -> Column:
    """Derive the update check status from a source's state and its page's `head_hash`."""
    return first_matching_label(
        {
            "no_page": F.isnull("snapshot_id"),
            "no_rows": F.isnull("head_hash"),
            "first_seen": ~F.col("has_state"),
            "changed": differs("head_hash", "last_scraped_newest_trade_hash"),
        },
        otherwise="unchanged",
    )


def apply_visits_to_state(state: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the updated state row for each visited source. A source may have multiple visits.

    Each visit has a `visited_at` timestamp, a `parsed` flag, and its page's `fetched_at`,
    `snapshot_id`, `content_hash` and `newest_hash`. `is_full_refresh` is null unless the visit came
    from the monitor. The latest visit sets the check time, and the latest parsed visit sets the
    hashes and the scrape time.
    """
    visit = F.struct("visited_at", "snapshot_id", "content_hash", "newest_hash")
    latest = visits.groupBy("source_name").agg(
        F.max("visited_at").alias("checked_at"),
        F.max(F.when(F.col("is_full_refresh"), F.col("visited_at"))).alias(
            "refreshed_at"
        ),
        F.max(F.when(F.isnotnull("is_full_refresh"), F.struct(*PAGE_ORDER))).alias(
            "monitored"
        ),
        F.max(F.when(F.col("parsed"), visit)).alias("scrape"),
    )

    def update_from_scrape(state_column: str, scrape_field: str) -> Column:
        return F.nvl2("scrape", f"scrape.{scrape_field}", state_column).alias(
            state_column
        )

    return latest.join(state, "source_name", "left").select(
        "source_name",
        update_from_scrape("last_content_hash", "content_hash"),
        update_from_scrape("last_scraped_newest_trade_hash", "newest_hash"),
        update_from_scrape("last_successful_scrape_at", "visited_at"),
        F.coalesce("checked_at", "last_checked_at").alias("last_checked_at"),
        F.coalesce("refreshed_at", "last_full_refresh_at").alias(
            "last_full_refresh_at"
        ),
        F.coalesce("monitored", "last_monitored").alias("last_monitored"),
    )


def replay_monitor_cycles(
    pages: DataFrame,
    full_refresh_interval: int = FULL_REFRESH_INTERVAL_SECONDS,
    at_most: int | None = None,
) -> DataFrame:
    """Compute the decisions the monitor would have made if it had processed the pages in sequence.

    `pages` holds page summaries with their source's `enabled` flag and its state before the first
    page (see `with_state`). A source's first page in each interval is flagged `is_full_refresh` and
    scraped. Other pages are scraped only if the source is explicitly enabled and the head hash
    changed. A scraped page is `parsed` if its content changed, which updates both stored hashes.

    Although this logic is sequential, it needs no per-source loop. Once any page has been parsed,
    both stored hashes come from the same page. From then on, the stored trade hash equals that of
    the last checked page and the stored content hash equals that of the last scraped page, whether
    or not those pages were parsed. Three window passes over preceding rows are therefore enough.
    """
    is_full_refresh = F.col("is_full_refresh")
    is_checked = F.col("looked_at")

    def to_period(timestamp: Column | str) -> Column:
        return period_number(timestamp, full_refresh_interval)

    def should_scrape(last_trade_hash: Column | str) -> Column:
        return is_full_refresh | (is_checked & differs("head_hash", last_trade_hash))

    can_be_checked = F.col("enabled").eqNullSafe(True) & F.isnotnull("head_hash")
    stored_trade_hash = "last_scraped_newest_trade_hash"
    last_period = to_period(F.coalesce("previous_fetch", "last_full_refresh_at"))
    return (
        Ordered.of(pages, ["source_name"], PAGE_ORDER, at_most)
        .with_previous(previous_fetch=F.col("fetched_at"))
        .with_columns(is_full_refresh=differs(to_period("fetched_at"), last_period))
        .with_columns(looked_at=is_full_refresh | can_be_checked)
        .with_previous(
            any_parsed=F.when(
                should_scrape(stored_trade_hash) & content_changed(), True
            ),
            last_look=F.when(is_checked, F.struct("newest_hash")),
        )
        .with_columns(
            scraped=should_scrape(
                F.nvl2("any_parsed", "last_look.newest_hash", stored_trade_hash)
            )
        )
        .with_previous(last_scraped=F.when(F.col("scraped"), F.col("content_hash")))
        .with_columns(
            parsed=F.col("scraped")
            & differs("content_hash", F.coalesce("last_scraped", "last_content_hash"))
        )
        .rows.select(*pages.columns, "is_full_refresh", "parsed")
    )

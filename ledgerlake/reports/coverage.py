"""Trade coverage by source. A sighting is one occurrence of a storable trade in a page row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import concat_matching_names
from ledgerlake.operators.graphs import exclusive_items, minimal_set_cover
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.pages import to_page_metadata, get_pages_by_id
from ledgerlake.operators.trade_pages import page_rows, filter_storable_trades
from ledgerlake.runtime import materialize
from ledgerlake.schemas import PAGE_ORDER

SOURCES_PER_TILE = 512

_NON_HASH_FIELDS = ("company_name", "owned", "delta_own", "form_url")


def get_trade_history(sightings: DataFrame) -> DataFrame:
    """Summarize when and where each trade was seen, and which fields have conflicting values."""
    page = F.struct(*PAGE_ORDER, "source")
    per_source = sightings.groupBy("hash_id", "source").agg(
        F.min(page).alias("first_page"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("snapshot_id").alias("n_snapshots"),
        F.struct(*[F.min(name).alias(name) for name in _NON_HASH_FIELDS]).alias("low"),
        F.struct(*[F.max(name).alias(name) for name in _NON_HASH_FIELDS]).alias("high"),
    )

    def has_conflict(name: str) -> Column:
        return F.min(f"low.{name}") != F.max(f"high.{name}")

    return per_source.groupBy("hash_id").agg(
        F.min("first_page")["fetched_at"].alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.min("first_page")["source"].alias("first_source"),
        F.sum("n_snapshots").alias("n_snapshots"),
        F.count("*").alias("n_sources"),
        concat_matching_names(_NON_HASH_FIELDS, has_conflict).alias("conflicts"),
    )


def find_missing_trades(
    snapshots: DataFrame, state: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return trades missing from the ledger even though the state marks their page as scraped.

    Only one snapshot of each scraped page is parsed.
    """
    scraped_hashes = state.select(
        "source_name", F.col("last_content_hash").alias("content_hash")
    )
    scraped_pages = skew_safe_join(
        to_page_metadata(snapshots),
        scraped_hashes,
        ["source_name", "content_hash"],
        "left_semi",
    )
    snapshot_ids = scraped_pages.groupBy("source_name").agg(
        F.min("snapshot_id").alias("snapshot_id")
    )
    trades = filter_storable_trades(
        page_rows(get_pages_by_id(snapshots, materialize(snapshot_ids)))
    )
    expected = trades.select(
        "source_name", "hash_id", "filing_date", "ticker", "trade_type", "snapshot_id"
    )
    return (
        expected.distinct()
        .join(ledger, "hash_id", "left_anti")
        .select(expected.columns)
    )


def compute_source_overlaps(sightings: DataFrame) -> DataFrame:
    """Compute the shared trade count and Jaccard similarity of each overlapping pair of sources.

    Pairs are generated per distinct source set rather than per trade, and every generated pair
    appears in the result. Large sets are split into tiles to spread the work across tasks.
    """
    trade_sources = _get_distinct_trade_sources(sightings)
    members = _group_by_source_set(trade_sources)
    n_tiles = F.ceil(F.col("n_sources") / SOURCES_PER_TILE)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return members.select(
            "hash_id",
            "n_trades",
            F.col("source").alias(f"source_{side}"),
            F.pmod(F.xxhash64("source"), n_tiles).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(f"tile_{other_side}"),
        )

    # Small tiles expand into many pairs, so Spark must not coalesce partitions by input size.
    join_keys = ["hash_id", "n_trades", "tile_a", "tile_b"]
    n_partitions = int(
        trade_sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        build_join_side("a", "b")
        .repartition(n_partitions, *join_keys)
        .join(build_join_side("b", "a"), join_keys)
        .filter(F.col("source_a") < F.col("source_b"))
        .groupBy("source_a", "source_b")
        .agg(F.sum("n_trades").alias("n_shared"))
    )
    trade_counts = trade_sources.groupBy("source").count()
    for suffix in "ab":
        pairs = skew_safe_join(
            pairs,
            trade_counts.toDF(f"source_{suffix}", f"n_{suffix}"),
            [f"source_{suffix}"],
        )
    return pairs.selectExpr(
        "source_a",
        "source_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) as jaccard",
    )


def select_covering_sources(sightings: DataFrame) -> DataFrame:
    """Flag a set of sources to `keep` polling that covers every trade with no redundant source."""
    trade_sources = _get_distinct_trade_sources(sightings).toDF("item", "holder")
    trade_counts = trade_sources.groupBy("holder").agg(F.count("*").alias("size"))
    exclusive_counts = exclusive_items(trade_sources).groupBy("holder").count()
    covering_sources = minimal_set_cover(
        skew_safe_join(trade_sources, trade_counts, ["holder"])
    ).withColumn("keep", F.lit(True))
    return (
        trade_counts.join(exclusive_counts, "holder", "left")
        .join(covering_sources, "holder", "left")
        .select(
            F.col("holder").alias("source"),
            F.col("size").alias("n_trades"),
            F.zeroifnull("count").alias("n_exclusive"),
            F.isnotnull("keep").alias("keep"),
        )
    )


def _get_distinct_trade_sources(sightings: DataFrame) -> DataFrame:
    return materialize(sightings.select("hash_id", "source").distinct())


def _group_by_source_set(trade_sources: DataFrame) -> DataFrame:
    """Group multi-source trades by exact source set, returning each set's members and trade count.

    Each set is identified by the hash of one of its trades. Sets are compared by an
    order-independent 128-bit fingerprint, so no task has to collect a whole set.
    """

    def fingerprint(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "source")).alias(f"fingerprint_{seed}")

    trades = trade_sources.groupBy("hash_id").agg(
        F.count("*").alias("n_sources"), fingerprint(1), fingerprint(2)
    )
    source_sets = (
        trades.filter(F.col("n_sources") > 1)
        .groupBy("n_sources", "fingerprint_1", "fingerprint_2")
        .agg(F.min("hash_id").alias("hash_id"), F.count("*").alias("n_trades"))
    )
    return materialize(
        trade_sources.join(source_sets, "hash_id").select(
            *trade_sources.columns, "n_sources", "n_trades"
        )
    )

"""Graph analysis of insiders and companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_text
from ledgerlake.functions.trades import insider_key
from ledgerlake.operators.graphs import connected_groups, page_rank
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.runtime import materialize, materialize_sized, repartition_if_small

MIN_LENGTH_FOR_TYPOS = 8


def group_name_variants(ledger: DataFrame) -> DataFrame:
    """Cluster insider name variants per ticker, using the most frequent spelling as canonical.

    Names match if they differ only in case, periods, commas and whitespace, or are connected by a
    chain of single-character edits.
    """
    normalized_name = F.coalesce(
        clean_text(F.translate(F.lower("insider_name"), ".,", "")), F.lit("")
    )
    counts = ledger.groupBy("ticker", "insider_name").agg(F.count("*").alias("n"))
    spellings = materialize(
        counts.withColumn("node", F.struct("ticker", normalized_name.alias("name")))
    )
    names = repartition_if_small(spellings.select("node").distinct(), scan=spellings)
    grouped = _with_group(spellings, _with_typo_match_keys(names))
    frequency_order = F.struct((-F.col("n")).alias("rarity"), "insider_name")
    group_stats = grouped.groupBy("group").agg(
        F.min_by("insider_name", frequency_order).alias("canonical_name"),
        F.count("*").alias("n_spellings"),
        F.sum("n").alias("n_trades"),
    )
    return skew_safe_join(grouped, group_stats, ["group"]).select(
        "ticker", "insider_name", "canonical_name", "n_spellings", "n_trades"
    )


def group_linked_companies(ledger: DataFrame) -> DataFrame:
    """Find connected components of tickers that share insiders, labeled by their minimum ticker."""
    memberships = materialize(
        ledger.select("ticker", insider_key()).distinct().toDF("node", "link")
    )

    # An insider's tickers are all in one component, so count the insider under only one of them.
    representatives = (
        memberships.groupBy("link")
        .agg(F.min("node").alias("node"))
        .withColumn("n", F.lit(1))
    )
    combined = memberships.unionByName(representatives, allowMissingColumns=True)
    tickers = combined.groupBy("node").agg(F.count("n").alias("n"))
    grouped = _with_group(tickers, memberships)
    group_stats = grouped.groupBy("group").agg(
        F.min("node").alias("group_ticker"),
        F.count("*").alias("n_tickers"),
        F.sum("n").alias("n_insiders"),
    )
    return skew_safe_join(grouped, group_stats, ["group"]).select(
        F.col("node").alias("ticker"), "group_ticker", "n_tickers", "n_insiders"
    )


def compute_centrality(ledger: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every node in the bipartite graph of insiders and traded tickers."""
    edges = ledger.select(
        F.concat(F.lit("insider:"), insider_key()).alias("node"),
        F.concat(F.lit("ticker:"), "ticker").alias("other"),
    )
    kind_and_name = F.split("node", ":", 2)
    return page_rank(edges.distinct(), iterations).select(
        kind_and_name[0].alias("kind"),
        kind_and_name[1].alias("name"),
        "degree",
        "score",
    )


def _with_group(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    grouped = nodes.join(connected_groups(memberships), "node", "left")
    return materialize(grouped.withColumn("group", F.coalesce("group", "node")))


def _with_typo_match_keys(names: DataFrame) -> DataFrame:
    """Generate match keys (`link`) that two names share exactly when their edit distance is 1.

    A key holds the prefix and suffix around a wildcard, which either replaces a character or is
    inserted at a character boundary. A name of n characters has 2n + 1 keys, and no pairwise
    comparison of names is needed.
    """
    name, position = F.col("node.name"), F.col("gap")

    def build_match_key(width: int) -> Column:
        prefix = F.left(name, position)
        suffix = F.substr(name, position + width + 1)
        key = F.struct("node.ticker", prefix.alias("before"), suffix.alias("after"))
        return F.when(position + width <= F.length(name), key)

    long_names = names.filter(F.length(name) >= MIN_LENGTH_FOR_TYPOS)
    positions = long_names.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(name)))
    )
    match_keys = positions.select(
        "node", F.explode(F.array(build_match_key(0), build_match_key(1))).alias("link")
    ).dropna()

    # Nearly all keys belong to a single name. Counting their hashes filters those out cheaply.
    hashed = match_keys.withColumn("hash", F.xxhash64("link"))
    shared_hashes = materialize_sized(
        hashed.groupBy("hash").count().filter("count > 1")
    )
    return materialize_sized(hashed.join(shared_hashes, "hash", "left_semi"))

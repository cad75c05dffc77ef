"""Iterative graph algorithms: connected components, PageRank and minimal set cover.

Each iteration runs a few aggregations and equi-joins. Results are checkpointed to keep query
plans short and limit recomputation after an executor is lost.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.runtime import materialize, materialize_sized

EDGES_PER_SHARD = 200_000
_ITERATIONS_PER_CHECKPOINT = 5


def connected_groups(memberships: DataFrame) -> DataFrame:
    """Group the `node`s that are connected by a shared `link`, directly or transitively.

    Each non-isolated node is assigned a `group`, identified by one of the group's nodes.
    A link with n nodes is expanded to a star of n - 1 edges rather than to all pairs.
    """
    centres = memberships.groupBy("link").agg(F.min("node").alias("other"))
    return connected_components(skew_safe_join(memberships, centres, ["link"]))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component (`group`) of each `node`, given a (`node`, `other`) edge list.

    Each iteration contracts neighbouring nodes, which shrinks the graph by a constant fraction
    regardless of its diameter.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            materialize_sized(_contract_neighbours(edges, seed=len(contractions)))
        )
        for endpoint in ("node", "other"):
            edges = edges.join(contractions[-1].toDF(endpoint, "group"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("group", endpoint)
        edges = _deduplicate_edges(edges)

    components = contractions.pop() if contractions else edges.toDF("node", "group")
    for contraction in reversed(contractions):
        resolved = contraction.join(components.toDF("group", "final"), "group", "left")
        components = resolved.select(
            "node", F.coalesce("final", "group").alias("group")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize_sized(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative up to two hops away, by lowest pseudo-random rank."""

    def rank_node(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
        )

    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(rank_node("other")).alias("nearest"))
    )
    second_hops = min_neighbours.select(
        F.col("node").alias("via"),
        F.least(rank_node("node"), "nearest")["id"].alias("group"),
    )
    first_hops = min_neighbours.select("node", F.col("nearest.id").alias("via"))
    return skew_safe_join(first_hops, second_hops, ["via"]).select("node", "group")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node` from distinct, undirected edges.

    To avoid skew, the edges of a high-degree node are salted into shards and its score is
    replicated to each shard, so no single task processes all of its edges.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    degrees = materialize(
        directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    n_nodes, max_degree = degrees.agg(F.count("*"), F.max("degree")).first()
    scores = degrees.withColumn("score", F.lit(1 / max(n_nodes, 1)))
    if n_nodes == 0:
        return scores

    n_shards = F.ceil(F.col("degree") / EDGES_PER_SHARD)
    join_key = ["node"]
    contribution_columns = {"share": F.col("score") / F.col("degree")}
    if max_degree > EDGES_PER_SHARD:
        join_key.append("shard")
        contribution_columns["shard"] = F.explode(F.sequence(F.lit(0), n_shards - 1))
        shard = F.pmod(F.xxhash64("other"), n_shards).alias("shard")
        directed_edges = materialize(
            directed_edges.join(degrees, "node").select("node", "other", shard)
        )

    score = ((1 - damping) / n_nodes + damping * F.sum("share")).alias("score")
    for iteration in range(1, iterations + 1):
        contributions = directed_edges.join(
            scores.withColumns(contribution_columns).hint("shuffle_hash"), join_key
        )
        by_destination = contributions.groupBy(F.col("other").alias("node"))
        scores = by_destination.agg(F.count("*").alias("degree"), score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores


def minimal_set_cover(memberships: DataFrame) -> DataFrame:
    """Select `holder`s that cover every `item`, such that no selected holder is redundant.

    `memberships` must be distinct and include the holder's `size`. Each iteration selects the sole
    holders of any item and marks their items as covered. Each uncovered item then votes for one
    holder, and holders without votes are dropped. Items vote for the largest holder in the first
    iteration, which keeps the cover small, and for a pseudo-random one afterwards, which quickly
    breaks up long chains of overlapping sets.
    """
    cover = memberships.select("holder").limit(0)
    uncovered = memberships
    for iteration in count():
        required_holders = materialize(
            exclusive_items(uncovered).select("holder").distinct()
        )
        cover = cover.union(required_holders)

        covered_items = (
            uncovered.join(required_holders, "holder", "left_semi")
            .select("item")
            .distinct()
        )
        uncovered = materialize(
            skew_safe_join(uncovered, covered_items, ["item"], "left_anti")
        )
        if uncovered.isEmpty():
            return cover

        priority = (
            F.xxhash64(F.lit(iteration), "holder") if iteration else F.col("size")
        )
        top_holder = F.max_by("holder", F.struct(priority, "holder")).alias("holder")
        candidates = (
            uncovered.groupBy("item").agg(top_holder).select("holder").distinct()
        )
        uncovered = materialize(
            skew_safe_join(uncovered, candidates, ["holder"], "left_semi")
        )


def exclusive_items(memberships: DataFrame) -> DataFrame:
    """Return each `item` that has exactly one `holder`, along with that holder."""
    holder_counts = memberships.groupBy("item").agg(F.min("holder"), F.count("*"))
    return holder_counts.toDF("item", "holder", "n").filter("n = 1").drop("n")

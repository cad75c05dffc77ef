"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh, Sivertsen, 2018).

Each distinct shingle set is a vertex. For each branch, a tree node samples a few positions of the
MinHash signature and partitions its vertices by the tokens at those positions. Similar sets tend to
share a path, while dissimilar sets are separated. Small nodes get an all-pairs comparison, first by
signature and then on the full sets. Multiple independent trees improve recall.

A large cluster of near-duplicates would never split into small nodes. A few pilot trees therefore
run first: members of their large nodes are compared with a central vertex, and those verified as
connected form a core. Nodes with a single core are pruned. Only members outside a node's largest
core count towards its size, and only they are compared with the rest.

Texts that share a template also stay in large nodes, but form no core. Vertices still in a large
node at the maximum depth are repartitioned by their rarest shingles (prefix filtering), which
introduces no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import shingles
from ledgerlake.llm.batches import (
    flatten,
    segment_ids,
    sliced,
    make_text_udf,
    to_utf8_buffers,
)
from ledgerlake.llm.documents import (
    join_results,
    filter_by_keys,
    document_key,
    unused_column_name,
    select_texts,
    with_struct_fields,
)
from ledgerlake.operators.graphs import connected_components
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.runtime import materialize_sized, release_materialized

_BRANCHES = 3
_MAX_DEPTH = 4
_PILOT_TREES = 3
_MAX_TOKENS_PER_BRANCH = 8
_MEMBER_SCHEMA = "vertex long, core long, node long, n_shingles long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Words are ASCII-lowercased before comparison.
        min_percent: Minimum Jaccard similarity for a match, as a percentage.
        recall: Probability of finding a match exactly at the threshold, at the maximum depth.
            Recall is much higher for more similar sets and for nodes that become small earlier.
        leaf_size: Target leaf size. A task compares about twice this many documents at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999
    leaf_size: int = 128

    @property
    def tokens_per_branch(self) -> int:
        """Largest token count at which a matching pair is expected to share at least one branch."""
        threshold = self.min_percent / 100
        lengths = range(1, _MAX_TOKENS_PER_BRANCH + 1)
        return max((n for n in lengths if _BRANCHES * threshold**n >= 1), default=1)

    @property
    def n_trees(self) -> int:
        """Minimum number of trees needed to reach the target recall.

        All trees sample the same signature, so they are only conditionally independent given the
        number of equal tokens. Pairs below `min_equal_tokens` are missed regardless of tree count.
        """
        n_equal = np.arange(shingles.SIGNATURE_LENGTH + 1)
        p_branch = (n_equal / shingles.SIGNATURE_LENGTH) ** self.tokens_per_branch
        p_tree = 1.0
        for _ in range(_MAX_DEPTH):
            p_tree = 1 - (1 - p_branch * p_tree) ** _BRANCHES
        p_miss = np.where(n_equal < self.min_equal_tokens, 1, 1 - p_tree)
        pmf = _token_match_probabilities(self.min_percent / 100)
        if pmf[p_miss == 1].sum() >= 1 - self.recall:
            raise ValueError(
                "No number of trees reaches this recall at this similarity."
            )
        return next(n for n in count(1) if pmf @ p_miss**n <= 1 - self.recall)

    @property
    def min_equal_tokens(self) -> int:
        """Signature match threshold that uses at most 1% of the allowed false-negative rate."""
        cdf = np.cumsum(_token_match_probabilities(self.min_percent / 100))
        return int(np.searchsorted(cdf, (1 - self.recall) / 100, "right"))


def _token_match_probabilities(share: float) -> np.ndarray:
    """Return the binomial PMF of the number of equal signature tokens at similarity `share`."""
    n = shingles.SIGNATURE_LENGTH
    return np.array(
        [math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(n + 1)]
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Adds `component_id` (the component's minimum `doc_id`), `kept` (whether the row has that ID) and
    `n_shingles` (the shingle set size). Texts that are null or have no words never match. Duplicate
    rows get the same result. A row with a null ID is kept only if all IDs in its group are null.
    """
    return join_results(docs, _compute_dedup_results(docs, similarity).drop("n_rows"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified copy of each row that `group_near_duplicates` marks as `kept`."""
    duplicates = materialize_sized(
        _compute_dedup_results(docs, similarity).filter("not kept or n_rows > 1")
    )
    unique_docs = filter_by_keys(docs, duplicates, "left_anti")
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unused_column_name(docs)
    repeated_docs = filter_by_keys(docs, repeated_keys, "left_semi").withColumn(
        key_col, document_key()
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _compute_dedup_results(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the deduplication results and row count (`n_rows`) for each document `key`."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    sketch_udf = make_text_udf(
        partial(shingles.sketch, similarity.shingle_words), shingles.SKETCH_SCHEMA
    )
    sketches = materialize_sized(
        with_struct_fields(keyed_df, sketch_udf("text")).drop("text")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "signature")
        .agg(F.min("key").alias("key"), F.min("key.id").alias("least_id"))
    )
    vertices = materialize_sized(
        distinct_sets.withColumn("vertex", F.monotonically_increasing_id())
    )

    edges = _Forest(docs, vertices, similarity).spanning_links()
    groups = connected_components(edges.toDF("node", "other")).toDF("vertex", "group")
    grouped_df = materialize_sized(
        vertices.join(groups, "vertex", "left").select(
            "fingerprint", "least_id", F.coalesce("group", "vertex").alias("group")
        )
    )
    min_ids = grouped_df.groupBy("group").agg(F.min("least_id").alias("component_id"))
    components = skew_safe_join(grouped_df, min_ids, ["group"]).select(
        "fingerprint", "component_id"
    )

    component_id = F.coalesce("component_id", "key.id")
    key_counts = sketches.groupBy("key", "n_shingles", "fingerprint").count()
    return skew_safe_join(key_counts, components, ["fingerprint"], "left").select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.id")).alias("kept"),
        F.col("count").alias("n_rows"),
    )


@dataclass(frozen=True)
class _Forest:
    """Chosen-path trees over `vertices`, built together one level at a time."""

    docs: DataFrame
    vertices: DataFrame
    similarity: SimilarityConfig

    def spanning_links(self) -> DataFrame:
        """Return (`vertex`, `core`) edges that span each component of the similarity graph."""
        cores = self._cores()
        vertex_cores = materialize_sized(
            _with_cores(self.vertices.select("vertex", "signature"), cores)
        )
        children = self._first_level(vertex_cores, self.similarity.n_trees)
        node_stats = children.groupBy("node").agg(
            F.count("*").alias("size"),
            (F.min("core") < F.max("core")).alias("is_mixed"),
        )
        sizes = node_stats.filter("is_mixed").drop("is_mixed")
        members = materialize_sized(
            skew_safe_join(children, sizes.hint("shuffle_hash"), ["node"])
        )
        is_large = F.col("size") > self.similarity.leaf_size
        small_nodes = members.filter(~is_large)
        leaves = self._leaves(members.filter(is_large).drop("size"))
        tiles = self._tiles(self._pool_large_cores(leaves)).union(
            small_nodes.select("node", "vertex")
        )
        cells = self._likely_cells(tiles.join(vertex_cores, "vertex"))
        release_materialized(vertex_cores, members)
        return cores.union(self._confirm(cells))

    def _cores(self) -> DataFrame:
        """Find large clusters with the pilot trees and return verified (`vertex`, `core`) edges."""
        pilot_members = self._first_level(
            self.vertices.select("vertex", "signature"), _PILOT_TREES
        )
        sizes = pilot_members.groupBy("node").agg(F.count("*").alias("size"))
        large_nodes = sizes.filter(F.col("size") > self.similarity.leaf_size).hint(
            "shuffle_hash"
        )
        large_node_members = materialize_sized(
            skew_safe_join(pilot_members, large_nodes, ["node"])
        )
        return materialize_sized(
            self._confirm(self._around_centres(large_node_members))
        )

    def _first_level(self, vertices: DataFrame, n_trees: int) -> DataFrame:
        roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_trees)))
        return self._branch(vertices.withColumn("node", roots))

    def _branch(self, members: DataFrame) -> DataFrame:
        """Assign each vertex to one child of its `node` per branch."""

        def sample_token(index: int) -> Column:
            position = F.pmod(
                F.xxhash64("node", "branch", F.lit(index)), shingles.SIGNATURE_LENGTH
            )
            width = shingles.SIGNATURE_DTYPE.itemsize
            return F.substr("signature", position.cast("int") * width + 1, F.lit(width))

        tokens = map(sample_token, range(self.similarity.tokens_per_branch))
        branched_df = members.withColumn(
            "branch", F.explode(F.lit(list(range(_BRANCHES))))
        )
        child_id = F.xxhash64("node", "branch", *tokens)
        return branched_df.withColumn("node", child_id).drop("branch", "signature")

    def _around_centres(self, members: DataFrame) -> DataFrame:
        """Assign each large-node member to one cell led by the most central vertex in its nodes."""
        centrality = members.groupBy("vertex").agg(F.sum("size").alias("company"))
        centre = F.max(F.struct("company", "vertex")).alias("centre")
        node_centres = members.join(centrality, "vertex").groupBy("node").agg(centre)
        vertex_leaders = materialize_sized(
            skew_safe_join(members, node_centres, ["node"])
            .groupBy("vertex")
            .agg(F.max("centre")["vertex"].alias("leader"))
        )
        cell_counts = vertex_leaders.groupBy("leader").agg(
            self._n_blocks(F.count("*")).alias("n_cells")
        )
        cell_id = F.xxhash64("leader", F.pmod(F.xxhash64("vertex"), "n_cells"))
        cells = skew_safe_join(vertex_leaders, cell_counts, ["leader"]).select(
            cell_id.alias("cell"),
            "leader",
            F.explode(F.array("vertex", "leader")).alias("vertex"),
        )
        return cells.select(
            "cell", "vertex", F.expr("vertex = leader").alias("leads")
        ).distinct()

    def _leaves(self, members: DataFrame) -> DataFrame:
        """Split nodes until they are small, pruning those whose members all share one `core`.

        A node is small once tiling it would produce no more rows than splitting it. The main core's
        contribution is capped so that such a leaf has at most 12 blocks of other members.
        """
        n_others, leaves = F.col("n_others"), []
        n_child_rows = _BRANCHES * (n_others + F.least("n_main", _BRANCHES * n_others))
        is_large = n_others * self._n_blocks(n_others) > n_child_rows
        for _ in range(_MAX_DEPTH):
            sized_df = _with_node_sizes(members)
            leaves.append(sized_df.filter(~is_large))
            large_nodes = sized_df.filter(is_large).select("node", "vertex", "core")
            if large_nodes.isEmpty():
                break
            members = self._branch(self._with("signature", large_nodes))
        else:
            leaves.append(
                _with_node_sizes(
                    self._by_rarest_shingles(large_nodes.drop("node").distinct())
                )
            )
        return reduce(DataFrame.unionByName, leaves)

    def _by_rarest_shingles(self, vertices: DataFrame) -> DataFrame:
        """Apply prefix filtering, assigning each vertex to one node per shingle in its prefix.

        With shingles ordered rarest first, a matching pair's rarest shared shingle is in the
        probing prefix of both sets and the shorter indexing prefix of the smaller set. Shingles
        that appear in no indexing prefix do not get a node.
        """
        length = self.similarity.shingle_words
        min_percent = self.similarity.min_percent
        keyed_df = materialize_sized(self._with("key", vertices))
        texts = keyed_df.join(select_texts(self.docs, keyed_df, "key"), "key")
        postings = materialize_sized(
            texts.mapInArrow(partial(_emit_shingle_members, length), _MEMBER_SCHEMA)
        )
        shingle_counts = postings.groupBy("node").agg(F.count("*").alias("n_holders"))
        shared_postings = skew_safe_join(
            postings, shingle_counts.filter("n_holders > 1"), ["node"]
        )
        frequency_window = Window.partitionBy("vertex").orderBy(
            F.desc("n_holders"), "node"
        )
        ranked_df = shared_postings.withColumn(
            "n_left", F.row_number().over(frequency_window).cast("long")
        )
        probe_prefixes = materialize_sized(
            ranked_df.filter(f"100 * n_left >= {min_percent} * n_shingles")
        )
        release_materialized(postings)
        index_prefixes = probe_prefixes.filter(
            f"{100 + min_percent} * n_left >= {2 * min_percent} * n_shingles"
        )
        members = skew_safe_join(
            probe_prefixes,
            index_prefixes.select("node").distinct(),
            ["node"],
            "left_semi",
        )
        return members.select("node", "vertex", "core")

    def _pool_large_cores(self, leaves: DataFrame) -> DataFrame:
        """Move each large core into one pooled leaf with all vertices that shared a leaf with it.

        This avoids repeating largely the same comparisons in every tree. The other vertices also
        stay in their original leaves, so the pooled leaf need not compare them with each other.
        """
        leaf_size = F.lit(self.similarity.leaf_size)
        is_main = F.expr("core = main_core")
        is_large = F.col("n_main") > leaf_size
        pool_members = (
            leaves.filter(is_large).select("main_core", "vertex", "core").distinct()
        )
        pool_sizes = pool_members.groupBy("main_core").agg(
            F.count_if(is_main).alias("n_main"), F.count_if(~is_main).alias("n_others")
        )
        pooled_df = skew_safe_join(pool_members, pool_sizes, ["main_core"]).withColumns(
            {"node": F.xxhash64("main_core"), "is_pooled": F.lit(True)}
        )
        remaining_df = leaves.filter(~(is_large & is_main)).withColumns(
            {
                "n_main": F.when(is_large, 0).otherwise(F.col("n_main")),
                "is_pooled": F.lit(False),
            }
        )
        return remaining_df.unionByName(pooled_df)

    def _tiles(self, leaves: DataFrame) -> DataFrame:
        """Hash leaf members into blocks and emit a `tile` per block pair not within the main core.

        A small leaf yields a single tile. Larger leaves are fully covered regardless of size.
        """
        n_other_blocks, n_main_blocks = (
            self._n_blocks(F.col(name)) for name in ("n_others", "n_main")
        )
        is_main = F.col("core") == F.col("main_core")
        vertex_hash = F.xxhash64("vertex")
        main_block = F.pmod(vertex_hash, n_main_blocks)
        other_block = F.pmod(vertex_hash, n_other_blocks)
        block_id = F.when(is_main, n_other_blocks + main_block).otherwise(other_block)
        start = F.when(F.col("is_pooled") & ~is_main, n_other_blocks).otherwise(0)
        end = F.when(is_main, n_other_blocks).otherwise(
            F.greatest(n_other_blocks + n_main_blocks, F.lit(2))
        )
        paired_blocks = F.array_remove(F.sequence(start, end - 1), block_id)
        paired_df = leaves.withColumn("other", F.explode(paired_blocks))
        tile_id = F.xxhash64(
            "node", F.least(block_id, "other"), F.greatest(block_id, "other")
        )
        return paired_df.select(tile_id.alias("tile"), "vertex")

    def _likely_cells(self, tiles: DataFrame) -> DataFrame:
        """Filter each tile to its candidate matches and return them as cells for `_confirm`.

        Different trees produce largely the same cells. Cells with the same minimum vertex are
        pooled if the result stays small, so a text is shuffled about once instead of once per tree.
        """
        member = F.struct("vertex", "core", "signature")
        tile_members = tiles.groupBy("tile").agg(F.collect_list(member))
        filter_candidates = partial(
            _filter_candidate_members, self.similarity.min_equal_tokens
        )
        candidates = materialize_sized(
            tile_members.toDF("tile", "members")
            .mapInArrow(filter_candidates, "vertices array<long>")
            .distinct()
        )
        members = candidates.select(
            F.xxhash64("vertices").alias("cell"),
            F.array_min("vertices").alias("pool"),
            F.explode("vertices").alias("vertex"),
        )
        pool_sizes = members.groupBy("pool").agg(
            F.count_distinct("vertex").alias("size")
        )
        pool_id = F.when(F.col("size") <= 2 * self.similarity.leaf_size, F.col("pool"))
        pooled_df = skew_safe_join(members, pool_sizes, ["pool"]).withColumn(
            "cell", F.coalesce(pool_id, "cell")
        )
        return (
            pooled_df.select("cell", "vertex")
            .distinct()
            .withColumn("leads", F.lit(False))
        )

    def _confirm(self, cells: DataFrame) -> DataFrame:
        """Cluster each `cell` by exact Jaccard and link members to their cluster's first vertex."""
        length = self.similarity.shingle_words
        min_percent = self.similarity.min_percent

        def cluster_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("leads", "descending"), ("vertex", "ascending")])
            roots = shingles.cluster_by_jaccard(
                cell["text"].combine_chunks(), length, min_percent
            )
            vertices = cell["vertex"].to_numpy()
            is_linked = vertices[roots] != vertices
            return pa.table(
                {"vertex": vertices[is_linked], "core": vertices[roots][is_linked]}
            )

        keyed_df = materialize_sized(self._with("key", cells))
        cell_texts = keyed_df.join(
            select_texts(self.docs, keyed_df, "key"), "key"
        ).drop("key")
        return cell_texts.groupBy("cell").applyInArrow(
            cluster_cell, "vertex long, core long"
        )

    def _with(self, column: str, df: DataFrame) -> DataFrame:
        return df.join(self.vertices.select("vertex", column), "vertex")

    def _n_blocks(self, size: Column) -> Column:
        return F.ceil(size / self.similarity.leaf_size)


def _with_cores(df: DataFrame, cores: DataFrame) -> DataFrame:
    return df.join(cores, "vertex", "left").withColumn(
        "core", F.coalesce("core", "vertex")
    )


def _with_node_sizes(members: DataFrame) -> DataFrame:
    """Keep members of multi-core nodes and add the counts inside and outside the `main_core`."""
    by_node = members.groupBy("node", "core").count().groupBy("node")
    node_stats = by_node.agg(
        F.max_by("core", "count").alias("main_core"),
        F.max("count").alias("n_main"),
        (F.sum("count") - F.max("count")).alias("n_others"),
    )
    return materialize_sized(
        skew_safe_join(members, node_stats.filter("n_others > 0"), ["node"])
    )


def _emit_shingle_members(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        hashes, offsets = shingles.shingle_sets(batch["text"], length)
        rows = segment_ids(offsets)
        postings = batch.select(["vertex", "core"]).take(rows)
        yield postings.append_column(
            "node", pa.array(hashes.view(np.int64))
        ).append_column("n_shingles", pa.array(np.diff(offsets)[rows]))


def _filter_candidate_members(
    min_equal: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each tile's vertices whose signature is similar to one from a different core."""
    for batch in batches:
        members, offsets = flatten(batch["members"])
        vertices, cores = (
            members.field(name).to_numpy() for name in ("vertex", "core")
        )
        tokens = to_utf8_buffers(members.field("signature"))[0].view(
            shingles.SIGNATURE_DTYPE
        )
        tokens = tokens.reshape(-1, shingles.SIGNATURE_LENGTH)
        cells = []
        for start, end in pairwise(offsets.tolist()):
            n_equal = (tokens[start:end, None] == tokens[start:end]).sum(
                axis=2, dtype=np.uint8
            )
            is_candidate = (n_equal >= min_equal) & (
                cores[start:end, None] != cores[start:end]
            )
            if len(cell := vertices[start:end][is_candidate.any(axis=1)]):
                cells.append(np.sort(cell))
        yield pa.record_batch({"vertices": pa.array(cells, pa.list_(pa.int64()))})

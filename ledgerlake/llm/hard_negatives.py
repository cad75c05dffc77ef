"""Mine hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor is compared with every row, one tile (anchor block by row block) at a time, so neither
side is broadcast and rows are never grouped by label. Within a tile, one-bit codes bound each score
(see `sign_codes`). Only rows whose interval overlaps the target range are scored exactly, in
integer arithmetic. The intervals always contain the true score, so results match exhaustive search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import sign_codes
from ledgerlake.llm.batches import flatten
from ledgerlake.operators.merge import first_per_key
from ledgerlake.runtime import materialize_sized

# If two vectors' squared norms are within this limit, so is their inner product.
_MAX_SCORE = 9 * 10**18
_N_PROBED = 64
_MATCH_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Selection and partitioning settings for hard negative mining.

    Attributes:
        scale: Quantization scale. A component x becomes the integer floor(scale * x).
        n_positives: Number of top-scoring other rows with the anchor's label to use as positives.
        n_negatives: Number of negatives per positive.
        min_percent: Minimum score of a negative, as a percentage of its positive's score.
        max_percent: Maximum percentage, since higher-scoring rows are often mislabelled.
        block_components: Approximate number of vector components per block of anchors or rows.
        seed: Seed for the random rotation. Like the block size, it does not affect results.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    block_components: int = 2_000_000
    seed: int = 0


@dataclass(frozen=True)
class QuantizedVectors:
    """A materialized table of `vec_id`, `label`, `is_anchor`, the integer `vector` and its sign code."""

    rows: DataFrame
    rotation: np.ndarray
    n_rows: int
    n_anchors: int


def mine_hard_negatives(
    embeddings_df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find the top negatives per anchor-positive pair from `vec_id`, `embedding` and `label`.

    Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score`
    and `negative_score`. Scores are inner products with the anchor, and ties go to the smaller id.
    Positives with no negative in range, such as those scoring below 0, produce no rows. Empty input
    gives an empty result. See `quantize_embeddings` for which rows are eligible.
    """
    quantized = quantize_embeddings(embeddings_df, is_anchor, config)
    anchors_df = quantized.rows.filter("is_anchor").select("vec_id", "label", "vector")
    full_range = F.array(
        _build_score_band(F.lit(0), F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE))
    )
    positives_df = _search(
        anchors_df.withColumn("bands", full_range), quantized, config, same_label=True
    )

    one_percent = F.col("score").cast("decimal(19, 0)") / 100
    score_bounds = F.ceil(one_percent * config.min_percent), F.floor(
        one_percent * config.max_percent
    )
    bands = F.collect_list(
        _build_score_band(F.col("vec_id"), F.col("score"), *score_bounds)
    ).alias("bands")
    bands_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(bands)
    negatives_df = _search(
        anchors_df.join(bands_df, "vec_id"), quantized, config, same_label=False
    )
    return negatives_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def quantize_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, config: MiningConfig
) -> QuantizedVectors:
    """Quantize the embeddings to integers and materialize them with their sign codes.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or
    if its squared norm would overflow 64 bits. Vectors with fewer dimensions, including empty ones,
    are zero-padded. Rows are deduplicated by id, keeping the smallest label (as a string) and
    vector. Other columns are only used to evaluate `is_anchor`.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * config.scale)
    scaled_df = embeddings_df.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        scaled.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = scaled_df.dropna().filter(squared_norm < _MAX_SCORE)
    quantized_df = valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )
    n_rows, n_anchors, n_dimensions = scaled_df.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.array_size("vector"))
    ).first()
    rotation = sign_codes.random_rotation(n_dimensions or 1, config.seed)

    def add_sign_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = sign_codes.as_matrix(batch["vector"], len(rotation))
            codes = sign_codes.encode(vectors, rotation)
            yield pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | codes)

    deduplicated_df = first_per_key(
        quantized_df, ["vec_id"], ["label", "vector", "is_anchor"]
    )
    schema = f"vec_id long, label string, vector array<long>, is_anchor boolean, {sign_codes.CODE_SCHEMA}"
    encoded_df = materialize_sized(deduplicated_df.mapInArrow(add_sign_codes, schema))
    return QuantizedVectors(encoded_df, rotation, n_rows, n_anchors)


def top_k_in_bands(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    interval: tuple[np.ndarray, np.ndarray],
    bands: np.ndarray,
    n_best: int,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Return the top `candidates` and their scores per band, and the count left after pruning.

    `candidates` are ascending indices into `vectors`, and `interval` is their result from
    `sign_codes.estimate_inner_products`. A few of the most promising are scored first. If `n_best`
    of them fall in a band, its lower bound is raised to the `n_best`-th highest score in that band.
    """

    def score_top_k(
        selected: np.ndarray, lower_bounds: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        indices = candidates[selected]
        scores = np.einsum("ij,j->i", vectors.take(indices, axis=0), query)
        results = []
        for lower_bound, upper_bound in zip(lower_bounds, bands[:, 1]):
            in_band = np.flatnonzero((scores >= lower_bound) & (scores <= upper_bound))
            top_idx = in_band[np.argsort(-scores[in_band], kind="stable")[:n_best]]
            results.append((indices[top_idx], scores[top_idx]))
        return results

    (estimates, margins), lower_bounds, upper_bound = (
        interval,
        bands[:, 0].copy(),
        bands[:, 1].max(),
    )
    if len(candidates) > _N_PROBED:
        probe_idx = np.argpartition(
            np.abs(estimates - min(upper_bound, estimates.max())), _N_PROBED
        )
        for band, (_, scores) in enumerate(
            score_top_k(probe_idx[:_N_PROBED], lower_bounds)
        ):
            if len(scores) == n_best:
                lower_bounds[band] = scores[-1]
    overlaps_range = (estimates + margins >= lower_bounds.min()) & (
        estimates - margins <= upper_bound
    )
    return score_top_k(np.flatnonzero(overlaps_range), lower_bounds), np.count_nonzero(
        overlaps_range
    )


def _build_score_band(*fields: Column) -> Column:
    names = "positive_id", "positive_score", "floor", "ceiling"
    return F.struct(
        *[field.cast("long").alias(name) for name, field in zip(names, fields)]
    )


def _search(
    anchors: DataFrame,
    quantized: QuantizedVectors,
    config: MiningConfig,
    same_label: bool,
) -> DataFrame:
    """Return the top-scoring rows in each anchor's `bands`, with their `rank` within the band."""
    n_best = config.n_positives if same_label else config.n_negatives
    block_size = max(config.block_components // len(quantized.rotation), 1)
    n_anchor_blocks = quantized.n_anchors // block_size + 1
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        quantized.n_rows // block_size + 1, parallelism // n_anchor_blocks
    )

    def group_by_tile(
        rows: DataFrame, n_blocks: int, stride: int, n_replicas: int, step: int
    ) -> DataFrame:
        first_tile = (F.pmod(F.xxhash64("vec_id"), n_blocks) * stride).cast("int")
        tiles = F.sequence(
            first_tile, first_tile + (n_replicas - 1) * step, F.lit(step)
        )
        replicated_df = rows.withColumn("tile", F.explode(tiles))
        return replicated_df.repartitionById(n_blocks * n_replicas, "tile").groupBy(
            "tile"
        )

    anchor_groups = group_by_tile(
        anchors, n_anchor_blocks, n_row_blocks, n_row_blocks, 1
    )
    # Re-alias the columns to avoid self-join ambiguity, since the anchors derive from these rows.
    aliased_df = quantized.rows.toDF(*quantized.rows.columns)
    row_groups = group_by_tile(
        aliased_df, n_row_blocks, 1, n_anchor_blocks, n_row_blocks
    )
    search = partial(_search_tile, quantized.rotation, same_label, n_best)
    matches_df = anchor_groups.cogroup(row_groups).applyInArrow(
        lambda tile_anchors, rows: search(tile_anchors, rows),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n_best
    )


def _search_tile(
    rotation: np.ndarray,
    same_label: bool,
    n_best: int,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    matches = [np.zeros((0, len(_MATCH_COLUMNS)), np.int64)]
    if len(anchors) and len(rows):
        matches += _iter_matches(
            rotation, same_label, n_best, anchors, rows.sort_by("vec_id")
        )
    return pa.table(
        list(np.ascontiguousarray(np.concatenate(matches).T)), list(_MATCH_COLUMNS)
    )


def _iter_matches(
    rotation: np.ndarray,
    same_label: bool,
    n_best: int,
    anchors: pa.Table,
    rows: pa.Table,
) -> Iterator[np.ndarray]:
    anchors = anchors.sort_by("label")
    queries, vectors = (
        sign_codes.as_matrix(table["vector"].combine_chunks(), len(rotation))
        for table in (anchors, rows)
    )
    if (
        max((matrix * matrix).sum(axis=1).max() for matrix in (queries, vectors))
        < 2**31
    ):
        queries, vectors = queries.astype(np.int32), vectors.astype(np.int32)
    bands, offsets = flatten(anchors["bands"].combine_chunks())
    bands = np.column_stack([field.to_numpy() for field in bands.flatten()])
    ids = rows["vec_id"].to_numpy()
    all_codes = sign_codes.Codes.of(rows)

    last_label = None
    for i, anchor in enumerate(anchors.select(["vec_id", "label"]).to_pylist()):
        if anchor["label"] != last_label:
            last_label = anchor["label"]
            has_label = pc.equal(rows["label"], last_label).to_numpy()
            candidates = np.flatnonzero(has_label == same_label)
            codes = all_codes.take(candidates)
        query, anchor_bands = queries[i], bands[offsets[i] : offsets[i + 1]]
        interval = sign_codes.estimate_inner_products(query @ rotation, codes)
        # Fetch one extra in a same-label search, since the anchor may match itself.
        k = n_best + same_label
        band_matches, _ = top_k_in_bands(
            query, vectors, candidates, interval, anchor_bands[:, 2:], k
        )
        results = [
            (anchor["vec_id"], *positive, vec_id, score)
            for positive, (indices, scores) in zip(
                anchor_bands[:, :2].tolist(), band_matches
            )
            for vec_id, score in zip(ids[indices].tolist(), scores.tolist())
            if vec_id != anchor["vec_id"]
        ]
        yield np.array(results, np.int64).reshape(-1, len(_MATCH_COLUMNS))

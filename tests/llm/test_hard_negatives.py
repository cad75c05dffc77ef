"""Estimated intervals contain the exact scores, and mined negatives match a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries, sign_codes
from ledgerlake.llm.hard_negatives import (
    MiningConfig,
    top_k_in_bands,
    mine_hard_negatives,
)
from tests.support import assert_same_rows, read_rows, collect_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force_search(rows, is_anchor):
    points = {
        row["vec_id"]: (row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in rows
        if None not in row.values()
        and all(x is not None and abs(x) < 1e9 for x in row["embedding"])
    }
    for anchor in filter(is_anchor, points):
        label, query = points[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, points[vec_id][1]))
            for vec_id in points
        }
        ranked = sorted(
            points.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [vec_id for vec_id in ranked if points[vec_id][0] != label]
        for positive in [vec_id for vec_id in ranked if points[vec_id][0] == label][:5]:
            pos_score = scores[positive]
            in_band = [
                vec_id
                for vec_id in negatives
                if 50 * pos_score <= 100 * scores[vec_id] <= 95 * pos_score
            ]
            for rank, negative in enumerate(in_band[:3], 1):
                ids = dict(anchor_id=anchor, positive_id=positive, negative_id=negative)
                yield ids | dict(
                    rank=rank, positive_score=pos_score, negative_score=scores[negative]
                )


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def estimate_intervals(query, vectors):
    rotation = sign_codes.random_rotation(vectors.shape[1], seed=3)
    codes = sign_codes.Codes.of(pa.table(sign_codes.encode(vectors, rotation)))
    return sign_codes.estimate_inner_products(query @ rotation, codes)


def test_sample_embeddings_match_brute_force(spark, sample_folder):
    rows = read_rows(sample_folder, "embeddings")
    for row in (r for r in rows if r["vec_id"] % 7 == 0):
        row["label"] = (row["label"] + 1) % 10
    result = queries.anchor_negatives(spark, sample_folder)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
    expected = list(brute_force_search(rows, lambda vec_id: vec_id % 50 == 0))
    assert len(expected) > 100
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("n_dimensions", [1, 2, 63, 64, 65, 300])
def test_intervals_contain_exact_scores(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    scales = 10.0 ** rng.integers(-1, 7, (400, 1))
    vectors = (rng.normal(size=(400, n_dimensions)) * scales).astype(int)
    for query in (*vectors[:30], -vectors[0], 0 * vectors[0]):
        estimates, margins = estimate_intervals(query, vectors)
        assert (np.abs(vectors @ query - estimates) <= margins).all()


def test_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 64)).repeat(25, axis=0)
    vectors = (30 * (centroids + 0.4 * rng.normal(size=centroids.shape))).astype(int)
    query, scores = vectors[0], vectors @ vectors[0]
    band = np.array([[scores[0] // 2, scores[0] * 95 // 100]])
    top_k, n_scored = top_k_in_bands(
        query,
        vectors,
        np.arange(len(vectors)),
        estimate_intervals(query, vectors),
        band,
        n_best=3,
    )
    assert (
        top_k[0][1].tolist() == sorted(scores[scores <= band[0, 1]], reverse=True)[:3]
    )
    assert n_scored < len(vectors) / 5


def test_handles_ties_duplicates_and_label_skew_across_tiles(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 4, (600, 4)) / 256
    vectors[::3] = vectors[1]
    labels = rng.choice([0, 0, 0, 1, 2], 600).tolist()
    rows = [
        dict(vec_id=i - 99, embedding=vectors[i].tolist(), label=labels[i])
        for i in range(600)
    ]
    small_block_config = MiningConfig(block_components=4 * 100)
    result = mine_hard_negatives(
        table(spark, rows), F.col("vec_id") % 4 == 0, small_block_config
    )
    assert_same_rows(
        collect_rows(result), brute_force_search(rows, lambda vec_id: vec_id % 4 == 0)
    )


def test_handles_edge_case_rows(spark):
    valid = [
        [1.0, 0.5],
        [0.9, 0.5],
        [0.8],
        [0.7, 0.2, 3.0],
        [],
        [0.0],
        [-1.0, -1.0],
        [9e6],
        [8e6],
    ]
    invalid = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e300], [1e12]]
    vectors = [*valid, *valid[::-1], *invalid]
    rows = [
        dict(vec_id=i, embedding=vector, label=i % 2)
        for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[1],
        rows[0] | {"vec_id": None},
        rows[0] | {"vec_id": 99, "label": None},
    ]
    conflicting_columns = dict.fromkeys(
        ["vector", "tile", "rank", "score", "is_anchor"], F.lit("mine")
    )
    input_df = table(spark, [*rows, rows[0] | {"label": 7}]).withColumns(
        conflicting_columns
    )
    result = mine_hard_negatives(input_df, F.col("tile") == "mine")
    assert_same_rows(
        collect_rows(result), brute_force_search(rows, lambda vec_id: True)
    )
    empty_result = mine_hard_negatives(table(spark, []), F.lit(True))
    assert empty_result.columns == result.columns and empty_result.isEmpty()

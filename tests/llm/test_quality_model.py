"""Test the factorization machine's scores and gradients, and the classifier's held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import quality_model, queries
from ledgerlake.llm.factorization import Machine, SparseRows
from ledgerlake.llm.quality_model import score_quality, train_quality_model
from tests.llm import brute_force
from tests.llm.support import by_id, collect_column, make_documents_df, random_prose

ROWS = SparseRows(
    np.array([0, 2, 3, 5, 1, 2]), np.linspace(-1, 2, 6), np.array([0, 4, 4, 6])
)
MODEL = Machine(np.random.default_rng(1).normal(0, 0.5, (4, 6)))


def test_linear_time_score_matches_pairwise_sum():
    weights = MODEL.parameters[0]
    factors = MODEL.parameters[1:].T
    logits = []
    for row in range(3):
        entries = list(zip(*ROWS.take(np.array([row]))[:2]))
        interaction_term = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        logits.append(interaction_term + sum(weights[i] * x for i, x in entries))
    assert MODEL.probabilities(ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def log_loss(parameters):
        return -np.log(abs(1 - labels - Machine(parameters).probabilities(ROWS))).mean()

    features, gradient = MODEL.gradient(ROWS, labels)
    for (row, col), derivative in np.ndenumerate(gradient):
        step = np.zeros_like(MODEL.parameters)
        step[row, features[col]] = 1e-6
        loss_delta = log_loss(MODEL.parameters + step) - log_loss(
            MODEL.parameters - step
        )
        assert derivative == pytest.approx(loss_delta / 2e-6, abs=1e-6)


def test_learns_interactions_between_words_and_source(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "_SHARD_EXAMPLES", 100)
    rows = [
        dict(
            text=["left ", "right "][i % 2] * 10 + random_prose(10, i),
            source=[None, "b"][i // 2 % 2],
        )
        for i in range(240)
    ]
    true_labels = [(i % 2) ^ (i // 2 % 2) for i in range(240)]
    label_rows = [
        *enumerate(true_labels[:200]),
        (0, true_labels[0]),
        (None, 1),
        (201, None),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    scores = collect_column(
        score_quality(docs_df, train_quality_model(docs_df, labels_df, ["source"])),
        "score",
    )
    assert [score > 0.5 for score in scores[200:]] == true_labels[200:]


def test_scores_are_near_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [random_prose(50, 1), "", None])
    labels_df = spark.range(0).toDF("doc_id")
    model = train_quality_model(docs_df, labels_df.selectExpr("*", "1 as label"))
    assert collect_column(score_quality(docs_df, model), "score") == pytest.approx(
        [0.5] * 3, abs=0.05
    )


def test_classifies_held_out_documents(spark, sample_folder, sample_labels):
    rows_by_id = by_id(queries.document_quality(spark, sample_folder))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows_by_id.values())
    held_out_ids = [
        doc_id for doc_id in sample_labels if rows_by_id[doc_id]["held_out"]
    ]
    assert held_out_ids == [
        doc_id for doc_id in sample_labels if brute_force.assign_fold(doc_id, 4) == 2
    ]
    for label in (0, 1):
        predicted = [
            rows_by_id[doc_id]["predicted"]
            for doc_id in held_out_ids
            if sample_labels[doc_id] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0

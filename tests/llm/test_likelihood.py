"""The forward algorithm sums over all segmentations; document scores sum word log-likelihoods."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries
from ledgerlake.llm.lattice import load_vocabulary
from ledgerlake.llm.likelihood import score_likelihood
from tests.llm import brute_force
from tests.llm.support import by_id, make_documents_df, random_prose

WORDS = ["the", "unlikely", "größe,", "語😀\0", ""]


def segmentation_probs(word, vocabulary):
    """Return the probability of each segmentation of `word`, or of the end token if it is empty."""
    probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probs)))
    segmentations = brute_force.segmentations(
        f" {word}".encode() if word else b"\t", probs
    )
    return {pieces: math.prod(map(probs.get, pieces)) for pieces in segmentations}


def serialize_unigram_model(probs):
    """Serialize each piece's text, score and type as a SentencePiece protobuf model."""

    def encode_piece(piece, prob, piece_type):
        text, score = piece.encode(), math.log(prob)
        body = struct.pack(
            f"<BB{len(text)}sBfBB", 10, len(text), text, 21, score, 24, piece_type
        )
        return bytes([10, len(body)]) + body

    normal, unknown = 1, 2
    return encode_piece("<unk>", 1, unknown) + b"".join(
        encode_piece(*item, normal) for item in probs.items()
    )


def test_vocabulary_probabilities_sum_to_one(vocabulary):
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)


def test_unigram_model_weights_segmentations_by_piece_scores(tmp_path):
    # Synthetic vocabulary for this test.
    probs = {
        "▁": 0.1,
        "▁a": 0.3,
        "▁ab": 0.05,
        "a": 0.2,
        "b": 0.25,
        "ab": 0.1,
        "z": 1e-12,
    }
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(probs))
    vocab = load_vocabulary(str(tmp_path / "unigram.model"))
    lattice = vocab.lattice(pa.array(["ab", "", "q"]))
    word_prob, end_prob, oov_prob = np.exp(lattice.log_likelihoods(vocab.log_probs))
    segmentations = [["▁ab"], ["▁a", "b"], ["▁", "ab"], ["▁", "a", "b"]]
    expected = sum(
        math.prod(probs[piece] * (1 - end_prob) for piece in pieces)
        for pieces in segmentations
    )
    assert word_prob == pytest.approx(expected)
    assert 0 < oov_prob < probs["z"]


def test_likelihoods_and_expected_counts_match_brute_force(vocabulary):
    lattice = vocabulary.lattice(pa.array(WORDS))
    probs_per_word = [segmentation_probs(w, vocabulary) for w in WORDS]
    totals = [sum(probs.values()) for probs in probs_per_word]
    assert lattice.log_likelihoods(vocabulary.log_probs) == pytest.approx(
        np.log(totals)
    )

    word_counts = np.arange(1, len(WORDS) + 1)
    piece_counts = Counter()
    for probs, total, count in zip(probs_per_word, totals, word_counts):
        for pieces, prob in probs.items():
            for piece in pieces:
                piece_counts[piece] += count * prob / total
    expected = [piece_counts[piece] for piece in vocabulary.pieces]
    assert np.allclose(
        lattice.expected_counts(vocabulary.log_probs, word_counts), expected
    )


def test_long_word_does_not_underflow(vocabulary):
    (score,) = vocabulary.lattice(pa.array(["zq" * 20_000])).log_likelihoods(
        vocabulary.log_probs
    )
    assert -1e6 < score < -1e4


@pytest.mark.parametrize("n_common", [0, 2, 1_000])
def test_document_scores_sum_token_scores_for_any_n_common(spark, vocabulary, n_common):
    texts = ["The the\tTHE É", " unseen the ", "é é", "", None, "the end"]
    docs = make_documents_df(spark, texts)
    is_training = F.when(F.col("doc_id") != 1, True)
    scored = score_likelihood(docs, vocabulary, is_training, n_common=n_common)
    reference_model = brute_force.train_word_model(texts[:1] + texts[2:])
    actual = by_id(scored)
    for doc_id, text in enumerate(texts):
        tokens = [*brute_force.lower_words(text), ""]
        score = sum(
            math.log10(sum(segmentation_probs(token, vocabulary).values()))
            for token in tokens
        )
        expected = reference_model(text) | {"prior_score": score}
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


def test_model_is_fit_on_training_rows_only(spark, vocabulary):
    def score_first_doc(extra_texts, passes=1):
        docs = make_documents_df(
            spark, [random_prose(200, 1), random_prose(5_000, 2), *extra_texts]
        )
        return by_id(score_likelihood(docs, vocabulary, F.expr("doc_id = 1"), passes))[
            0
        ]

    baseline = score_first_doc([])
    assert (
        baseline["score"]
        > baseline["prior_score"]
        == pytest.approx(score_first_doc([], passes=0)["score"])
    )
    assert baseline["score"] == pytest.approx(
        score_first_doc([random_prose(200, 1)] * 5)["score"]
    )


def test_sample_corpus_matches_reference(
    spark, sample_folder, sample_texts, sample_labels
):
    actual = by_id(queries.document_likelihoods(spark, sample_folder))
    training_texts = [
        text
        for doc_id, text in sample_texts.items()
        if brute_force.assign_fold(doc_id, 10)
    ]
    reference_model = brute_force.train_word_model(training_texts)
    for doc_id, text in sample_texts.items():
        expected = reference_model(text)
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected
        )

    def median_score_per_token(label):
        rows = [
            actual[doc_id]
            for doc_id, doc_label in sample_labels.items()
            if doc_label == label
        ]
        return np.median([row["score"] / row["n_tokens"] for row in rows])

    assert median_score_per_token(1) > median_score_per_token(0)

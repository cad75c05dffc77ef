"""Near-duplicate groups match a brute-force pairwise comparison."""

import numpy as np
import pytest

from ledgerlake.llm import near_duplicates, queries, shingles
from ledgerlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    by_id,
    collect_column,
    make_documents_df,
    perturb_words,
    random_words,
)


def assert_groups_match(result, texts, shingle_words):
    actual = by_id(result)
    expected = brute_force.connected_components(texts, shingle_words)
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert row["n_shingles"] == len(
            brute_force.shingle_set(texts[doc_id], shingle_words)
        )
        assert row["kept"] == (doc_id == expected[doc_id])


def test_threshold_transitive_matches_and_short_or_empty_texts(spark):
    words = [f"w{i}" for i in range(200)]
    spans = [(0, 101), (0, 81), (0, 65), (0, 52), (150, 200)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    texts += ["One", " one\n", "É", "é", "a a a", "a a", "", " ", None]
    result = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_column(result, "component_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
    ]
    assert_groups_match(result, dict(enumerate(texts)), 2)


@pytest.mark.parametrize("max_depth", [1, 4])
def test_groups_larger_than_leaf_size_stay_connected(
    spark, like_a_cluster, monkeypatch, max_depth
):
    monkeypatch.setattr(near_duplicates, "_MAX_DEPTH", max_depth)
    loose_base = random_words(150, "loose")
    tight_base = random_words(200, "tight")
    word_lists = [
        perturb_words(loose_base, 0.01 + seed % 8 / 100, seed) for seed in range(250)
    ]
    word_lists += [perturb_words(tight_base, 0.005, seed) for seed in range(100)]
    word_lists += [
        perturb_words(words, 0.02, -seed)
        for seed, words in enumerate(word_lists[:60], start=1)
    ]
    word_lists += [random_words(100, seed) for seed in range(50)]
    texts = list(map(" ".join, word_lists))
    config = SimilarityConfig(shingle_words=3, leaf_size=8, recall=0.999999)
    result = group_near_duplicates(
        make_documents_df(spark, texts).repartition(4), config
    )
    assert_groups_match(result, dict(enumerate(texts)), 3)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def spy_tiles(self, leaves):
        sizes.extend(size for (size,) in leaves.select("n_others").distinct().collect())
        return original_tiles(self, leaves)

    original_tiles = near_duplicates._Forest._tiles
    sizes = []
    template = random_words(120, "template")
    monkeypatch.setattr(near_duplicates._Forest, "_tiles", spy_tiles)
    pages = [
        template + [f"own{page}x{pos}" for pos in range(20)] for page in range(300)
    ]
    texts = list(map(" ".join, pages + [page[:-1] for page in pages[:20]]))
    config = SimilarityConfig(leaf_size=16)
    result = group_near_duplicates(make_documents_df(spark, texts), config)
    assert_groups_match(result, dict(enumerate(texts)), config.shingle_words)
    assert max(sizes) <= near_duplicates._BRANCHES * config.leaf_size


def test_higher_recall_requires_more_trees():
    assert [
        SimilarityConfig(recall=recall).n_trees for recall in (0.5, 0.99, 0.9999)
    ] == [1, 9, 31]
    assert SimilarityConfig(min_percent=100).n_trees == 1


def test_trees_with_shared_signature_meet_target_recall_at_max_depth():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    n_pairs = 1_000_000
    n_equal = rng.binomial(shingles.SIGNATURE_LENGTH, config.min_percent / 100, n_pairs)
    is_candidate = n_equal >= config.min_equal_tokens
    missed_pair_probs = (
        n_equal[is_candidate] / shingles.SIGNATURE_LENGTH
    ) ** config.tokens_per_branch
    for _ in range(config.n_trees):
        n_nodes = 1
        for _ in range(near_duplicates._MAX_DEPTH):
            n_nodes = rng.binomial(
                n_nodes * near_duplicates._BRANCHES, missed_pair_probs
            )
        missed_pair_probs = missed_pair_probs[n_nodes == 0]
    allowed_misses = n_pairs * (1 - config.recall)
    assert (
        len(missed_pair_probs) + np.sum(~is_candidate)
        <= allowed_misses + 3 * allowed_misses**0.5
    )


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_texts):
    assert_groups_match(queries.document_groups(spark, sample_folder), sample_texts, 2)


def test_sample_corpus_with_default_shingle_size(spark, sample_folder, sample_texts):
    result = group_near_duplicates(queries.read_documents(spark, sample_folder))
    assert_groups_match(result, sample_texts, SimilarityConfig().shingle_words)

"""Tests for detecting quoted and paraphrased benchmark items. All items are synthetic."""

import logging
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import latent, queries
from ledgerlake.llm.cell_index import CellIndex
from ledgerlake.llm.decontamination import LeakSearchConfig, flag_contaminated
from tests.llm import brute_force
from tests.llm.support import (
    by_id,
    collect_column,
    make_documents_df,
    perturb_words,
    random_words,
    random_prose,
)
from tests.support import read_rows


def leaked_items(spark, snippets, items, config=LeakSearchConfig()):
    texts = [
        " ".join([random_prose(37 + i, -i), *words, random_prose(60, f"after {i}")])
        for i, words in enumerate(snippets)
    ]
    rows = [(item_id, *item) for item_id, item in enumerate(items)]
    docs = make_documents_df(spark, texts).repartition(3)
    benchmark = spark.createDataFrame(
        rows * 2, "item_id long, text string, answer string"
    )
    leaks_per_doc = collect_column(flag_contaminated(docs, benchmark, config), "leaks")
    return [[leak["item_id"] for leak in leaks] for leaks in leaks_per_doc]


def test_latent_space_matches_dense_svd(spark):
    topics = [random_words(40, topic) for topic in range(4)]
    texts = [
        " ".join(perturb_words(topics[seed % 4], 0.1, seed)[:32]) for seed in range(80)
    ]
    docs = (
        make_documents_df(spark, texts).repartition(3).withColumn("weight", F.lit(1.0))
    )
    idf = latent.compute_idf(docs)
    passages = latent.split_passages(pa.array(texts))
    space = latent.fit_latent_space(docs, passages.blocks, idf, rank=4, power_steps=2)

    terms = np.unique(passages.blocks)
    matrix = (passages.terms()[:, :, None] == terms).sum(axis=1) * idf[terms]
    norms = passages.norms(idf)[:, None]
    expected = np.linalg.svd(matrix / norms, compute_uv=False)[:4]
    assert np.linalg.norm(space.project(passages) / norms, axis=0) == pytest.approx(
        expected, 1e-3
    )


def test_high_weight_text_dominates_latent_space(spark):
    high_weight_text, low_weight_text = (
        " ".join(f"{prefix}{i}" for i in range(32)) for prefix in "ab"
    )
    other_texts = [random_prose(32, seed) for seed in range(40)]
    rows = [
        (high_weight_text, 1.0),
        *((text, 1e-5) for text in [low_weight_text, *other_texts] * 100),
    ]
    texts_df = spark.createDataFrame(rows, "text string, weight double")
    idf = latent.compute_idf(texts_df)
    passages = latent.split_passages(
        pa.array([high_weight_text, low_weight_text, *other_texts])
    )
    space = latent.fit_latent_space(texts_df, passages.blocks, idf, rank=1)
    assert abs(space.project(passages)[0, 0]) == pytest.approx(
        passages.norms(idf)[0], 1e-3
    )


def test_latent_space_is_fit_on_all_documents(spark, monkeypatch):
    original_fit = latent.fit_latent_space
    weights = {}

    def spy_fit(texts_df, *args, **kwargs):
        weights.update(texts_df.collect())
        return original_fit(texts_df, *args, **kwargs)

    monkeypatch.setattr(latent, "fit_latent_space", spy_fit)
    item = " ".join(random_words(30, "item"))
    texts = [f"{item} quoted", *(random_prose(20, seed) for seed in range(2_499))]
    benchmark = spark.createDataFrame(pa.table({"item_id": [0], "text": [item]}))
    flagged = flag_contaminated(make_documents_df(spark, texts), benchmark)
    assert weights == {item: 1.0} | dict.fromkeys(texts, 1 / 2_500)
    assert collect_column(flagged, "contaminated") == [True] + [False] * 2_499


@pytest.mark.parametrize("n_blocks", [0, 1, 500])
def test_sums_block_vectors_for_frequent_and_rare_terms(n_blocks):
    blocks = latent.split_passages(
        pa.array([random_prose(latent.BLOCK_WORDS * n_blocks, 0)])
    ).blocks
    terms = np.union1d(blocks, [0])
    block_vectors = (
        np.random.default_rng(0).integers(9, size=(len(blocks), 3)).astype(np.float32)
    )
    sums = np.zeros((len(terms), 3), np.float32)
    latent._add_to_terms(sums, np.searchsorted(terms, blocks), block_vectors)
    term_in_block = (blocks == terms[:, None, None]).any(axis=2) & (terms > 0)[:, None]
    assert np.array_equal(sums, term_in_block @ block_vectors)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(rank=32, block_bytes=20_000)]
)
def test_paraphrase_recall_against_brute_force(spark, search):
    items = [random_words(15 + i % 60, f"item {i}") for i in range(150)]
    paraphrases = [perturb_words(words, 0.25, seed) for seed, words in enumerate(items)]
    actual = leaked_items(
        spark, paraphrases, [(" ".join(words), None) for words in items], search
    )
    expected_ids = [
        item_id
        for item_id, words in enumerate(items)
        if brute_force.common_subsequence(words, paraphrases[item_id])
        >= 0.7 * len(words)
    ]
    assert (
        sum(item_id in actual[item_id] for item_id in expected_ids)
        >= 0.97 * len(expected_ids)
        > 100
    )
    assert all(
        set(leaked_ids) <= {item_id} for item_id, leaked_ids in enumerate(actual)
    )


def test_large_benchmark_is_searched_in_one_pass(spark, caplog):
    words = random_words(1_000_000, "suite")
    items = [words[start : start + 40] for start in range(0, len(words), 40)]
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    assert benchmark["text"].nbytes > 5_000_000
    source_ids = range(0, len(items), 100)
    paraphrases = [
        perturb_words(items[item_id], 0.25, item_id) for item_id in source_ids
    ]
    texts = [
        " ".join([random_prose(37 + seed, seed), *paraphrase])
        for seed, paraphrase in enumerate(paraphrases)
    ]

    with caplog.at_level(logging.INFO, "ledgerlake"):
        flagged = flag_contaminated(
            make_documents_df(spark, texts), spark.createDataFrame(benchmark)
        )
    ((n_probes, n_cells),) = re.findall(r"sought in (\d+) of (\d+) cells", caplog.text)
    detected = [
        item_id in [leak["item_id"] for leak in leaks]
        for item_id, paraphrase, leaks in zip(
            source_ids, paraphrases, collect_column(flagged, "leaks")
        )
        if brute_force.common_subsequence(items[item_id], paraphrase)
        >= 0.7 * len(items[item_id])
    ]
    print(
        f"{sum(detected)} of {len(detected)} paraphrases found in {n_probes} of {n_cells} cells"
    )
    assert sum(detected) >= 0.97 * len(detected) > 100
    assert int(n_probes) < int(n_cells)


@pytest.mark.parametrize("n_vectors", [0, 1, 5_000])
def test_cell_index_recall_against_brute_force(n_vectors):
    def search_pairs(index):
        return {
            pair for batch in index.search(query_vectors, 40) for pair in zip(*batch)
        }

    rng = np.random.default_rng(1)
    topics = rng.standard_normal((40, 32))
    vectors = topics[rng.integers(40, size=n_vectors)] + rng.normal(
        0, 0.5, (n_vectors, 32)
    )
    tuning_vectors, query_vectors = (
        vectors[:500] + rng.normal(0, 0.5, vectors[:500].shape) for _ in range(2)
    )
    exact_index = CellIndex.of(vectors)
    expected = set(zip(*np.nonzero(query_vectors @ vectors.T >= 40)))
    tuned_index = exact_index.tuned(
        tuning_vectors, np.arange(len(tuning_vectors)), recall=0.99, min_probes=2
    )
    assert (
        search_pairs(exact_index) == expected and search_pairs(tuned_index) <= expected
    )
    assert (
        len(search_pairs(tuned_index)) >= 0.95 * len(expected)
        and tuned_index.n_probes <= 4
    )


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = [word if pos % 5 < 3 else "other" for pos, word in enumerate(question)]
    quoted_uppercase = [f"“{word.upper()},”" for word in question]
    items = [
        (" ".join(question), "Forty two"),
        ("too short", None),
        (None, None),
        ("", ""),
    ]
    snippets = [
        [*paraphrase, "forty", "TWO!"],
        paraphrase,
        ["forty", "two", "too", "short"],
        quoted_uppercase,
    ]
    assert leaked_items(spark, snippets, items) == [[0], [], [1], [0]]


def test_short_item_requires_full_match_and_answer(spark):
    question = "Which river runs past old Kalomi town?"
    items = [
        (question, "The blue Vuze"),
        ("name three moons", None),
        ("Ze or Gur?", "Gur"),
    ]
    cases = {
        f"{question.upper()} It is the blue Vuze.": [0],
        f"The blue Vuze answers: {question}": [0],
        question: [],
        "Which river runs past new Kalomi town? The blue Vuze": [],
        "Name three moons!": [1],
        "name three small moons": [],
        "Ze or Gur?": [],
        "Ze or Gur? Gur.": [2],
    }
    assert leaked_items(spark, map(str.split, cases), items) == list(cases.values())


def test_items_with_only_common_words_are_skipped_and_logged(spark, caplog):
    question = "Which river runs past old Kalomi town?"
    items = [("the", None), ("of the", None), (question, None)]
    snippets = [["of", "the"] * 9, question.split()]
    assert leaked_items(spark, snippets, items) == [[], [2]]
    assert "too common to judge: [0, 1]" in caplog.text


def test_detects_item_without_spaces_inside_sentence(spark):
    snippets = [
        ["请问哪条河流经古城,答案是蓝河啊"],
        ["请问哪条河流经古城呢"],
        ["哪条河流经新城？蓝河"],
    ]
    assert leaked_items(spark, snippets, [("哪条河流经古城？", "蓝河")]) == [
        [0],
        [],
        [],
    ]


def test_flags_long_excerpt_of_long_item(spark):
    item = random_words(300, "long item")
    snippets = [item[100:116], item[100:112], item[::-1]]
    assert leaked_items(spark, snippets, [(" ".join(item), None)]) == [[0], [], []]


@pytest.mark.parametrize("items", [[], [("", None)]])
def test_empty_benchmark_flags_nothing(spark, items):
    assert leaked_items(spark, [["word"]], items) == [[]]


def test_sample_corpus_leaks_agree_with_shingle_overlap(
    spark, sample_folder, sample_texts
):
    actual = by_id(queries.document_contamination(spark, sample_folder))
    items = {
        row["item_id"]: brute_force.shingle_set(row["text"], 3)
        for row in read_rows(sample_folder, "benchmark")
    }
    for doc_id, text in sample_texts.items():
        doc_shingles = brute_force.shingle_set(
            text.translate(dict.fromkeys(b"!#*$%&|")), 3
        )
        overlap = {
            item_id: len(doc_shingles & shingles) / len(shingles)
            for item_id, shingles in items.items()
        }
        required, allowed = (
            {item_id for item_id in items if overlap[item_id] >= cutoff}
            for cutoff in (0.5, 0.1)
        )
        assert required <= set(actual[doc_id]["leaked_items"]) <= allowed
    assert any(row["contaminated"] for row in actual.values())

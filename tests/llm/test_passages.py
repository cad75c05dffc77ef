"""Passage deduplication removes all exact duplicates, detects near-duplicates, and preserves other text."""

import random
import re
from itertools import pairwise, product

import pyarrow as pa
import pytest

from ledgerlake.llm import chaining, queries
from ledgerlake.llm import passages as passages_module
from ledgerlake.llm import words as words_module
from ledgerlake.llm.chaining import (
    GAP_COST,
    Match,
    align_chains,
    chain_anchors,
    find_anchors,
)
from ledgerlake.llm.passages import PassageSearchConfig, find_passages, remove_passages
from ledgerlake.llm.words import batch_lcs_lengths, split_words
from tests.llm import brute_force
from tests.llm.support import (
    by_id,
    collect_column,
    make_documents_df,
    perturb_words,
    random_words,
)
from tests.support import collect_rows

PASSAGE = random_words(120, "passage")


def surround_with_unique_words(words, seed):
    """Build a text that wraps `words` in a prefix and suffix unique to `seed`."""
    prefix, suffix = ([f"é{side}{seed}x{i}" for i in range(30)] for side in "ba")
    return " ".join([*prefix, *words, *suffix])


def replace_words(words, positions):
    return [
        f"not{word}" if position in positions else word
        for position, word in enumerate(words)
    ]


def deduplicate_passages(spark, texts):
    docs_df = make_documents_df(spark, texts)
    return remove_passages(docs_df, find_passages(docs_df))


def assert_exact_duplicates_removed(rows_by_id, texts):
    duplicate_positions = brute_force.find_repeated_word_positions(texts, 50)
    assert duplicate_positions
    for doc_id, positions in duplicate_positions.items():
        starts = [word.start() for word in re.finditer(r"[^ \t-\r]+", texts[doc_id])]
        spans = [
            range(span["start"], span["end"]) for span in rows_by_id[doc_id]["passages"]
        ]
        assert all(
            any(starts[position] in span for span in spans) for position in positions
        )


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_highest_score(seed):
    def gap_cost(left, right):
        gaps = right.start - left.end, right.source_start - left.source_end
        return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")

    rng = random.Random(seed)
    anchors = []
    best_scores = {}
    for start in sorted(rng.sample(range(200), 40)):
        source_start = rng.randrange(200)
        length = rng.randint(3, 15)
        anchors.append(
            anchor := Match(
                start, start + length, source_start, source_start + length, length
            )
        )
        best_scores[anchor] = length + max(
            [0, *(best_scores[prev] - gap_cost(prev, anchor) for prev in best_scores)]
        )
    chains = list(chain_anchors(anchors))
    score = sum(match.n_matched for match in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == max(best_scores.values())
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_batch_lcs_lengths_match_brute_force():
    rng = random.Random(0)
    sequences = [b""] + [
        bytes(rng.choices(b"\0ab\xff", k=rng.randrange(200))) for _ in range(60)
    ]
    lengths = batch_lcs_lengths(pa.array(sequences), pa.array(sequences[::-1]))
    assert lengths.tolist() == list(
        map(brute_force.common_subsequence, sequences, sequences[::-1])
    )


def test_removes_only_duplicates_of_at_least_fifty_words(spark):
    shared = [PASSAGE, [word.upper() for word in PASSAGE[:50]], PASSAGE[60:109]]
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(shared)
    ]
    result_df = deduplicate_passages(spark, [*texts, texts[0], "", None])
    assert collect_column(result_df, "unique_text") == [
        texts[0],
        surround_with_unique_words([""], 1),
        texts[2],
        "",
        "",
        None,
    ]
    assert collect_column(result_df, "shares_passage") == [
        True,
        True,
        False,
        True,
        False,
        False,
    ]


def test_preserves_text_between_duplicate_passages(spark):
    unique_words = random_words(25, "own")
    texts = [" ".join(PASSAGE), " ".join([*PASSAGE[:60], *unique_words, *PASSAGE[60:]])]
    assert (
        collect_column(deduplicate_passages(spark, texts), "unique_text")[1].split()
        == unique_words
    )


def test_aligns_near_duplicates_of_frequent_passage(spark, like_a_cluster):
    texts = [
        surround_with_unique_words(
            perturb_words(PASSAGE, 0.05 if seed else 0, seed), seed
        )
        for seed in range(200)
    ]
    passages = collect_rows(
        find_passages(make_documents_df(spark, texts).repartition(4))
    )
    assert len({row["key"]["id"] for row in passages if row["n_words"] >= 100}) >= 195
    assert len(passages) < 3 * len(texts)
    for row in passages:
        target_words = texts[row["key"]["id"]][row["start"] : row["end"]].split()
        source_words = texts[row["source_key"]["id"]][
            row["source_start"] : row["source_end"]
        ].split()
        assert len(target_words) == row["n_words"] and not any(
            word.startswith("é") for word in target_words
        )
        assert (
            0.8 * len(target_words)
            <= row["n_matched"]
            <= brute_force.common_subsequence(target_words, source_words)
        )


def test_finds_short_passages_down_to_min_identity(spark):
    # The passages and edits are synthetic.
    rng, texts, ids_by_case = random.Random(0), [], {}
    for n_words, edit_percent, _ in product((50, 60, 80), (10, 15, 20), range(40)):
        words = random_words(n_words, len(texts))
        edit_positions = rng.sample(
            range(2, n_words - 2), n_words * edit_percent // 100
        )
        ids_by_case.setdefault((n_words, edit_percent), set()).add(len(texts) + 1)
        texts += [
            surround_with_unique_words(words, len(texts)),
            surround_with_unique_words(
                replace_words(words, edit_positions), len(texts) + 1
            ),
        ]
    detected_ids = {
        row["key"]["id"]
        for row in collect_rows(find_passages(make_documents_df(spark, texts)))
    }
    assert detected_ids <= set().union(*ids_by_case.values())
    assert {
        case: len(ids & detected_ids)
        for case, ids in ids_by_case.items()
        if len(ids & detected_ids) < 38
    } == {}


@pytest.mark.parametrize("n_words", [50, 60, 90, 120])
@pytest.mark.parametrize("edits", ["scattered", "burst", "inserted"])
def test_aligns_at_min_identity_for_each_edit_pattern(n_words, edits):
    # The passages and edits are synthetic.
    rng = random.Random(n_words)
    n_edits = n_words // 5
    n_aligned = 0
    for seed in range(100):
        words, edit_start = random_words(n_words, seed), rng.randrange(
            1, n_words - n_edits
        )
        edited_words = {
            "scattered": replace_words(
                words, rng.sample(range(1, n_words - 1), n_edits)
            ),
            "burst": replace_words(words, range(edit_start, edit_start + n_edits)),
            "inserted": [*words[:edit_start], *["new"] * n_edits, *words[edit_start:]],
        }[edits]
        target, source = (
            split_words(pa.array([surround_with_unique_words(*args)]))
            for args in ((edited_words, 1), (words, 0))
        )
        anchors = find_anchors(target.grams(4)[:-3], source.grams(4)[:-3], 4)
        n_aligned += any(
            align_chains(
                target.hashes.tolist(), source.hashes.tolist(), anchors, 50, 0.8
            )
        )
    assert n_aligned >= 95


def test_finds_near_duplicate_with_only_short_exact_matches(spark):
    # The passages and edits are synthetic.
    even, uneven = PASSAGE[:50], PASSAGE[60:111]
    shared = [
        even,
        replace_words(even, range(2, 50, 5)),
        uneven,
        replace_words(uneven, range(3, 40, 4)),
    ]
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(shared)
    ]
    unique_texts = collect_column(deduplicate_passages(spark, texts), "unique_text")
    assert unique_texts == [
        texts[0],
        surround_with_unique_words([""], 1),
        texts[2],
        surround_with_unique_words([""], 3),
    ]


def test_finds_passages_across_section_boundaries(spark):
    book = [f"{word}é" for word in random_words(1_000, "book")]
    excerpts = [book, book, *(book[start : start + 50] for start in range(0, 950, 37))]
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(excerpts)
    ]
    docs_df = make_documents_df(spark, texts)
    passages_df = find_passages(docs_df, PassageSearchConfig(section_words=64))
    for row in collect_rows(passages_df):
        passage_text = texts[row["key"]["id"]][row["start"] : row["end"]]
        assert (
            passage_text == texts[0][row["source_start"] : row["source_end"]]
            and row["n_words"] <= 164
        )
    unique_texts = collect_column(remove_passages(docs_df, passages_df), "unique_text")
    assert unique_texts[1:] == [
        surround_with_unique_words([""], seed) for seed in range(1, len(texts))
    ]


def test_finds_exact_duplicate_when_fragments_appear_first(spark):
    shared = [PASSAGE[start : start + 40] for start in range(0, 120, 10)] + [
        PASSAGE
    ] * 2
    shared += [["again"] * length for length in (20, 60, 170)]
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(shared)
    ]
    rows_by_id = by_id(deduplicate_passages(spark, texts))
    assert_exact_duplicates_removed(rows_by_id, dict(enumerate(texts)))
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row["passages"]) == [
        13,
        16,
    ]


def test_finds_near_duplicate_when_fragments_and_shuffled_copies_appear_first(spark):
    # The fragments, shuffled documents and edits are synthetic.
    fragments = [PASSAGE[start : start + 40] for start in range(0, 120, 10)]
    chunks = [PASSAGE[start : start + 12] for start in range(0, 120, 4)]
    shuffled_docs = [
        sum(random.Random(seed).sample(chunks, 30), []) for seed in range(10)
    ]
    shared = [
        *fragments,
        *shuffled_docs,
        PASSAGE,
        *fragments,
        replace_words(PASSAGE, (20, 60, 100)),
    ]
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(shared)
    ]
    last_row = by_id(deduplicate_passages(spark, texts))[len(texts) - 1]
    assert last_row["unique_text"] == surround_with_unique_words([""], len(texts) - 1)
    assert shared.index(PASSAGE) in [
        span["source_doc_id"] for span in last_row["passages"]
    ]


def test_repeated_word_links_each_later_document_pair_at_most_once(spark, monkeypatch):
    # The repetitive texts are synthetic.
    n_texts = 12
    link_counts = []
    original_sites = passages_module._sites
    runs = [["again"] * 30 + [f"own{i}"] * 30 for i in range(n_texts)]
    texts = [" ".join(words) for words in [*(run[26:34] for run in runs), *runs]]

    def sites_spy(links_df, config):
        link_counts.append(links_df.count())
        return original_sites(links_df, config)

    monkeypatch.setattr(passages_module, "_sites", sites_spy)
    assert collect_column(deduplicate_passages(spark, texts), "unique_text") == texts
    assert 0 < sum(link_counts[1:]) <= n_texts * (n_texts - 1) / 2


def test_second_pass_pairs_are_filtered_once_and_aligned_at_default_parallelism(
    spark, monkeypatch
):
    # The fragments and edits are synthetic.
    fragments = [PASSAGE[start : start + 40] for start in range(0, 120, 10)]
    shared = [*fragments, PASSAGE, replace_words(PASSAGE, (20, 60, 100))]
    pass_stats = []
    original_align = passages_module._aligned

    def align_spy(texts_df, pairs_df, *args):
        aligned_df = original_align(texts_df, pairs_df, *args)
        input_dirs = {path.rpartition("/")[0] for path in pairs_df.inputFiles()}
        pass_stats.append((len(input_dirs), aligned_df.rdd.getNumPartitions()))
        return aligned_df

    monkeypatch.setattr(passages_module, "_aligned", align_spy)
    texts = [
        surround_with_unique_words(words, seed) for seed, words in enumerate(shared)
    ]
    assert collect_column(deduplicate_passages(spark, texts), "unique_text")[
        -1
    ] == surround_with_unique_words([""], len(texts) - 1)
    assert pass_stats[1:] == [(1, spark.sparkContext.defaultParallelism)]


def test_pruning_searches_across_edit_bursts_preserves_alignments(monkeypatch):
    # The texts are synthetic: random sequences over a small vocabulary.
    rng = random.Random(0)
    cases = []
    search_calls = []
    original_furthest = chaining._furthest
    for n_shared in [*range(20, 50)] * 10:
        shared = [*range(100, 100 + n_shared)]
        flanks = [rng.choices(range(30), k=60) for _ in range(4)]
        anchor = Match(60, 60 + n_shared, 60, 60 + n_shared, n_shared)
        cases.append(
            (flanks[0] + shared + flanks[1], flanks[2] + shared + flanks[3], [anchor])
        )
    monkeypatch.setattr(
        chaining,
        "_furthest",
        lambda *args: search_calls.append(args) or original_furthest(*args),
    )
    alignments = [list(align_chains(*case, 50, 0.8)) for case in cases]
    n_calls_with_pruning = len(search_calls)
    search_calls.clear()
    monkeypatch.setattr(chaining, "_most_matched", lambda *_: None)
    assert any(alignments) and alignments == [
        list(align_chains(*case, 50, 0.8)) for case in cases
    ]
    assert n_calls_with_pruning < 0.7 * len(search_calls)


@pytest.mark.parametrize("length", [17, 50])
def test_long_ngram_hashes_match_rolling_hashes(length, monkeypatch):
    words = split_words(pa.array([" ".join(PASSAGE), "", None, " ".join(PASSAGE[:20])]))
    summed_hashes = words.grams(length)
    monkeypatch.setattr(words_module, "_MAX_ROLLED_WORDS", length)
    assert summed_hashes.tolist() == words.grams(length).tolist()


def test_links_seeds_in_batches_without_losing_matches(spark, monkeypatch):
    shared = [
        PASSAGE,
        replace_words(PASSAGE, range(4, 116, 5)),
        ["again"] * 60,
        ["again"] * 60,
    ]
    texts = [
        surround_with_unique_words(words, seed)
        for seed, words in enumerate([*shared, *[PASSAGE] * 3])
    ]
    link_counts = []
    original_materialize = passages_module.materialize_sized

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if {"place", "source_place"} <= set(materialized_df.columns):
            link_counts.append(materialized_df.filter("seed is null").count())
        return materialized_df

    monkeypatch.setattr(passages_module, "materialize_sized", materialize_spy)
    monkeypatch.setattr(passages_module, "_SEEDS_PER_BUCKET", 50)
    unique_texts = collect_column(deduplicate_passages(spark, texts), "unique_text")
    assert unique_texts == [
        texts[i] if i in (0, 2) else surround_with_unique_words([""], i)
        for i in range(len(texts))
    ]
    assert max(link_counts) < 0.7 * sum(link_counts)


def test_deduplicates_sample_corpus(spark, sample_folder, sample_texts):
    rows_by_id = by_id(queries.document_passages(spark, sample_folder))
    assert_exact_duplicates_removed(rows_by_id, sample_texts)
    for doc_id in (
        sample_texts.keys()
        - brute_force.find_repeated_word_positions(sample_texts, 8).keys()
    ):
        assert rows_by_id[doc_id]["unique_text"] == sample_texts[doc_id]

"""Phrase counts and collocations match a Counter-based reference regardless of partitioning."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hat_trie, phrase_counts, queries
from ledgerlake.llm.collocations import mine_collocations, score_phrases
from ledgerlake.llm.phrase_counts import PhraseCountConfig, count_phrases
from tests.llm.support import (
    make_documents_df,
    make_documents_table,
    random_words,
    random_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows

LOW_MEMORY_CONFIG = PhraseCountConfig(
    container_size=16, trie_size=2_000, partition_bytes=20_000, min_split_size=4
)


def reference_counts(rows):
    counts = defaultdict(Counter)
    for row in rows:
        lowered = (row["text"] or "").encode().lower().decode()
        lang_counts = counts["und" if row["lang"] is None else row["lang"]]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", segment)
            lang_counts[()] += len(words)
            for length in (1, 2, 3):
                lang_counts.update(zip(*[words[offset:] for offset in range(length)]))
    return counts


def reference_collocations(rows, min_count=10, n_best=2_000):
    for lang, freq in reference_counts(rows).items():
        candidates = {
            gram for gram, count in freq.items() if len(gram) > 1 and count >= min_count
        }
        trigrams = [gram for gram in candidates if len(gram) == 3]
        nested = {
            bigram
            for gram in trigrams
            for bigram in (gram[:2], gram[1:])
            if 2 * freq[gram] >= freq[bigram]
        }
        scored = []
        for words in candidates - nested:
            a, splits = freq[words], [
                (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * a * a // (split[0] * split[1])
            )
            stats = dict(
                a=a, l=left, r=right, n=freq[()], score=10**6 * a * a // (left * right)
            )
            scored.append(dict(lang=lang, phrase=" ".join(words), **stats))
        scored.sort(key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
        yield from (row | {"rank": rank} for rank, row in enumerate(scored[:n_best], 1))


def test_sample_corpus_matches_reference(spark, sample_folder):
    result = queries.language_collocations(spark, sample_folder)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_same_rows(
        collect_rows(result),
        reference_collocations(read_rows(sample_folder, "documents")),
    )


def test_hat_trie_splits_or_bursts_full_containers():
    rng = np.random.default_rng(1)
    trie = hat_trie.Node(container_size=32)
    expected = Counter()
    for _ in range(20):
        windows = hat_trie.pack_windows(*rng.zipf(1.3, (3, 500)) % 5_000)
        trie.add(*np.unique(windows, return_counts=True))
        expected.update(windows.tolist())

    def walk_containers(node):
        for child in node.children:
            is_node = isinstance(child, hat_trie.Node)
            yield from walk_containers(child) if is_node else [(node.depth, child.size)]

    depths, sizes = zip(*walk_containers(trie))
    assert set(depths) == {0, 1, 2} and max(sizes) <= 32 and trie.size == len(expected)
    assert dict(zip(*[values.tolist() for values in trie.entries()])) == expected


@pytest.mark.parametrize("min_count", [1, 3])
def test_counts_are_exact_with_spills_and_split_prefixes(spark, min_count):
    skewed_texts = [
        " ".join(f"Of the {word}" for word in random_words(400, seed))
        for seed in range(4)
    ]
    regular_texts = [
        f"of the {word}. {random_prose(90, word)}" for word in random_words(100, 0)
    ]
    rows = [
        dict(text=text, lang="ab"[i % 2])
        for i, text in enumerate(skewed_texts + regular_texts)
    ]
    expected = [
        dict(lang=lang, n_words=len(words), phrase=" ".join(words), count=count)
        for lang, counts in reference_counts(rows).items()
        for words, count in counts.items()
        if count >= min_count
    ]
    counts_df = count_phrases(
        make_documents_df(spark, rows).repartition(6), min_count, LOW_MEMORY_CONFIG
    )
    assert_same_rows(collect_rows(counts_df), expected)


def test_hot_prefix_is_balanced_across_partitions():
    texts = make_documents_table([" ".join(f"of the w{i}." for i in range(4_000))])
    (runs,) = phrase_counts._count_and_spill(
        PhraseCountConfig(), 8, iter(texts.to_batches())
    )
    sizes = [
        len(phrase_counts._Run.from_bytes(run).counts)
        for run in runs["run"].to_pylist()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_handles_edge_case_rows_ties_and_long_text(spark):
    # Synthetic words, with characters chosen to sort differently in UTF-8 and UTF-16.
    tied_text = "￮ x, 😀 y; É b\tC!\vz\x01 z\x02?z z\x03\r" * 3
    rows = [
        *[dict(doc_id=1, text=tied_text, lang=None)] * 2,
        dict(doc_id=None, text=tied_text, lang="und"),
        dict(text="a a a a a " * 120_000 + "last words: " * 3, lang="long"),
        *[dict(text=text, lang="bare") for text in (None, "", " .\n", "one")],
    ]
    conflicting_columns = dict.fromkeys(
        ["phrase", "a", "rank", "count", "partition"], F.lit("mine")
    )
    result = mine_collocations(
        make_documents_df(spark, rows).withColumns(conflicting_columns),
        min_count=3,
        n_best=4,
    )
    assert_same_rows(
        collect_rows(result), reference_collocations(rows, min_count=3, n_best=4)
    )
    empty_result = mine_collocations(make_documents_df(spark, []))
    assert empty_result.columns == result.columns and empty_result.isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**14
    left = 6 * 10**14 + 1
    right = 6 * 10**14
    counts_df = spark.createDataFrame(
        [("xx", 1, "p", left), ("xx", 1, "q", right), ("xx", 2, "p q", a)],
        "lang string, n_words int, phrase string, count long",
    )
    assert score_phrases(counts_df, nested_percent=50).first()["score"] == 249_999

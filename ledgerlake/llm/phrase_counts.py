"""Exact unigram, bigram and trigram counts for a corpus, computed with HAT-tries.

Each task counts the window starting at every word in a trie (see `hat_trie`), so a bigram's count
is the sum over its subtree. When the trie is full, the entire subtree of each two-word prefix is
spilled to that prefix's partition as part of a lexicographically sorted run. Each run carries its
own dictionary, so tasks share no vocabulary and word ids cannot collide. Each partition merges its
runs and filters out rare phrases, the vast majority, before they are materialized as rows.

A skewed prefix that would fill a partition by itself is distributed round-robin over all partitions
and flagged as split. Its counts are then partial, so all are kept for a final aggregation to sum.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    to_list_array,
    sliced,
    to_utf8_buffers,
)
from ledgerlake.llm.hat_trie import (
    END,
    ID_BITS,
    WINDOW_WORDS,
    Node,
    pack_windows,
    word_at,
)
from ledgerlake.llm.words import mix64, split_words

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a clause delimiter. Words also end at spaces and tabs.
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = _CLAUSE_DELIMITERS + b" \t"

_WORDS_PER_BATCH = 1 << 19
_RUN_SCHEMA = "lang string, partition long, run binary"
_COUNT_SCHEMA = "lang string, n_words int, phrase string, count long"


@dataclass(frozen=True)
class PhraseCountConfig:
    """Memory and partitioning settings. These do not affect the resulting counts.

    Attributes:
        container_size: Maximum windows in a hash container before it splits or bursts.
        trie_size: Maximum windows across a task's tries before it spills.
        partition_bytes: Bytes of input text per prefix partition.
        min_split_size: Subtrees with fewer windows than this are never split.
    """

    container_size: int = 1 << 15
    trie_size: int = 800_000
    partition_bytes: int = 8 << 20
    min_split_size: int = 256


def count_phrases(
    docs: DataFrame, min_count: int, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return each `phrase` of one to three words occurring at least `min_count` times in a `lang`.

    Rows also include `n_words` and `count`, which counts overlapping occurrences. The empty phrase
    holds its language's total word count. ASCII letters are lowercased, and phrases never cross a
    line break or any of `.,;:!?`. A null language becomes `und`, null text is treated as empty,
    and duplicate rows are all counted.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), "text").filter(F.isnotnull("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_bytes // counting.partition_bytes + 1, parallelism)

    runs = texts.mapInArrow(
        partial(_count_and_spill, counting, n_partitions), _RUN_SCHEMA
    )
    by_prefix = runs.repartition(n_partitions, "lang", "partition").groupBy(
        "lang", "partition"
    )
    merged = by_prefix.applyInArrow(
        lambda group: _merge_partition_runs(group, min_count), _COUNT_SCHEMA
    )
    totals = merged.groupBy("lang", "n_words", "phrase").agg(
        F.sum("count").alias("count")
    )
    return totals.filter(F.col("count") >= min_count)


class _Run(NamedTuple):
    """A sorted run of windows. `ids` has one row per window position, indexing the sorted `words`.

    A single-word window holds that word's total count.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray
    is_split: np.ndarray

    def part(self, indices: np.ndarray) -> "_Run":
        """Select the windows at `indices`, pruning the dictionary to their words and `END`."""
        used_ids, ids = np.unique(
            np.append(self.ids[:, indices], END), return_inverse=True
        )
        ids = (
            ids[:-1].reshape(WINDOW_WORDS, -1).astype(np.min_scalar_type(len(used_ids)))
        )
        return _Run(
            self.words.take(used_ids), ids, self.counts[indices], self.is_split[indices]
        )

    def to_bytes(self) -> bytes:
        arrays = self.words, self.ids.ravel(), self.counts, self.is_split
        batch = pa.record_batch(
            [to_list_array(arr, [0, len(arr)]) for arr in arrays], list(self._fields)
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        options.use_threads = False
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Run":
        reader = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        words, *numeric_arrays = (
            column.flatten() for column in reader.read_next_batch().columns
        )
        ids, counts, is_split = (
            arr.to_numpy(zero_copy_only=False) for arr in numeric_arrays
        )
        return cls(words, ids.reshape(WINDOW_WORDS, -1), counts, is_split)


class _NgramBuffer:
    """Window counts and the word dictionary for one language, accumulated since the last spill."""

    def __init__(self, counting: PhraseCountConfig):
        self._counting = counting
        self._words = pa.array([""], pa.large_string())
        self.trie = Node(counting.container_size)

    @property
    def has_spare_ids(self) -> bool:
        return len(self._words) + _WORDS_PER_BATCH + WINDOW_WORDS <= 1 << ID_BITS

    def add(self, words: pa.Array, clause_ids: np.ndarray) -> None:
        """Count the windows that start within the first `_WORDS_PER_BATCH` words."""
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = np.full((WINDOW_WORDS, len(words)), END)
        ids[0], self._words = encoded.indices[len(self._words) :], encoded.dictionary
        for offset in range(1, WINDOW_WORDS):
            ids[offset, :-offset] = np.where(
                clause_ids[offset:] == clause_ids[:-offset], ids[0, offset:], END
            )
        self.trie.add(
            *np.unique(pack_windows(*ids[:, :_WORDS_PER_BATCH]), return_counts=True)
        )

    def spill(self, n_partitions: int) -> Iterator[tuple[int, _Run]]:
        """Hash-partition the windows by prefix and yield `(partition id, run)` pairs."""
        words, ids, counts = self._sorted_windows()
        hashes = np.append(np.uint64(0), split_words(words, _WORD_DELIMITERS).hashes)
        base_partitions = (
            mix64(mix64(hashes)[ids[0]] + hashes[ids[1]]) % np.uint64(n_partitions)
        ).astype(int)

        starts = _run_starts(pack_windows(ids[0], ids[1], END))
        sizes = np.diff(starts, append=len(counts))
        skew_threshold = max(len(counts) // n_partitions, self._counting.min_split_size)
        is_split = np.repeat(sizes > skew_threshold, sizes)
        # The first window gets salt 0, so the base partition always sees that the prefix is split.
        salts = (np.arange(len(counts)) - np.repeat(starts, sizes)) * is_split
        partition_ids = ((base_partitions + salts) % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )

        full_run = _Run(words, ids, counts, is_split)
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(order, _run_starts(partition_ids[order])[1:]):
            yield int(partition_ids[indices[0]]), full_run.part(indices)

    def _sorted_windows(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, ranks = _build_sorted_dictionary(self._words)
        windows, counts = self.trie.entries()
        ids = [ranks[word_at(windows, depth)] for depth in range(WINDOW_WORDS)]
        totals = np.zeros(len(words), np.int64)
        np.add.at(totals, ids[0], counts)
        unigrams = np.flatnonzero(totals)
        is_multiword = ids[1] != END
        windows = np.concatenate(
            [pack_windows(unigrams, END, END), pack_windows(*ids)[is_multiword]]
        )
        counts = np.concatenate([totals[unigrams], counts[is_multiword]])
        order = np.argsort(windows)
        return (
            words,
            word_at(windows[order], np.arange(WINDOW_WORDS)[:, None]),
            counts[order],
        )


def _count_and_spill(
    counting: PhraseCountConfig, n_partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, _NgramBuffer] = defaultdict(partial(_NgramBuffer, counting))

    def spill(lang: str) -> pa.RecordBatch:
        runs = {
            partition_id: run.to_bytes()
            for partition_id, run in buffers.pop(lang).spill(n_partitions)
        }
        columns = {
            "lang": [lang] * len(runs),
            "partition": list(runs),
            "run": list(runs.values()),
        }
        return pa.record_batch(columns)

    for batch in sliced(batches, 4 * SLICE_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            words, clause_ids = _tokenize_with_clause_ids(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for start in range(0, len(words), _WORDS_PER_BATCH):
                chunk = slice(start, start + _WORDS_PER_BATCH + WINDOW_WORDS - 1)
                buffers[lang].add(words[chunk], clause_ids[chunk])
                if not buffers[lang].has_spare_ids:
                    yield spill(lang)
                while (
                    sum(buffer.trie.size for buffer in buffers.values())
                    > counting.trie_size
                ):
                    yield spill(
                        max(buffers, key=lambda language: buffers[language].trie.size)
                    )
    yield from map(spill, list(buffers))


def _tokenize_with_clause_ids(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return all words along with the clause id of each."""
    data, text_bounds = to_utf8_buffers(pc.ascii_lower(texts))
    is_delimiter = np.isin(np.arange(256), list(_WORD_DELIMITERS))[data]
    delimiter_idx = np.flatnonzero(is_delimiter)
    # Offsets exclude delimiter bytes, so words are contiguous in the output buffer.
    word_breaks = delimiter_idx - np.arange(len(delimiter_idx))
    text_starts = text_bounds - np.searchsorted(delimiter_idx, text_bounds)
    offsets = np.sort(np.concatenate([word_breaks, text_starts]), kind="stable")
    offsets = offsets[_run_starts(offsets)]
    buffers = pa.py_buffer(offsets), pa.py_buffer(data[~is_delimiter])
    is_clause_start = np.zeros(len(offsets), bool)
    for starts in (
        word_breaks[np.isin(data[delimiter_idx], list(_CLAUSE_DELIMITERS))],
        text_starts,
    ):
        is_clause_start[np.searchsorted(offsets, starts)] = True
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers), np.cumsum(
        is_clause_start[:-1]
    )


def _merge_partition_runs(group: pa.Table, min_count: int) -> pa.Table:
    """Merge one partition's runs, keeping counts that reach `min_count` or are only partial."""
    runs = [_Run.from_bytes(data) for data in group["run"].to_pylist()]
    words, ranks = _build_sorted_dictionary(
        pa.concat_arrays([run.words for run in runs])
    )
    offsets = sizes_to_offsets([len(run.words) for run in runs])
    ids = np.hstack([ranks[offset:][run.ids] for offset, run in zip(offsets, runs)])
    counts = np.concatenate([run.counts for run in runs])
    is_split = np.concatenate([run.is_split for run in runs])

    def build_table(n_words: int, indices: np.ndarray, sums: np.ndarray) -> pa.Table:
        tokens = [
            words.take(ids[depth, indices]).cast(pa.string())
            for depth in range(n_words)
        ]
        columns = {
            "lang": pa.repeat(group["lang"][0], len(sums)),
            "n_words": np.full(len(sums), n_words, np.int32),
            "phrase": pc.binary_join_element_wise(*tokens, " ") if tokens else [""],
            "count": sums,
        }
        return pa.table(columns)

    # Remapping ids to ranks keeps each run sorted, so the stable sort only has to merge the runs.
    order, prefixes = np.arange(len(counts)), ids[0]
    tables = [build_table(0, order, counts[ids[1] == END].sum(keepdims=True))]
    for depth in range(1, WINDOW_WORDS):
        keys = prefixes * len(words) + ids[depth, order]
        merge_order = np.argsort(keys, kind="stable")
        order = order[merge_order]
        starts = _run_starts(keys[merge_order])
        sums, first_idx = np.add.reduceat(counts[order], starts), order[starts]
        is_partial = np.logical_or.reduceat(is_split[order], starts)
        keep = (sums >= min_count) | is_partial
        is_full_length = ids[depth, first_idx] != END
        tables.append(
            build_table(
                depth + 1, first_idx[keep & is_full_length], sums[keep & is_full_length]
            )
        )
        if depth == 1:
            tables.append(
                build_table(
                    1, first_idx[keep & ~is_full_length], sums[keep & ~is_full_length]
                )
            )
        prefixes = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
        is_split[order] = is_partial[prefixes]
    return pa.concat_tables(tables)


def _build_sorted_dictionary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in byte order, and each input word's index in that dictionary."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))

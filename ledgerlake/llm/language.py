"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is predicted from the longest matching context in
the tree; if it never followed that context, an escape is coded and the model backs off to the next
shorter one. Escape probabilities use method C (Moffat, 1990) with full exclusion. Counts are frozen
during scoring, and the predicted language is the one with the shortest code for the whole text.

An n-gram is a byte and its preceding context, packed into an integer with the latest byte least
significant. In the tree, a leading sentinel bit encodes its length.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import (
    segment_sums,
    to_struct_array,
    make_text_udf,
    text_slices,
    to_utf8_buffers,
)
from ledgerlake.llm.documents import with_struct_fields
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.runtime import materialize_sized

UNDETERMINED = "und"

_PADDING_BYTE = 0xFF
_MAX_ORDER = 6
_OVERSAMPLING_FACTOR = 2
_SLICE_BYTES = 2 << 20


class ContextTree:
    """Next-byte counts for each context in one language.

    Every array has a trailing 0, so looking up a missing n-gram or context (index -1) returns 0.
    """

    def __init__(self, ngrams: np.ndarray, depths: np.ndarray, counts: np.ndarray):
        context_idx, contexts = pd.factorize(ngrams >> 8)
        self.grams = pd.Index(ngrams)
        self.contexts = pd.Index(contexts)
        self.counts = np.append(counts, 0)
        parent_counts = self.counts[
            self.grams.get_indexer(_truncate_ngrams(ngrams, depths - 1))
        ]
        self.n_bytes, self.n_distinct, self.n_bytes_in_parent = (
            np.bincount(context_idx, weights, len(contexts) + 1)
            for weights in (counts, None, parent_counts)
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_bytes = excluded_distinct = np.zeros(len(ngrams))
        for depth in range(order, -1, -1):
            truncated = _truncate_ngrams(ngrams[pending], depth)
            context_idx = self.contexts.get_indexer(truncated >> 8)
            count = self.counts[self.grams.get_indexer(truncated)]
            # If exclusion leaves no byte to predict, the escape has probability 1 and costs 0 bits.
            escape_count = np.maximum(
                self.n_distinct[context_idx] - excluded_distinct, 1
            )
            total = self.n_bytes[context_idx] - excluded_bytes + escape_count
            bits[pending] += np.log2(total / np.where(count > 0, count, escape_count))

            pending = pending[count == 0]
            context_idx = context_idx[count == 0]
            excluded_bytes = self.n_bytes_in_parent[context_idx]
            excluded_distinct = self.n_distinct[context_idx]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


class LanguageModel(NamedTuple):
    """One context tree per language, in alphabetical order, and the maximum context length."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        bits = (
            tree.code_lengths(unique_ngrams, self.order) for tree in self.trees.values()
        )
        return np.column_stack(
            [segment_sums(ngram_bits[inverse], offsets) for ngram_bits in bits]
        )


def train_language_model(
    examples_df: DataFrame, order: int = 4, max_examples: int = 5_000
) -> LanguageModel:
    """Train a PPM model by counting the byte contexts in `text` for each `lang`.

    Each language uses at most `max_examples` distinct texts, those with the smallest hashes. Texts
    are not truncated and contexts are not pruned. Rows with a null text or language are ignored,
    and texts are deduplicated within each language.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}.")
    labelled_df = examples_df.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts_df = _sample_examples(labelled_df, max_examples).mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, n long"
    )
    max_order_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    sentinel_bits = [1 << 8 * (depth + 1) for depth in range(order + 1)]
    suffixes = F.array(
        *[F.col("gram") % sentinel + sentinel for sentinel in sentinel_bits]
    )
    ngrams_df = max_order_df.select(
        "lang", "n", F.posexplode(suffixes).alias("depth", "gram")
    )
    ngrams_df = ngrams_df.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
    trees = {
        lang: ContextTree(
            *(rows[name].to_numpy(np.int64) for name in ("gram", "depth", "n"))
        )
        for lang, rows in ngrams_df.toArrow().to_pandas().groupby("lang")
    }
    return LanguageModel(trees, order)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and the text's `code_bits` in that language.

    Ties are broken alphabetically. Texts that are null or contain no letters get `und` with score 0
    and a null code length, as do all texts if the model has no languages.
    """
    languages = pa.array([*model.trees, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = has_letter & bool(model.trees)
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=languages.take(
                np.where(is_identifiable, bits.argmin(axis=1), len(model.trees))
            ),
            score=is_identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            code_bits=pa.array(min_bits, mask=~is_identifiable),
        )

    schema = "lang_pred string, score double, code_bits double"
    return with_struct_fields(
        docs_df, make_text_udf(predict_batch, schema, _SLICE_BYTES)("text")
    )


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample training texts per language, prefiltering by hash to keep the shuffle small."""
    lang_counts = labelled_df.groupBy("lang").count().collect()
    if not lang_counts:
        return labelled_df
    n_rows = F.create_map(*[F.lit(value) for row in lang_counts for value in row])[
        F.col("lang")
    ]
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    is_candidate = (
        F.col("draw") / 2.0**64 + 0.5
    ) * n_rows <= _OVERSAMPLING_FACTOR * max_examples
    candidates_df = materialize_sized(hashed_df.where(is_candidate).distinct())
    hash_cutoff = F.array_max(
        F.slice(F.sort_array(F.collect_list("draw")), 1, max_examples)
    )
    cutoffs_df = candidates_df.groupBy("lang").agg(hash_cutoff.alias("last_draw"))
    return (
        skew_safe_join(candidates_df, cutoffs_df, ["lang"])
        .where("draw <= last_draw")
        .select("lang", "text")
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each byte, and the text offsets."""
    data, offsets = to_utf8_buffers(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    for depth in range(order + 1):
        packed[:, depth] = data
        data = np.roll(data, 1)
        data[text_starts] = _PADDING_BYTE
    return packed.view("<i8").ravel(), offsets


def _truncate_ngrams(ngrams: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    """Truncate n-grams to `depth` bytes of context and set the sentinel bit used in the tree."""
    sentinel = 1 << 8 * (depth + 1)
    return ngrams & (sentinel - 1) | sentinel


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in text_slices(texts, _SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[rows], order)[0]
                ).flatten()
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})

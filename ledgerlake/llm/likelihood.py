"""Text likelihood under a subword unigram model, marginalized over all segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices and its
log probability is the sum over its words. The forward algorithm therefore runs once per distinct
word in the corpus. A smoothed word-level unigram model serves as a baseline.

Texts are tokenized into ASCII-lowercased words, followed by one end-of-text token.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    flatten,
    to_list_array,
    segment_sums,
    sliced,
    to_struct_array,
    sum_over_partitions,
    make_text_udf,
)
from ledgerlake.llm.documents import join_results, document_key, with_struct_fields
from ledgerlake.llm.lattice import Vocabulary
from ledgerlake.runtime import materialize_sized

_SUM_COLUMN_TYPES = {
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "prior_score": "double",
}
_TEXT_SLICE_BYTES = 4 << 20
_LATTICE_SLICE_BYTES = 1 << 16
_MAX_PENDING_COUNTS = 500_000
_MAX_COMMON_TOKEN_BYTES = 64
_BINS_PER_DOUBLING = 16


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    em_iterations: int = 1,
    smoothing: float = 0.1,
    n_common: int = 200_000,
) -> DataFrame:
    """Add `score`, the log10 probability of the whole text, and the baseline's `base_score`.

    Also adds `prior_score` (the score under the original vocabulary probabilities), `n_tokens`,
    `n_known` (the text's tokens seen in training) and `train_tokens` (total training tokens).
    A null or empty text contains only the end-of-text token. Duplicate rows are all counted.

    Args:
        is_training: Flags the training rows; null is treated as false.
        em_iterations: Number of expectation-maximization iterations over the training rows. Only
            the vocabulary's scores are fitted, never its pieces. Use 0 to keep the original scores.
        smoothing: Additive smoothing constant for the baseline's token counts.
        n_common: Maximum number of frequent tokens sent to every task. This keeps hot keys out of
            the join used for the remaining tokens and does not affect the result.
    """
    flagged_df = docs.select(
        "text", F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    partial_counts = flagged_df.mapInArrow(
        _count_tokens, "token string, n long, n_train long"
    )
    counts = materialize_sized(
        partial_counts.groupBy("token").agg(
            *[F.sum(name).alias(name) for name in ("n", "n_train")]
        )
    )
    train_counts = counts.filter("n_train > 0")
    n_train, n_distinct = (
        n or 0 for n in train_counts.agg(F.sum("n_train"), F.count("*")).first()
    )

    log_probs = vocabulary.log_probs
    for _ in range(em_iterations):
        log_probs = _run_em_step(train_counts, vocabulary, log_probs)

    def score_tokens(tokens: pa.Array) -> pa.Array:
        lattice = vocabulary.lattice(tokens)
        return to_struct_array(
            score=lattice.log_likelihoods(log_probs) / np.log(10),
            prior_score=lattice.log_likelihoods(vocabulary.log_probs) / np.log(10),
        )

    smoothed_prob = (F.col("n_train") + smoothing) / (
        n_train + smoothing * (n_distinct + 1)
    )
    baseline = counts.select(
        "token",
        "n",
        (F.col("n_train") > 0).cast("long").alias("n_known"),
        F.log10(smoothed_prob).alias("base_score"),
    )
    score_udf = make_text_udf(
        score_tokens, "score double, prior_score double", _LATTICE_SLICE_BYTES
    )
    token_scores = materialize_sized(with_struct_fields(baseline, score_udf("token")))
    doc_scores = _sum_by_document(docs, token_scores, n_common)
    return join_results(docs, doc_scores).withColumn(
        "train_tokens", F.lit(n_train).cast("long")
    )


def _run_em_step(
    counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Update piece log probabilities from expected counts, smoothed by the vocabulary's prior."""

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        piece_counts = np.zeros(len(log_probs))
        for batch in sliced(batches, _LATTICE_SLICE_BYTES):
            lattice = vocabulary.lattice(batch["text"])
            piece_counts += lattice.expected_counts(
                log_probs, batch["n_train"].to_numpy()
            )
        return piece_counts

    tokens = counts.select(F.col("token").alias("text"), "n_train")
    piece_counts = sum_over_partitions(tokens, compute_expected_counts, len(log_probs))
    piece_counts += len(log_probs) * np.exp(vocabulary.log_probs)
    return np.log(piece_counts / piece_counts.sum())


def _sum_by_document(
    docs: DataFrame, token_scores: DataFrame, n_common: int
) -> DataFrame:
    """Return `n_tokens` and the summed token metrics for each document `key`."""
    short_tokens = token_scores.filter(
        F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
    )
    common_scores = (
        _select_most_frequent(short_tokens.filter("n > 1"), n_common)
        .drop("n")
        .toArrow()
    )
    sum_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    sum_common_udf = make_text_udf(
        partial(_sum_common_tokens, common_scores.combine_chunks()),
        f"{sum_schema}, n_tokens long, rare array<string>",
        _TEXT_SLICE_BYTES,
    )
    keyed_df = docs.select(document_key().alias("key"), "text")
    common_sums = with_struct_fields(keyed_df, sum_common_udf("text")).drop("text")
    common_sums = materialize_sized(common_sums.dropDuplicates(["key"]))

    rare_tokens = common_sums.select("key", F.explode("rare").alias("token"))
    rare_scores = rare_tokens.join(token_scores.hint("shuffle_hash"), "token").select(
        "key", *_SUM_COLUMN_TYPES
    )
    combined_df = common_sums.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    return combined_df.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in ("n_tokens", *_SUM_COLUMN_TYPES)]
    )


def _select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows, each with a higher `n` than any excluded row.

    The threshold comes from a log-scale histogram with at most about a thousand bins.
    Sorting would send the top rows of every partition to a single task.
    """
    bin_col = F.floor(F.log2("n") * _BINS_PER_DOUBLING)
    bins = sorted(counts.groupBy(bin_col).count().collect(), reverse=True)
    running_totals = accumulate(n_rows for _, n_rows in bins)
    top_bins = [
        bin_id for (bin_id, _), total in zip(bins, running_totals) if total <= max_rows
    ]
    return counts.filter(bin_col >= top_bins[-1] if top_bins else F.lit(False))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened tokens and per-text offsets. The end-of-text token is the empty string."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), " ", "")
    return flatten(
        pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_token = pa.concat_tables(tables).group_by("token", use_threads=False)
        sums = by_token.aggregate([("n", "sum"), ("n_train", "sum")])
        return sums.rename_columns(["token", "n", "n_train"]).to_batches()

    pending = []
    for batch in sliced(batches, _TEXT_SLICE_BYTES):
        tokens, offsets = _tokenize(batch["text"])
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_training = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        n, n_train = (
            np.bincount(ids, minlength=len(encoded.dictionary))
            for ids in (token_ids, token_ids[is_training])
        )
        pending.append(
            pa.table({"token": encoded.dictionary, "n": n, "n_train": n_train})
        )
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _sum_common_tokens(common: pa.Table, texts: pa.Array) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    indices = pc.index_in(tokens, common["token"]).fill_null(-1).to_numpy()
    is_rare = indices < 0
    return to_struct_array(
        **{
            name: segment_sums(np.append(common[name].to_numpy(), 0)[indices], offsets)
            for name in _SUM_COLUMN_TYPES
        },
        n_tokens=np.diff(offsets),
        rare=to_list_array(
            tokens.filter(is_rare), sizes_to_offsets(segment_sums(is_rare, offsets))
        ),
    )

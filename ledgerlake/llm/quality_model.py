"""A quality classifier: a factorization machine on hashed words, text statistics and metadata.

Training uses iterative parameter mixing: each shard of the examples updates the current model in a
separate task, and the resulting parameters are averaged. Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    flatten,
    to_list_array,
    segment_ids,
    segment_sums,
    sliced,
    to_struct_array,
    text_slices,
    to_utf8_buffers,
)
from ledgerlake.llm.documents import with_struct_fields
from ledgerlake.llm.factorization import Machine, SparseRows
from ledgerlake.llm.words import Words, split_words
from ledgerlake.runtime import materialize_sized

_EXAMPLE_SCHEMA = "doc_id long, label double, features array<int>, values array<float>"
_HASH_BITS = 16
_SHARD_EXAMPLES = 2_000
_STEPS_PER_PASS = 80
# Uppercase letters, digits, punctuation, `!` and `?`, markup symbols and line breaks.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}=_~^",
    b"\n",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 6
# Piecewise-linear bins per statistic, which allow its effect to be nonlinear.
_N_RAMPS = 8
_N_DENSE = 1 + _N_STATISTICS * _N_RAMPS


class QualityModel(NamedTuple):
    """A factorization machine and the metadata columns it reads in addition to `text`."""

    machine: Machine
    metadata: Sequence[str]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 16_000,
    rank: int = 8,
    passes: int = 4,
) -> QualityModel:
    """Train a model on `labels`, which assigns a `label` of 0 or 1 to a subset of `doc_id`s.

    At most `max_examples` labelled ids are sampled by hash. Rows of `labels` with nulls are
    ignored, and multiple labels for an id are averaged. With no examples, all scores are near 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    inputs = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata).alias("metadata")
    )
    sample = inputs.join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize_sized(
        sample.mapInArrow(_featurize_examples, _EXAMPLE_SCHEMA).dropDuplicates(
            ["doc_id"]
        )
    )
    n_shards = math.ceil(examples.count() / _SHARD_EXAMPLES)
    machine = Machine.untrained(_N_DENSE + (1 << _HASH_BITS), rank)
    for pass_idx in range(passes if n_shards else 0):
        machine = _train_and_average_shards(machine, examples, n_shards, seed=pass_idx)
    return QualityModel(machine, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the predicted probability of label 1 for the full text.

    Null text is scored as an empty string. Null metadata is treated as a separate category.
    """

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            for row_slice in text_slices(texts):
                features = _extract_features(texts[row_slice], metadata[row_slice])
                yield to_struct_array(score=model.machine.probabilities(features))

    score_struct = F.arrow_udf(score, "score double")(
        "text", _hash_metadata(docs, model.metadata)
    )
    return with_struct_fields(docs, score_struct)


def _train_and_average_shards(
    machine: Machine, examples: DataFrame, n_shards: int, seed: int
) -> Machine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features, bounds = flatten(shard["features"].combine_chunks())
        values, _ = flatten(shard["values"].combine_chunks())
        rows = SparseRows(features.to_numpy(), values.to_numpy(), bounds)
        updated = machine.trained(
            rows, shard["label"].to_numpy(), _STEPS_PER_PASS, seed
        )
        return pa.table({"parameters": [updated.parameters.tobytes()]})

    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_shards)
    )
    results = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "parameters binary")
        .collect()
    )
    mean_params = np.mean(
        [np.frombuffer(params, np.float32) for (params,) in sorted(results)], axis=0
    )
    return Machine(mean_params.reshape(machine.parameters.shape))


def _hash_metadata(docs: DataFrame, names: Sequence[str]) -> Column:
    """Hash the value of each named column, bucketing numeric values by order of magnitude."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.rint(F.log1p(F.abs(F.col(name).cast("double"))))
        return F.col(name)

    return F.array(
        *[F.xxhash64(F.lit(name), to_category(name)) for name in names]
    ).cast("array<long>")


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows = _extract_features(batch["text"], batch["metadata"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "features": to_list_array(rows.features.astype(np.int32), rows.bounds),
                "values": to_list_array(rows.values, rows.bounds),
            }
        )


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build feature rows: a bias term, piecewise-linear statistics, then hashed words and metadata.

    Each text's word features have unit L2 norm, and each metadata feature has a value of 1.
    """
    words = split_words(pc.ascii_lower(texts))
    meta_hashes, meta_bounds = flatten(metadata)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_keys, counts = np.unique(
        _row_bucket_keys(words.hashes, words.bounds, _HASH_BITS), return_counts=True
    )
    meta_keys = _row_bucket_keys(
        meta_hashes.to_numpy().view(np.uint64), meta_bounds, _HASH_BITS
    )

    statistics = _compute_text_statistics(texts, words)[:, :, None] * _N_RAMPS
    ramps = np.clip(statistics - np.arange(_N_RAMPS), 0, 1).reshape(len(texts), -1)
    dense = np.hstack([np.ones((len(texts), 1)), ramps])
    dense_rows, dense_features = np.nonzero(dense)

    values = np.sqrt(counts / n_words[word_keys >> _HASH_BITS])
    values = np.concatenate(
        [dense[dense > 0], values, np.ones(len(meta_keys))], dtype=np.float32
    )
    hashed_rows, buckets = np.divmod(
        np.concatenate([word_keys, meta_keys]), 1 << _HASH_BITS
    )
    rows = np.concatenate([dense_rows, hashed_rows])
    order = np.argsort(rows, kind="stable")
    features = np.concatenate([dense_features, _N_DENSE + buckets])
    return SparseRows(
        features[order], values[order], sizes_to_offsets(np.bincount(rows))
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return a row of `_N_STATISTICS` values per text, scaled to fall mostly between 0 and 1."""
    data, bounds = to_utf8_buffers(texts)
    raw = data.tobytes()
    n_bytes = np.maximum(np.diff(bounds), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def byte_ratio(byte_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            raw.translate(bytes(byte in byte_class for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / n_bytes

    def dup_ngram_ratio(n: int) -> np.ndarray:
        keys = np.sort(_row_bucket_keys(words.grams(n), words.bounds, 32))
        return (
            np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=len(texts))
            / n_words
        )

    ratios = [*map(byte_ratio, _BYTE_CLASSES), dup_ngram_ratio(2), dup_ngram_ratio(5)]
    short_word_ratio = (
        segment_sums(words.ends - words.starts <= 3, words.bounds) / n_words
    )
    length_stats = np.log2(n_words) / 12, n_bytes / n_words / 16
    return np.column_stack(
        [*np.sqrt(ratios), dup_ngram_ratio(1), short_word_ratio, *length_stats]
    )


def _row_bucket_keys(hashes: np.ndarray, bounds: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack each hash's row index, followed by its top `n_bits` bits, into one integer key."""
    return segment_ids(bounds) << n_bits | (hashes >> 64 - n_bits).view(np.int64)

"""Detect and redact personal data (PII) with patterns and a skip-chain conditional random field.

The CRF (see `skip_chain`) uses token shapes, cue words and pattern matches as features. It detects
names, as well as numbers and addresses in formats the patterns miss. Skip edges propagate the label
of a confident mention to repeats and variants without a cue anywhere in the same text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import sliced, make_text_udf
from ledgerlake.llm.documents import with_struct_fields
from ledgerlake.llm.personal_examples import plant_entities
from ledgerlake.llm.personal_patterns import KINDS, SPAN_TYPE, Span
from ledgerlake.llm.personal_tokens import EDGE_KINDS, Tokens
from ledgerlake.llm.skip_chain import Field
from ledgerlake.llm.spans import replace_spans
from ledgerlake.runtime import materialize_sized

REDACTION_MARKER = "[PERSONAL]"

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_PERSONAL_DATA_SCHEMA = "personal_data array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SLICE_BYTES = 1 << 19
_SHARD_BYTES = 1_500_000
_STEP_BYTES = 20_000
_N_STEPS = 400
_MIN_FEATURE_COUNT = 3


class Tagger(NamedTuple):
    """A trained CRF and the hashes of the features it has weights for."""

    field: Field
    features: pa.Array
    margin: float = 1.0
    """Log odds one mention of an entity must reach on its own; raise to reduce false positives."""


def generate_weak_examples(docs: DataFrame, max_examples: int = 2_000) -> DataFrame:
    """Generate weakly labelled examples for `train_tagger` from a corpus (see `personal_examples`).

    Samples at most `max_examples` distinct texts by hash. Null texts are skipped.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts, spans = zip(*map(plant_entities, batch["text"].to_pylist()))
            spans = pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))
            yield pa.record_batch({"text": texts, "spans": spans})

    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    candidates = (
        docs.select("text").dropna().filter(hash_bucket < max_examples).distinct()
    )
    sample = candidates.orderBy(F.xxhash64("text")).limit(max_examples)
    return sample.mapInArrow(label_batches, f"text string, spans array<{SPAN_TYPE}>")


def train_tagger(examples: DataFrame, max_features: int = 30_000) -> Tagger:
    """Train a tagger on a bounded sample of examples, each a `text` and all its `spans` of `KINDS`.

    Only the `max_features` most frequent features get weights. Shards are trained in parallel and
    their weights are averaged. With no examples, the tagger adds nothing to the pattern matches.
    """
    examples = materialize_sized(examples.select("text", "spans").dropna())
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(
        F.xxhash64("text", F.lit("shard")), F.lit(n_bytes // _SHARD_BYTES + 1)
    )
    sharded = examples.withColumn("shard", shard.cast("int"))
    sharded = sharded.repartitionById(
        examples.sparkSession.sparkContext.defaultParallelism, "shard"
    )

    by_feature = sharded.mapInArrow(_count_features, "feature long, n long").groupBy(
        "feature"
    )
    counts = by_feature.agg(F.sum("n").alias("n")).filter(
        F.col("n") >= _MIN_FEATURE_COUNT
    )
    top_features = counts.orderBy(F.desc("n"), "feature").limit(max_features)
    features = top_features.toArrow()["feature"].combine_chunks()
    initial_model = Field.untrained(len(features), len(EDGE_KINDS), len(KINDS) + 1)

    def train_shard(rows: pa.Table) -> pa.Table:
        batches = []
        for batch in sliced(
            rows.sort_by("text").combine_chunks().to_batches(), _STEP_BYTES
        ):
            tokens = Tokens(batch["text"])
            spans = [
                [Span(**span) for span in doc_spans]
                for doc_spans in batch["spans"].to_pylist()
            ]
            batches.append((tokens.graph(features), tokens.labels(spans)))
        weights = np.concatenate(
            [table.ravel() for table in initial_model.trained(batches, _N_STEPS)]
        )
        return pa.table(
            {"place": np.flatnonzero(weights), "value": weights[weights != 0]}
        )

    weights_by_index = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
    )
    sums = weights_by_index.agg(
        F.sum("value").alias("sum"), F.count("*").alias("n")
    ).toArrow()
    mean_weights = np.zeros(sum(table.size for table in initial_model), np.float32)
    mean_weights[sums["place"].to_numpy()] = sums["sum"].to_numpy() / sums[
        "n"
    ].to_numpy().max(initial=1)
    weight_tables = np.split(
        mean_weights, np.cumsum([table.size for table in initial_model])[:-1]
    )
    return Tagger(
        Field(
            *[
                averaged.reshape(initial.shape)
                for averaged, initial in zip(weight_tables, initial_model)
            ]
        ),
        features,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `personal_data`, an array of spans with `kind`, `start`, `end` and `by_pattern` fields.

    Offsets are in code points. Spans are sorted by kind (in `KINDS` order), then by start. All
    pattern matches are included, and tagger spans never overlap them. Each text is decoded as one
    graph regardless of length. Null or empty texts have no spans, and ties resolve to "no entity".
    """
    return with_struct_fields(
        docs,
        make_text_udf(partial(_tag_texts, tagger), _PERSONAL_DATA_SCHEMA, _SLICE_BYTES)(
            "text"
        ),
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Run `find_personal_data` and add `redacted_text`, with one marker per merged span."""
    sorted_spans = F.array_sort(
        "personal_data", lambda left, right: (left.start - right.start).cast("int")
    )
    tagged_docs = find_personal_data(docs, tagger)
    return tagged_docs.withColumn(
        "redacted_text", replace_spans(F.col("text"), sorted_spans, marker)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        features, counts = np.unique(
            Tokens(batch["text"]).features(), return_counts=True
        )
        yield pa.record_batch({"feature": features, "n": counts})


def _tag_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts)
    labels = tagger.field.decode(tokens.graph(tagger.features), tagger.margin)
    predicted_spans = tokens.spans(labels * (tokens.matched == 0))

    def merge_spans(
        pattern_spans: list[Span], model_spans: list[Span]
    ) -> tuple[list[tuple]]:
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in model_spans
        ]
        return (sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1])),)

    spans_type = pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()}))
    return pa.array(
        map(merge_spans, tokens.matches, predicted_spans),
        pa.struct({"personal_data": spans_type}),
    )

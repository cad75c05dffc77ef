"""Queries that run the LLM data operators. Each takes a SparkSession and an input directory.

The directory contains the tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label).
Tokenizer files are loaded from `TOKENIZER_DIR` unless a path is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import files
from ledgerlake.llm.batches import use_small_batches
from ledgerlake.llm.bpe import Tokenizer, decode_tokens, encode_texts
from ledgerlake.llm.collocations import mine_collocations
from ledgerlake.llm.decontamination import flag_contaminated
from ledgerlake.llm.hard_negatives import mine_hard_negatives
from ledgerlake.llm.language import identify_languages, train_language_model
from ledgerlake.llm.lattice import load_vocabulary
from ledgerlake.llm.likelihood import score_likelihood
from ledgerlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ledgerlake.llm.passages import find_passages, remove_passages
from ledgerlake.llm.personal_data import (
    find_personal_data,
    train_tagger,
    generate_weak_examples,
)
from ledgerlake.llm.personal_patterns import PATTERN_KINDS
from ledgerlake.llm.quality_model import score_quality, train_quality_model
from ledgerlake.llm.quality_rules import clean_documents
from ledgerlake.llm.secret_scan import (
    BASE_KINDS,
    find_credentials,
    expand_to_full_matches,
    with_secrets,
)
from ledgerlake.sources.inputs import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7

_SMALL_FILE_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory, inferring its schema."""
    return spark.read.parquet(table_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file that would otherwise use one core."""
    use_small_batches(spark)
    docs = read_corpus_table(spark, input_dir, "documents")
    path = table_path(input_dir, "documents")
    is_small = (
        len(docs.inputFiles()) == 1 and files.size(spark, path) < _SMALL_FILE_BYTES
    )
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def tokenizer_file(name: str) -> str:
    """Resolve a file name against the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on the 80% that are not `held_out`."""
    docs = read_documents(spark, input_dir).withColumn("held_out", _fold(5) == 0)
    model = train_language_model(docs.filter("not held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, using `source` as the document owner.

    Spans cover the full match, so an assignment's span starts at the variable name. Also returns
    per-kind counts and a SHA-256 digest of the base-kind spans, and counts of all spans by verdict.
    """

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return F.size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    docs = read_documents(spark, input_dir)
    base_kinds = [kind.name for kind in BASE_KINDS]
    annotated = with_secrets(
        docs, find_credentials(docs, repository="doc_id", owner="source")
    )
    return annotated.withColumn(
        "secrets", expand_to_full_matches(F.col("secrets"))
    ).select(
        "doc_id",
        *[count_spans("kind", kind) for kind in base_kinds],
        F.sha2(_format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
        *[
            count_spans("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def document_likelihoods(
    spark: SparkSession, input_dir: str, path: str | None = None
) -> DataFrame:
    """Score each document's log10 probability, training on the 90% that are not `held_out`."""
    docs = read_documents(spark, input_dir).withColumn("held_out", _fold(10) == 0)
    vocabulary = load_vocabulary(path or tokenizer_file(PIECE_VOCABULARY))
    scored = score_likelihood(docs, vocabulary, is_training=~F.col("held_out"))
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "prior_score"
    )


def document_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and filter result under the line-first quality rules."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    cleaned = clean_documents(docs).drop("text", "clean_text")
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_cols = ["doc_id", *base_cols, "kept"]
    return cleaned.select(*leading_cols, *cleaned.drop(*leading_cols).columns)


def document_tokens(
    spark: SparkSession, input_dir: str, path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenizer = Tokenizer(path or tokenizer_file(WORD_TOKENIZER))
    encoded = encode_texts(read_documents(spark, input_dir), tokenizer)
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the passages each document duplicates from earlier ones, and its deduplicated text."""
    docs = read_documents(spark, input_dir)
    return remove_passages(docs, find_passages(docs)).select(
        "doc_id",
        "shares_passage",
        F.size("passages").cast("long").alias("n_passages"),
        F.coalesce(F.length("text") - F.length("unique_text"), F.lit(0)).alias(
            "removed_chars"
        ),
        F.array_distinct(F.col("passages.source_doc_id")).alias("source_doc_ids"),
        "passages",
        "unique_text",
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, training on the labelled documents that are not `held_out`."""
    held_out = _fold(4) == 2
    docs = read_documents(spark, input_dir)
    labels = read_corpus_table(spark, input_dir, "labels").withColumn(
        "label", F.col("quality")
    )
    model = train_quality_model(docs, labels.filter(~held_out), metadata=["n_chars"])
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, input_dir), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and list the leaked items."""
    docs = read_documents(spark, input_dir)
    return flag_contaminated(
        docs, read_corpus_table(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.col("leaks.item_id").alias("leaked_items"),
    )


def language_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return mine_collocations(read_documents(spark, input_dir))


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII as `kind:start:end`, using a tagger trained on the corpus.

    Also returns per-kind counts and a SHA-256 digest of the pattern-matched spans.
    """
    docs = read_documents(spark, input_dir)
    annotated = find_personal_data(docs, train_tagger(generate_weak_examples(docs)))
    pattern_spans = F.filter("personal_data", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return annotated.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("personal_data")).alias("spans"),
        (F.size("personal_data") > 0).alias("has_personal_data"),
    )


def anchor_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine hard negatives for every 50th embedding, after adding label noise to every seventh."""
    use_small_batches(spark)
    vec_id = F.col("vec_id")
    label = F.col("label").cast("long")
    noisy_label = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    embeddings = read_corpus_table(spark, input_dir, "embeddings").withColumn(
        "label", noisy_label
    )
    return mine_hard_negatives(embeddings, is_anchor=vec_id % 50 == 0)


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold. Null IDs get a null fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds

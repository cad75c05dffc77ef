"""Training data pipeline: clean, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages
but the last preserve the input schema, updating `n_chars` where the text changes.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. Extra columns pass through unchanged regardless of name, except for `token_ids` and
`n_tokens`, which the last stage overwrites.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import use_small_batches
from ledgerlake.llm.bpe import Tokenizer, encode_texts
from ledgerlake.llm.decontamination import flag_contaminated
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.quality_rules import clean_documents
from ledgerlake.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    read_documents,
    tokenizer_file,
)
from ledgerlake.llm.secret_scan import find_credentials, redact_secrets
from ledgerlake.runtime import materialize_sized, release_materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null or empty documents."""
    valid_df = clean_documents(_pack_rows(docs)).filter("kept")
    return _unpack_rows(valid_df.withColumn("text", F.col("clean_text")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest document ID.

    Null and empty texts never match other documents, so they are retained.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark in `sf_dir`.

    Null and empty texts are retained. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _unpack_rows(
        flag_contaminated(_pack_rows(docs), benchmark_df).filter("not contaminated")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document, treating `source` as the document's owner.

    No rows are dropped, and null text remains null.
    """
    credentials = find_credentials(docs, repository="doc_id", owner="source")
    return _unpack_rows(redact_secrets(_pack_rows(docs), credentials))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, overwriting any existing columns with those names.

    Null and empty texts both produce zero tokens.
    """
    use_small_batches(spark)
    encoded_df = encode_texts(docs, Tokenizer(tokenizer_file(WORD_TOKENIZER)))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Each intermediate output is deleted once the next stage has been materialized.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_sized(stage(spark, docs, sf_dir))
        release_materialized(previous_df)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so operator output columns cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def _unpack_rows(df: DataFrame) -> DataFrame:
    """Unpack the original rows with the current `text`, updating `n_chars` if the text changed."""
    row_struct = F.col("given").withField("text", F.col("text"))
    schema = df.schema["given"].dataType
    if "n_chars" in schema.names:
        new_length = F.when(F.col("text") != F.col("given.text"), F.length("text"))
        n_chars = F.coalesce(
            new_length.cast(schema["n_chars"].dataType), "given.n_chars"
        )
        row_struct = row_struct.withField("n_chars", n_chars)
    return df.select(row_struct.alias("given")).select("given.*")

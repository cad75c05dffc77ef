"""Document keys and helpers for joining results onto documents with arbitrary extra columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.merge import skew_safe_join, prefilter_by_keys

KEY_TYPE = "struct<id: long, digest: long>"
# At 40 bytes per key, this is a 20 MB broadcast before indexing.
MAX_BROADCAST_DOCUMENTS = 500_000


def document_key() -> Column:
    """Return a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that none of the DataFrames uses."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    The struct is wrapped in a generator because Spark inlines projected expressions into
    downstream filters but never inlines generator output.
    """
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    df: DataFrame, results_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `results_df`, which must have at most one row per `key`. Unmatched rows get nulls.

    The join key for `df` defaults to `document_key`.
    """
    key_col = unused_column_name(df, results_df)
    result_cols = [column for column in results_df.columns if column != "key"]
    keyed_df = df.withColumn(key_col, document_key() if key is None else key).drop(
        *result_cols
    )
    return skew_safe_join(
        keyed_df, results_df.withColumnRenamed("key", key_col), [key_col], "left"
    ).drop(key_col)


def filter_by_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on distinct `key`s, broadcasting small key sets to avoid shuffling text."""
    key_col = unused_column_name(docs_df)
    strategy = (
        "broadcast" if keys_df.count() <= MAX_BROADCAST_DOCUMENTS else "shuffle_hash"
    )
    hinted_keys_df = keys_df.select(F.col("key").alias(key_col)).hint(strategy)
    return docs_df.join(hinted_keys_df, document_key() == F.col(key_col), how)


def select_texts(docs_df: DataFrame, keys_df: DataFrame, by: str) -> DataFrame:
    """Return deduplicated `key` and `text` for a superset of the requested `key`s or `doc_id`s."""
    keyed_df = docs_df.select(
        document_key().alias("key"), F.col("doc_id").cast("long"), "text"
    )
    return (
        prefilter_by_keys(keyed_df, keys_df, [by])
        .drop("doc_id")
        .dropDuplicates(["key"])
    )

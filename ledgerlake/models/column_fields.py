"""Inference of a column's field from its cells alone, for pages with renamed headers."""

from functools import cache

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.markup import visible_text
from ledgerlake.operators import tables
from ledgerlake.operators.pages import fetch_succeeded

_TOKEN_BUCKETS = 1 << 14


def describe_columns(snapshots: DataFrame) -> DataFrame:
    """Return one row per non-empty table column, with `tokens` and any exact-match `known_field`.

    Each page's rows are collected in order to transpose them. The group size is bounded by the
    page size, and the page was already stored as a single value.
    """
    rows = tables.extract_data_rows(
        tables.extract_trade_tables(snapshots.filter(fetch_succeeded()))
    )
    known_fields = F.zip_with(
        "fields", "matched_by", lambda field, method: F.when(method == "exact", field)
    )
    texts = rows.withColumn("texts", F.transform("cells", visible_text))
    pages = texts.groupBy("snapshot_id").agg(
        F.first(known_fields).alias("known_fields"),
        F.collect_list(_cell_tokens()).alias("rows"),
    )

    def describe_column(field: Column, index: Column) -> Column:
        tokens = F.flatten(F.array_compact(F.transform("rows", lambda row: row[index])))
        return F.struct(
            index.alias("col_idx"), field.alias("known_field"), tokens.alias("tokens")
        )

    columns = pages.select(
        "snapshot_id", F.inline(F.transform("known_fields", describe_column))
    )
    return columns.filter(F.size("tokens") > 0)


def infer_fields(training_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Add `predicted_field` to the output of `describe_columns`, using naive Bayes on tokens."""
    if training_df.isEmpty():
        return columns_df.withColumn("predicted_field", F.lit(None).cast("string"))
    indexer = StringIndexer(
        inputCol="known_field", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training_df)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_TOKEN_BUCKETS
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.01)]).fit(
        indexer_model.transform(training_df)
    )
    field = F.get(
        F.lit(list(indexer_model.labelsArray[0])), F.col("prediction").cast("int")
    )
    return model.transform(columns_df).select(
        *columns_df.columns, field.alias("predicted_field")
    )


@cache
def _cell_tokens() -> Column:
    """Tokenize each non-empty cell into its shape (`-$9,9`, `Aa Aa`, with link flag) and suffix."""

    def tokenize(text: Column, cell: Column) -> Column:
        masked = F.mask(text, F.lit("A"), F.lit("a"), F.lit("9"))
        shape = F.regexp_replace(masked, r"(.)\1+", "$1")
        has_link = (cell.contains("<a ") | cell.contains("<a>")).cast("string")
        return F.when(
            text.isNotNull(),
            F.array(F.concat(has_link, shape), F.right(text, F.lit(3))),
        )

    return F.zip_with("texts", "cells", tokenize)

"""Edge cases: nulls, empty and long texts, duplicate rows and IDs, empty input, column name collisions."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.bpe import decode_tokens, encode_texts
from ledgerlake.llm.decontamination import flag_contaminated
from ledgerlake.llm.language import identify_languages, train_language_model
from ledgerlake.llm.likelihood import score_likelihood
from ledgerlake.llm.near_duplicates import group_near_duplicates
from ledgerlake.llm.passages import find_passages, remove_passages
from ledgerlake.llm.quality_model import score_quality, train_quality_model
from ledgerlake.llm.quality_rules import clean_documents
from ledgerlake.llm.secret_scan import find_credentials, with_secrets
from tests.llm.support import make_documents_df, random_prose
from tests.support import collect_rows

ITEM = random_prose(40, "item")
SHARED = random_prose(80, "shared")
# The trailing password is a fake test credential.
LONG_TEXT = f"{random_prose(200_000, 'long')}\n{'x' * 20_000}.\n{SHARED}\n{ITEM} password=Zq8vLw2x"
ROWS = [
    dict(doc_id=-(2**62), text=SHARED),
    *[dict(doc_id=1, text=random_prose(60, 1), source="same")] * 3,
    dict(doc_id=2, text=random_prose(60, 2)),
    dict(doc_id=2, text=random_prose(60, 3)),
    dict(doc_id=3, text=LONG_TEXT),
    dict(doc_id=4, text=""),
    dict(doc_id=5, text=" \n\t"),
    dict(doc_id=6, text=None),
    dict(doc_id=None, text=random_prose(60, 4), lang=None, source=None, n_chars=None),
    dict(doc_id=None, text=None, lang=None, source=None),
]
# Names that collide with the operators' temporary columns and output columns, respectively.
PASSTHROUGH_COLUMNS = [
    "key",
    "_spare_0",
    "given",
    "label",
    "vertex",
    "token",
    "start",
    "odd.name",
]
OUTPUT_COLUMNS = [
    "SCORE",
    "kept",
    "secrets",
    "passages",
    "leaks",
    "token_ids",
    "clean_text",
]
LONG_TEXT_CHECKS = {
    "language": lambda row: row["lang_pred"] == "xx",
    "secrets": lambda row: row["secrets"][-1]["end"] == len(LONG_TEXT),
    "likelihood": lambda row: row["n_tokens"] == len(LONG_TEXT.split()) + 1,
    "rules": lambda row: row["kept"] and row["n_words"] == len(LONG_TEXT.split()),
    "tokens": lambda row: row["decoded"].endswith("2</w> x</w>"),
    "passages": lambda row: row["unique_text"] == LONG_TEXT.replace(SHARED, ""),
    "classifier": lambda row: 0 <= row["score"] <= 1,
    "groups": lambda row: row["kept"] and row["n_shingles"] > 199_000,
    "leaks": lambda row: [leak["item_id"] for leak in row["leaks"]] == [1],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    items = pa.table({"item_id": [1, None], "text": [ITEM, None]})
    pq.write_table(items, path / "benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def operators(spark, folder, tokenizer, vocabulary):
    def classify(docs):
        labels = docs.selectExpr("doc_id", "abs(doc_id % 2) as label")
        return score_quality(
            docs, train_quality_model(docs, labels, ["n_chars"], passes=1)
        )

    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return {
        "language": lambda docs: identify_languages(docs, train_language_model(docs)),
        "secrets": lambda docs: with_secrets(
            docs, find_credentials(docs, "doc_id", "source")
        ),
        "likelihood": lambda docs: score_likelihood(
            docs, vocabulary, F.col("doc_id") < 3
        ),
        "rules": clean_documents,
        "tokens": lambda docs: decode_tokens(encode_texts(docs, tokenizer), tokenizer),
        "passages": lambda docs: remove_passages(docs, find_passages(docs)),
        "classifier": classify,
        "groups": group_near_duplicates,
        "leaks": lambda docs: flag_contaminated(docs, benchmark),
    }


def make_df_with_extra_columns(spark, rows):
    return make_documents_df(spark, rows).withColumns(
        dict.fromkeys(PASSTHROUGH_COLUMNS + OUTPUT_COLUMNS, F.lit("mine"))
    )


@pytest.mark.parametrize("name", LONG_TEXT_CHECKS)
def test_operator_returns_one_row_per_input_row(spark, operators, name):
    result = operators[name](make_df_with_extra_columns(spark, ROWS))
    rows = collect_rows(result)
    row_counts = Counter((row["doc_id"], row["text"]) for row in rows)
    assert row_counts == Counter((row["doc_id"], row["text"]) for row in ROWS)
    assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {"mine"}
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert len({str(row) for row in rows if row["doc_id"] == 1}) == 1
    assert LONG_TEXT_CHECKS[name](next(row for row in rows if row["doc_id"] == 3))

    for minimal_rows in ([], [None]):
        minimal_result = operators[name](
            make_df_with_extra_columns(spark, minimal_rows)
        )
        assert minimal_result.columns == result.columns and len(
            collect_rows(minimal_result)
        ) == len(minimal_rows)


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [-(2**62), 1, 1, 1, 2, 2, 3, None]),
        ("near_dedup", [-(2**62), 1, 2, 2, 3, 4, 5, 6, None, None]),
        ("decontamination", [row["doc_id"] for row in ROWS if row["doc_id"] != 3]),
        ("secret_scan", [row["doc_id"] for row in ROWS]),
        ("bpe_encoding", [row["doc_id"] for row in ROWS]),
    ],
)
def test_stage_preserves_input_columns(spark, folder, name, kept_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_df_with_extra_columns(spark, ROWS)
    result = stage(spark, docs, folder)
    rows = collect_rows(result)
    assert Counter(row["doc_id"] for row in rows) == Counter(kept_ids)
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert {
            row[column]
            for row in rows
            for column in PASSTHROUGH_COLUMNS + OUTPUT_COLUMNS
        } == {"mine"}
    assert (
        collect_rows(stage(spark, make_df_with_extra_columns(spark, []), folder)) == []
    )

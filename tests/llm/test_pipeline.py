"""Each pipeline stage drops or cleans the documents it flags and leaves clean documents unchanged."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerlake.llm import documents, latent
from ledgerlake.llm.queries import read_corpus_table
from tests.llm.support import by_id, make_documents_table, random_prose


def test_pipeline_drops_or_cleans_injected_bad_documents(
    spark, tmp_path, tokenizer, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_DOCUMENTS", 0)
    clean_texts = [random_prose(300, seed) for seed in range(5)]
    benchmark_text = random_prose(40, "item")
    texts = [
        clean_texts[0],
        clean_texts[0],
        clean_texts[0].replace("\n", " indeed.\n", 1),
        "BUY!! NOW!! " + " ".join(f"{word}!!" for word in clean_texts[1].split()),
        f"Home | News | Contact\n{clean_texts[2]}",
        f"{clean_texts[3]}\n{benchmark_text}",
        # The password is a dummy test value.
        f"{clean_texts[4]} password=Zq8vLw2x then.",
        None,
    ]
    pq.write_table(make_documents_table(texts), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    rows_by_id = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    expected_texts = {
        0: clean_texts[0],
        4: clean_texts[2],
        6: f"{clean_texts[4]} password=[SECRET] then.",
    }
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == expected_texts
    for doc_id, row in rows_by_id.items():
        (token_ids,) = tokenizer.encode(pa.array([expected_texts[doc_id]])).to_pylist()
        assert (row["token_ids"], row["n_tokens"]) == (token_ids, len(token_ids))
        assert (row["n_chars"], row["source"]) == (
            len(expected_texts[doc_id]),
            f"site{doc_id}",
        )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    original_fit = latent.fit_latent_space
    fit_row_counts = []

    def fit_spy(texts_df, *args, **kwargs):
        fit_row_counts.append(texts_df.count())
        return original_fit(texts_df, *args, **kwargs)

    monkeypatch.setattr(latent, "fit_latent_space", fit_spy)
    texts = [random_prose(20, seed) for seed in range(2_500)]
    pq.write_table(
        pa.table({"item_id": [1], "text": texts[:1]}), tmp_path / "benchmark.parquet"
    )
    docs_df = spark.createDataFrame(make_documents_table(texts))
    rows_by_id = by_id(corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path)))
    assert fit_row_counts == [2_501] and sorted(rows_by_id) == list(range(1, 2_500))


def test_empty_corpus_returns_empty_dataframe(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    benchmark_table = pa.table({"item_id": [1], "text": [random_prose(40, "item")]})
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["token_ids", "n_tokens"] and result_df.isEmpty()


@pytest.mark.parametrize(
    "name, unwanted",
    [
        ("quality_rules", "Exchange|Python"),
        ("near_dedup", "Exchange hash"),
        ("decontamination", "Exchange"),
        ("secret_scan", "Python"),
        ("bpe_encoding", "Exchange"),
    ],
)
def test_stage_plan_avoids_unnecessary_exchanges_and_udfs(
    spark, sample_folder, plan_of, name, unwanted
):
    docs_df = read_corpus_table(spark, sample_folder, "documents")
    plan = plan_of(dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_folder))
    assert not re.search(unwanted, plan) and plan.count("ArrowEvalPython") <= 1

"""Code lengths match a reference PPM coder and identify the language of held-out documents."""

import pyarrow as pa
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.language import identify_languages, train_language_model
from tests.llm import brute_force
from tests.llm.support import by_id, collect_column, make_documents_df, random_prose
from tests.support import read_rows

TRAINING_TEXTS = {
    "aa": [random_prose(300, 1), random_prose(50, 2), "x"],
    "bb": [random_prose(200, 3, ["ré", "ß", "на", "ka", "語"])],
}


def make_training_df(spark, texts_by_lang=TRAINING_TEXTS):
    rows = [
        dict(text=text, lang=lang)
        for lang, texts in texts_by_lang.items()
        for text in texts
    ]
    return make_documents_df(
        spark, [*rows, dict(text=None, lang="cc"), dict(text="no label", lang=None)]
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    texts = [random_prose(40, 4), "", "ré\0 на😀語", "x", TRAINING_TEXTS["bb"][0][:99]]
    actual = train_language_model(
        make_training_df(spark).repartition(3), order
    ).code_lengths(pa.array(texts))
    for bits, lang_texts in zip(actual.T, TRAINING_TEXTS.values(), strict=True):
        counts = brute_force.context_counts(lang_texts, order)
        assert bits == pytest.approx(
            [brute_force.ppm_code_length(text, counts, order) for text in texts]
        )


def test_max_examples_caps_distinct_texts_per_language(spark):
    texts = [f"{i:03}" for i in range(400)]
    texts_by_lang = {"aa": texts + texts[:1] * 200, "bb": texts[:7] * 3}
    models = [
        train_language_model(
            make_training_df(spark, texts_by_lang).repartition(n_partitions),
            order=0,
            max_examples=50,
        )
        for n_partitions in (1, 5)
    ]
    assert [tree.counts.sum() for tree in models[0].trees.values()] == [3 * 50, 3 * 7]
    single_partition_bits, multi_partition_bits = (
        model.code_lengths(pa.array(texts)) for model in models
    )
    assert single_partition_bits == pytest.approx(multi_partition_bits)


def test_probabilities_sum_to_one_per_context(spark):
    model = train_language_model(make_training_df(spark), order=3)
    for context in (b" th", b"zzz", b"ka "):
        ngrams = pa.array(
            [int.from_bytes(context + bytes([byte])) for byte in range(256)]
        )
        bits = model.trees["aa"].code_lengths(ngrams.to_numpy(), order=3)
        assert (2**-bits).sum() == pytest.approx(1)


def test_handles_ties_non_alphabetic_text_and_empty_model(spark):
    docs = make_documents_df(spark, ["word", "語", "12 + ½", "", None])
    tied_model = train_language_model(
        make_training_df(spark, {"zz": ["same"], "aa": ["same"]})
    )
    assert (
        collect_column(identify_languages(docs, tied_model), "lang_pred")
        == ["aa"] * 2 + ["und"] * 3
    )
    assert collect_column(identify_languages(docs, tied_model), "score") == [
        0.5,
        0.5,
        0,
        0,
        0,
    ]
    empty_model_result = identify_languages(
        docs, train_language_model(make_training_df(spark, {}))
    )
    assert set(collect_column(empty_model_result, "lang_pred")) == {"und"}


def test_accuracy_on_held_out_documents(spark, sample_folder):
    predictions = by_id(queries.document_languages(spark, sample_folder))
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    held_out = [doc_id for doc_id in labels if predictions[doc_id]["held_out"]]
    assert held_out == [
        doc_id for doc_id in labels if brute_force.assign_fold(doc_id, 5) == 0
    ]
    assert sum(
        predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)


def test_sample_corpus_code_lengths_match_reference(spark, sample_folder):
    predictions = by_id(queries.document_languages(spark, sample_folder))
    rows = read_rows(sample_folder, "documents")
    texts_by_lang = {}
    for row in rows:
        if brute_force.assign_fold(row["doc_id"], 5):
            texts_by_lang.setdefault(row["lang"], set()).add(row["text"])
    counts = {
        lang: brute_force.context_counts(texts, 4)
        for lang, texts in texts_by_lang.items()
    }
    for row in rows[::25]:
        prediction = predictions[row["doc_id"]]
        if prediction["lang_pred"] != "und":
            expected = brute_force.ppm_code_length(
                row["text"], counts[prediction["lang_pred"]], 4
            )
            assert prediction["code_bits"] == pytest.approx(expected)

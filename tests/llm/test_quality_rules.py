"""Quality rules remove failing lines, reject documents that lose too much text, and report exact statistics."""

import random
import re

from ledgerlake.llm import queries
from ledgerlake.llm.quality_rules import LINE_RULES, QualityThresholds, clean_documents
from tests.llm import brute_force
from tests.llm.support import by_id, collect_column, make_documents_df, random_prose


def assert_stats_match(rows_by_id, texts):
    for doc_id, text in texts.items():
        expected = brute_force.compute_text_stats(text)
        assert {name: rows_by_id[doc_id][name] for name in expected} == expected, text
        assert not (expected["base_failed"] and rows_by_id[doc_id]["kept"])


def test_stats_match_brute_force_on_random_texts(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "b ",
        "A",
        "\r",
        "\n",
        "\v",
        "\xa0",
        "😀",
        "<|",
        "#",
        "\t\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    texts += ["a " * length for length in range(8)] + [None, "a b " * 50_000]
    rows_by_id = by_id(clean_documents(make_documents_df(spark, texts)))
    assert_stats_match(rows_by_id, dict(enumerate(texts)))


def test_each_rule_removes_only_matching_lines(spark):
    rule_by_line = {
        "Home | News | Contact us.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "© Made-up Ltd. All Rights Reserved.": "boilerplate",
        "a heading": "punctuation",
        "BUY!! NOW!! $$$ cheap.": "punctuation",
        "It holds that a > b.": None,
        "He asked: “Why?”": None,
        "これは文です。": None,
        "The privacy policy " + random_prose(30, 1).replace("\n", " "): None,
        " \t": None,
    }
    body = random_prose(100, 2)
    rows_by_id = by_id(
        clean_documents(
            make_documents_df(spark, [f"{line}\n{body}" for line in rule_by_line])
        )
    )
    for doc_id, (line, rule) in enumerate(rule_by_line.items()):
        row = rows_by_id[doc_id]
        assert row["kept"] and row["clean_text"] == (
            body if rule else f"{line}\n{body}"
        )
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        )


def test_boilerplate_phrases_are_configurable(spark):
    docs_df = make_documents_df(
        spark, ["Privacy policy.", "ÜBER UNS (c).", "über uns c."]
    )

    def count_removed_lines(*phrases):
        return collect_column(
            clean_documents(docs_df, QualityThresholds(boilerplate=phrases)),
            "n_boilerplate_lines",
        )

    assert count_removed_lines("über uns (c)") == [0, 1, 0]
    assert count_removed_lines() == count_removed_lines("") == [0, 0, 0]


def test_rejects_documents_that_lose_too_much_text(spark):
    body = "one two three four five six seven eight nine ten."
    texts = [
        body.ljust(69) + "\n" + "x" * n_removed_chars for n_removed_chars in (30, 31)
    ]
    texts.append(body.removeprefix("one ") + "\nx")
    assert collect_column(clean_documents(make_documents_df(spark, texts)), "kept") == [
        True,
        False,
        False,
    ]


def test_cleans_sample_corpus_without_shuffles_or_udfs(
    spark, sample_folder, sample_texts, sample_labels, plan_of
):
    rows_by_id = by_id(queries.document_cleaning(spark, sample_folder))
    assert_stats_match(rows_by_id, sample_texts)
    eligible_ids = [
        doc_id for doc_id in sample_labels if not rows_by_id[doc_id]["base_failed"]
    ]
    assert sum(
        rows_by_id[doc_id]["kept"] == sample_labels[doc_id] for doc_id in eligible_ids
    ) >= 0.98 * len(eligible_ids)

    cleaned_df = clean_documents(
        queries.read_corpus_table(spark, sample_folder, "documents")
    )
    plan = plan_of(cleaned_df.filter("kept"))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("split") == plan_of(cleaned_df).count("split")

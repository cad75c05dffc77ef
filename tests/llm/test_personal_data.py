"""Test PII patterns against reference regexes, the CRF against enumeration, and the tagger on held-out texts.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import itertools
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm import queries
from ledgerlake.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
    generate_weak_examples,
)
from ledgerlake.llm.personal_examples import plant_entities
from ledgerlake.llm.personal_patterns import match_patterns
from ledgerlake.llm.skip_chain import Field, Graph
from tests.llm.support import by_id, collect_column, make_documents_df, random_prose
from tests.support import collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)
    doubled = [2 * digit - 9 if digit > 4 else 2 * digit for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"a_@.+- ()é٣\n", "b.c", "0", "1.", "255.", "256", "4242", "42424242"]


def reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_spans(spark, tagger, texts):
    spans_per_doc = collect_column(
        find_personal_data(make_documents_df(spark, texts), tagger), "personal_data"
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_texts):
    return train_tagger(
        generate_weak_examples(
            make_documents_df(spark, list(sample_texts.values())[:750])
        )
    )


@pytest.fixture(scope="module")
def held_out(sample_texts):
    texts = list(sample_texts.values())
    return sorted(set(texts[750:]) - set(texts[:750]))


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_patterns_match_reference_regexes(fragments):
    assert match_patterns("".join(fragments)) == reference_matches("".join(fragments))


def test_patterns_run_in_linear_time_on_adversarial_input():
    start_time = time.perf_counter()
    for filler in ("a", "1", "a@", "1.", "1 ", "+1", "@a.", "+1 ("):
        match_patterns(filler * 200_000 + "@")
    assert match_patterns(f"1.2.3.{'0' * 9_000}4") == [("ip", 0, 9_007)]
    assert time.perf_counter() - start_time < 20


def test_sample_corpus_spans_match_reference(spark, sample_folder, sample_texts):
    rows_by_id = by_id(queries.document_personal_data(spark, sample_folder))
    assert rows_by_id.keys() == sample_texts.keys()
    for doc_id, row in rows_by_id.items():
        matches = reference_matches(sample_texts[doc_id])
        expected_spans, counts = ["%s:%d:%d" % match for match in matches], Counter(
            match[0] for match in matches
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        assert all(row[f"n_{kind}"] == counts[kind] for kind in REFERENCE_RULES)


@pytest.mark.parametrize(
    ("successors", "tolerance"),
    [
        pytest.param([[1, -1, 3, 4, -1], [3, -1, -1, -1, -1]], 0.01, id="tree"),
        pytest.param([[1, 2, 3, 4, -1], [4, -1, -1, -1, -1]], 0.03, id="loop"),
    ],
)
def test_crf_marginals_and_gradient_match_enumeration(successors, tolerance):
    rng = np.random.default_rng(2)
    tokens = np.arange(5)
    crf = Field(
        *[rng.normal(size=size).astype(np.float32) for size in ((6, 3), (2, 3, 3))]
    )
    crf.weights[0] = crf.weights[:, 0] = crf.potentials[:, 0] = crf.potentials[
        :, :, 0
    ] = 0
    graph = Graph(tokens[None] + 1, 1, np.array(successors))
    edge_types, source_nodes = np.nonzero(graph.successors >= 0)

    def count_label_pairs(labels):
        counts = np.zeros_like(crf.potentials)
        np.add.at(
            counts,
            (
                edge_types,
                labels[source_nodes],
                labels[graph.successors[edge_types, source_nodes]],
            ),
            1,
        )
        return counts

    labellings = np.array(list(itertools.product(range(3), repeat=5)))
    pair_counts = np.array([count_label_pairs(labels) for labels in labellings])
    scores = crf.weights[tokens + 1, labellings].sum(1) + np.tensordot(
        pair_counts, crf.potentials, 3
    )
    probabilities = np.exp(scores) / np.exp(scores).sum()
    marginals = np.tensordot(probabilities, np.eye(3)[labellings], 1)
    assert np.abs(crf.marginals(graph) - marginals).max() < tolerance
    gradient = crf.gradient(graph, labellings[200]).potentials
    expected = pair_counts[200] - np.tensordot(probabilities, pair_counts, 1)
    assert np.abs(gradient - expected)[:, 1:, 1:].max() < 2 * tolerance


def test_held_out_recall_precision_and_false_positive_rate(spark, tagger, held_out):
    texts, injected_spans = zip(*map(plant_entities, held_out))
    confusion_matrix = Counter()
    for text, expected, predicted in zip(
        texts, injected_spans, find_pii_spans(spark, tagger, texts)
    ):
        non_regex_spans = {*expected, *predicted} - set(reference_matches(text))
        confusion_matrix.update(
            (span in expected, span in predicted) for span in non_regex_spans
        )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.85
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.95

    clean_texts = [text for text in held_out if not re.search("[0-9@]", text)]
    assert (
        sum(map(bool, find_pii_spans(spark, tagger, clean_texts)))
        <= len(clean_texts) / 100
    )


def test_skip_edges_propagate_labels_to_distant_repeats_and_variants(spark, tagger):
    text_without_cues = (
        f"{random_prose(3_000, 1)} and Okonkwo took 555.201.8841 from Okonkwo's desk"
    )
    text_with_cues = (
        f"ask Mrs. Okonkwo or dial +1 (555) 201-8841 now. {text_without_cues}"
    )

    def extract_entities(model, text):
        return [
            (kind, text[start:end])
            for kind, start, end in find_pii_spans(spark, model, [text])[0]
        ]

    names = [("name", "Okonkwo"), ("name", "Okonkwo"), ("name", "Okonkwo's")]
    phones = [("phone", "+1 (555) 201-8841"), ("phone", "555.201.8841")]
    assert extract_entities(tagger, text_with_cues) == phones + names
    assert find_pii_spans(spark, tagger, [text_with_cues, text_without_cues])[1] == []
    linear_chain_crf = tagger.field._replace(
        potentials=tagger.field.potentials * [[[1]], [[0]], [[0]]]
    )
    assert phones[1] not in extract_entities(
        tagger._replace(field=linear_chain_crf), text_with_cues
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, tagger):
    long_text = (
        f"{random_prose(200_000, 2)} {'é' * 30_000} 😀 jo@mail.example, 10.0.0.1."
    )
    rows = [
        *[dict(doc_id=1, text="10.0.0.1")] * 2,
        dict(doc_id=None, text=long_text),
        None,
        "",
        " .\n:",
    ]
    colliding_columns = dict.fromkeys(
        ["personal_data", "spans", "shard", "_spare_0"], F.lit("mine")
    )
    docs_df = make_documents_df(spark, rows).withColumns(colliding_columns)
    result = collect_rows(redact_personal_data(docs_df, tagger, marker="#"))
    expected = [
        "#",
        "#",
        long_text.replace("jo@mail.example, 10.0.0.1", "#, #"),
        None,
        "",
        " .\n:",
    ]
    assert [row["redacted_text"] for row in result] == expected
    assert {row["spans"] for row in result} == {"mine"}

    for empty_texts in ([], [None, ""]):
        untrained_tagger = train_tagger(
            generate_weak_examples(
                make_documents_df(spark, empty_texts).withColumns(colliding_columns)
            )
        )
        assert find_pii_spans(spark, untrained_tagger, empty_texts) == [[]] * len(
            empty_texts
        )
        assert find_pii_spans(spark, untrained_tagger, ["Dr. Who at 10.0.0.1"]) == [
            [("ip", 11, 19)]
        ]

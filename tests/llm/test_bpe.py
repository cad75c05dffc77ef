"""Token IDs and decoded text match the reference `tokenizers` library."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.batches import sizes_to_offsets, to_list_array
from ledgerlake.llm.bpe import Tokenizer, decode_tokens
from ledgerlake.llm.merge_tree import Merges
from tests.llm import brute_force
from tests.llm.support import by_id, collect_column

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|EndOfText|>",
    "'S",
    "'ll",
    " ",
    "\x1c",
    "\x85",
    "İ",
    "ΑΣ",
    "e\u0301",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        queries.tokenizer_file(queries.WORD_TOKENIZER)
    )


def assert_matches_reference(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert tokenizer.decode(ids).to_pylist() == decoded


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_text_matches_reference(tokenizer, library, texts):
    assert_matches_reference(tokenizer, library, texts)


def test_latin_characters_and_long_words_match_reference(tokenizer, library):
    texts = [
        f"a{chr(codepoint)}{chr(codepoint)}1 {chr(codepoint)}"
        for codepoint in range(0x300)
    ]
    assert_matches_reference(
        tokenizer, library, [*texts, "a" * 30_001, "=" * 999, "thetion" * 999]
    )


@pytest.mark.parametrize("n_words", [5, 500])
def test_applies_leftmost_lowest_rank_merge_first(n_words):
    rules = {(3, 0): 6, (0, 0): 2, (0, 1): 3, (2, 2): 4, (1, 2): 5, (4, 3): 7}

    def reference_merge(word):
        for pair, merged in rules.items():
            if pair in (pairs := brute_force.ngrams(word, 2)):
                pos = pairs.index(pair)
                return reference_merge([*word[:pos], merged, *word[pos + 2 :]])
        return word

    rng = random.Random(n_words)
    words = [rng.choices([0, 0, 1], k=rng.randrange(34)) for _ in range(n_words)]
    merges = Merges(np.array([(*pair, merged) for pair, merged in rules.items()]))
    merged = merges.apply(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    assert to_list_array(*merged).to_pylist() == list(map(reference_merge, words))


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(0, None), (1, []), (2, [None, 320, -1, 10**6, 49407])]
    ids_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_column(decode_tokens(ids_df, tokenizer), "decoded") == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer_file():
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(queries.tokenizer_file("byte_bpe_50k.json"))


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts, library):
    def expected_row(doc_id):
        ids = library.encode(sample_texts[doc_id], add_special_tokens=False).ids
        return dict(
            doc_id=doc_id,
            n_tokens=len(ids),
            ids_sha256=brute_force.sha256(" ".join(map(str, ids))),
            decoded_sha256=brute_force.sha256(
                library.decode(ids, skip_special_tokens=False)
            ),
        )

    actual = by_id(queries.document_tokens(spark, sample_folder))
    assert actual == {doc_id: expected_row(doc_id) for doc_id in sample_texts}

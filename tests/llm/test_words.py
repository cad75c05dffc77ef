"""Word hashes identify the words of each text, independent of adjacent texts in the batch."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.batches import text_slices, to_utf8_buffers
from ledgerlake.llm.words import lcs_length, split_words
from tests.llm import brute_force

TEXT_FRAGMENTS = ["a", "b", "\0", "é", "\xa0", "aaaaaaaa", " ", "\n", "\v", "\x1c"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    array = pa.array(["before", *texts], pa.string())[1:]
    words = split_words(array)
    utf8_bytes = to_utf8_buffers(array)[0].tobytes()
    decoded_words = [
        utf8_bytes[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    expected = list(map(brute_force.words, texts))
    assert [decoded_words[words.of(row)] for row in range(len(texts))] == expected

    for length in (1, 3):
        ngrams = [
            tuple(doc_words[i : i + length])
            for doc_words in expected
            for i in range(len(doc_words))
        ]
        hashes = words.grams(length).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_slices_cover_each_text_exactly_once(texts, limit):
    batches = [
        texts[row_slice]
        for row_slice in text_slices(pa.array(texts, pa.string()), limit)
    ]
    assert all(batches) and [text for batch in batches for text in batch] == texts


@given(st.text("abc"), st.text("abcd"))
@settings(deadline=None, database=None)
def test_lcs_length_matches_brute_force(left, right):
    assert lcs_length(left, right) == brute_force.common_subsequence(left, right)

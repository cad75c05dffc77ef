"""Tokenize texts and build the PII tagger's input graph: tokens, features and skip edges."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    to_utf8_buffers,
)
from ledgerlake.llm.personal_patterns import KINDS, Span, match_patterns
from ledgerlake.llm.skip_chain import Graph
from ledgerlake.llm.words import WHITE_SPACE, Words, mix64, split_words

EDGE_KINDS = ("next", "repeated", "similar")

_SEPARATORS = WHITE_SPACE + b',;!?"<>'
_TRAILING_PUNCTUATION = b".:"
_CHAR_CLASSES = (string.digits, "@", ".", "-", "+", "(", ":", "[", "*", "'", "/=_")
_DIGIT, _AT = 1, 2
_LETTER, _CAPITAL, _SHOUTED = (1 << len(_CHAR_CLASSES) + bit for bit in range(3))
_CHAR_CLASS_IDS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Uppercase lookup for code points of up to two UTF-8 bytes, which cover Latin, Greek and Cyrillic.
_IS_CAPITAL = np.array([chr(code_point).isupper() for code_point in range(1 << 11)])
_MAX_SHAPE_LENGTH = 40
_MIN_STEM_LENGTH = 3
_PLAIN_WORD = 1
_N_LOCAL_TEMPLATES = 9


class Tokens:
    """The tokens of a batch of texts, with trailing punctuation stripped.

    Attributes:
        matches: The spans found by `match_patterns` in each text.
        matched: Each token's label from those spans: its 1-based index in `KINDS`, or 0 for none.
    """

    def __init__(self, texts: pa.Array):
        data, text_bounds = to_utf8_buffers(texts)
        padded = np.append(data, np.frombuffer(b"  ", np.uint8))
        class_ids = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_IDS), np.uint8)
        symbol_idx = np.flatnonzero(class_ids > 0)
        is_last = np.isin(padded[symbol_idx + 1], list(_SEPARATORS)) | np.isin(
            symbol_idx + 1, text_bounds
        )
        is_trailing = is_last & np.isin(data[symbol_idx], list(_TRAILING_PUNCTUATION))
        self._lowered = to_utf8_buffers(pc.ascii_lower(texts))[0].copy()
        self._lowered[symbol_idx[is_trailing]] = ord(" ")
        self._words = words = split_words(
            _to_string_array(self._lowered, text_bounds), _SEPARATORS
        )
        self._rows = segment_ids(words.bounds)
        self._gaps = padded[words.ends] * (words.ends < text_bounds[self._rows + 1])
        self._classes = _classes(padded, words, symbol_idx[~is_trailing], class_ids)

        continuation_idx = np.flatnonzero(data >> 6 == 0b10)
        self._text_starts, self._starts, self._ends = (
            offsets - np.searchsorted(continuation_idx, offsets)
            for offsets in (text_bounds, words.starts, words.ends)
        )
        self.matches: list[list[Span]] = [[]] * len(texts)
        digit_or_at_idx = symbol_idx[
            1 << class_ids[symbol_idx].astype(int) - 1 & (_DIGIT | _AT) > 0
        ]
        for row in np.unique(
            np.searchsorted(text_bounds, digit_or_at_idx, "right") - 1
        ).tolist():
            self.matches[row] = match_patterns(texts[row].as_py())
        self.matched, self._successors = self.labels(self.matches), self._edges()

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to token labels. If spans overlap, the first takes precedence."""
        labels = np.zeros(len(self._rows), np.int64)
        for offset, text_spans in zip(self._text_starts.tolist(), spans):
            for kind, start, end in reversed(text_spans):
                first = np.searchsorted(self._ends, offset + start, "right")
                labels[first : np.searchsorted(self._starts, offset + end)] = (
                    KINDS.index(kind) + 1
                )
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert token labels back to spans: one per run of equal labels, split at punctuation."""
        continues = (np.diff(labels) == 0) & (self._successors[0, :-1] >= 0)
        first_idx = np.flatnonzero((labels > 0) & ~np.append(False, continues))
        last_idx = np.flatnonzero((labels > 0) & ~np.append(continues, False))
        spans = [[] for _ in self.matches]
        offsets = self._text_starts[self._rows[first_idx]]
        extents = self._starts[first_idx] - offsets, self._ends[last_idx] - offsets
        runs = np.column_stack([self._rows[first_idx], labels[first_idx], *extents])
        for row, label, *extent in runs.tolist():
            spans[row].append(Span(KINDS[label - 1], *extent))
        return spans

    def features(self) -> np.ndarray:
        """Return feature hashes with a row per template and a column per token (0 if absent).

        Plain lowercase words, which make up nearly all tokens, get no context features.
        """
        word_hashes = self._words.hashes
        positions = segment_positions(self._words.bounds)
        length = np.minimum(self._words.ends - self._words.starts, _MAX_SHAPE_LENGTH)
        shapes = self._classes << 8 | length * (self._classes & _DIGIT)
        shapes_with_sep = shapes << 8 | self._gaps
        candidates = np.flatnonzero(self._classes != _LETTER)

        def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
            return values.take(candidates - offset, mode="wrap") * (
                positions[candidates] >= offset
            )

        def degree(successors: np.ndarray) -> np.ndarray:
            return (
                np.bincount(successors + 1, minlength=len(successors) + 1)[1:]
                + (successors >= 0)
            )[candidates]

        classes = self._classes[candidates]
        shape = shapes[candidates]
        shares_class = (
            self._classes & self._classes[self._successors[0]] & (_DIGIT | _CAPITAL) > 0
        )
        n_same_class = degree(np.where(shares_class, self._successors[0], -1))
        n_repeated, n_similar = map(degree, self._successors[1:])
        templates = (
            [self.matched[candidates]],
            [classes],
            [shape],
            [word_hashes[candidates]],
            [classes & _DIGIT, lag(word_hashes)],
            [classes & _DIGIT, lag(word_hashes), lag(word_hashes, 2)],
            [shape, lag(shapes_with_sep)],
            [
                shapes_with_sep[candidates],
                (shapes * (positions > 0)).take(candidates + 1, mode="wrap"),
            ],
            [classes, n_same_class],
            # The remaining templates apply only to tokens with a skip edge.
            [classes & _DIGIT, n_repeated > 0],
            [classes & _DIGIT, n_similar > 0],
            [classes & _DIGIT, n_same_class, n_repeated],
            [classes, n_same_class, n_repeated, n_similar],
            [classes, lag(self._gaps) == ord(" "), n_repeated],
        )
        hashes = np.zeros((len(templates), len(word_hashes)), np.uint64)
        hashes[0] = _PLAIN_WORD
        for template_id, parts in enumerate(templates):
            combined = np.full(len(candidates), template_id + 1, np.uint64)
            for part in parts:
                combined = mix64(combined) + part.astype(np.uint64)
            hashes[template_id, candidates] = combined
        hashes[_N_LOCAL_TEMPLATES:, candidates[n_repeated + n_similar == 0]] = 0
        return hashes.view(np.int64)

    def graph(self, known_features: pa.Array) -> Graph:
        """Build the token graph with `EDGE_KINDS` edges, keeping only `known_features`."""
        features = self.features()
        nonzero_idx = np.flatnonzero(features != 0)
        feature_ids = pc.index_in(features.take(nonzero_idx), known_features)
        features.put(nonzero_idx, feature_ids.fill_null(-1).to_numpy() + 1)
        return Graph(features, _N_LOCAL_TEMPLATES, self._successors)

    def _edges(self) -> np.ndarray:
        """Link adjacent tokens not separated by punctuation, and add skip edges within each text.

        Skip edges connect tokens that are capitalized or contain a digit or `@`. Each points only
        to the next mention, so n mentions have n - 1 edges. Distinct tokens are similar if they
        share their last four digits or, without digits, their letters up to the first non-letter.
        """
        successors = np.full((len(EDGE_KINDS), len(self._rows)), -1)
        adjacent_idx = np.flatnonzero(
            (np.diff(self._rows) == 0) & (self._gaps[:-1] == ord(" "))
        )
        successors[0, adjacent_idx] = adjacent_idx + 1

        candidates = np.flatnonzero(self._classes & (_CAPITAL | _DIGIT | _AT))
        first_mentions = self._link(
            successors[1], candidates, self._words.hashes[candidates]
        )
        stems = self._stems(first_mentions)
        has_stem = pc.binary_length(stems).to_numpy() >= _MIN_STEM_LENGTH
        stem_ids = stems.dictionary_encode().indices.to_numpy()
        self._link(successors[2], first_mentions[has_stem], stem_ids[has_stem])
        return successors

    def _link(
        self, successors: np.ndarray, tokens: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Link each token to the next one with the same key in its text, unless they are adjacent.

        Updates `successors` in place and returns the first token for each text and key.
        """
        order = np.argsort(keys, kind="stable")
        tokens, keys = tokens[order], keys[order]
        is_repeat = (np.diff(keys) == 0) & (np.diff(self._rows[tokens]) == 0)
        is_skip_edge = is_repeat & (np.diff(tokens) > 1)
        successors[tokens[:-1][is_skip_edge]] = tokens[1:][is_skip_edge]
        return np.sort(np.append(tokens[:1], tokens[1:][~is_repeat]))

    def _stems(self, tokens: np.ndarray) -> pa.Array:
        starts = self._words.starts[tokens]
        bounds = sizes_to_offsets(self._words.ends[tokens] - starts)
        strings = _to_string_array(
            self._lowered[starts[segment_ids(bounds)] + segment_positions(bounds)],
            bounds,
        )
        classes = self._classes[tokens]
        is_number = pa.array(classes & (_DIGIT | _AT) == _DIGIT)
        is_compound = pc.and_not(pa.array(classes & _LETTER - 1 > 0), is_number)
        digits = pc.replace_substring_regex(strings.filter(is_number), r"\D+", "")
        letters = pc.replace_substring_regex(strings.filter(is_compound), r"\PL.*", "")
        stems = pc.replace_with_mask(
            strings, is_number, pc.utf8_slice_codeunits(digits, -4)
        )
        return pc.replace_with_mask(stems, is_compound, letters)


def _classes(
    data: np.ndarray, words: Words, symbol_idx: np.ndarray, class_ids: np.ndarray
) -> np.ndarray:
    """Return a bitmask of character classes and capitalization flags for each word."""
    word_idx = np.searchsorted(words.starts, symbol_idx, "right") - 1
    has_letter = (
        np.bincount(word_idx, minlength=len(words.starts)) < words.ends - words.starts
    )
    byte0, byte1 = (data[words.starts + offset].astype(int) for offset in (0, 1))
    first_char = np.select(
        [byte0 < 0x80, byte0 < 0xE0], [byte0, (byte0 & 0x1F) << 6 | byte1 & 0x3F]
    )
    ends_upper = data[words.ends - 1] - np.uint8(ord("A")) < len(string.ascii_uppercase)
    classes = (
        has_letter * _LETTER
        | _IS_CAPITAL[first_char] * _CAPITAL
        | ends_upper * _SHOUTED
    )
    np.bitwise_or.at(classes, word_idx, 1 << class_ids[symbol_idx].astype(int) - 1)
    return classes


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )

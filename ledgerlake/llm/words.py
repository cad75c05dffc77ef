"""Vectorized tokenization of text batches into 64-bit word hashes."""

from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    to_utf8_buffers,
)

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LIMB_BITS = 63
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_MAX_ROLLED_WORDS = 16


class Words(NamedTuple):
    """A tokenized batch in which the words of text i span `bounds[i]` to `bounds[i + 1]`.

    `starts` and `ends` are byte offsets into the concatenated texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, text: int) -> slice:
        """Return the slice that selects the words of the text at the given index."""
        return slice(self.bounds[text], self.bounds[text + 1])

    def remaining(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at its text's end."""
        if length > _MAX_ROLLED_WORDS:
            return self._long_grams(length)
        last_word_indices = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ngram_hashes = self.hashes
        for _ in range(length - 1):
            shifted = np.roll(ngram_hashes, -1)
            shifted[last_word_indices] = 0
            shifted *= _HASH_MULTIPLIER
            ngram_hashes = np.add(shifted, self.hashes, out=shifted)
        return mix64(ngram_hashes)

    def _long_grams(self, length: int) -> np.ndarray:
        """Compute the same polynomial hashes from prefix sums, at a cost independent of length."""
        n_words = len(self.hashes)
        powers, inverses = (
            np.cumprod(np.full(n_words, base))
            for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
        )
        prefix_sums = np.cumsum(np.pad(self.hashes * powers, (1, 0)))
        ends = np.arange(n_words) + np.minimum(self.remaining(), length)
        return mix64((prefix_sums[ends] - prefix_sums[:-1]) * inverses)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize texts into maximal runs of non-separator bytes. `separators` must be ASCII."""
    data, text_bounds = to_utf8_buffers(texts)
    padded = data.tobytes() + bytes(8)
    mask_bytes = padded.translate(bytes(byte not in separators for byte in range(256)))
    in_word = np.frombuffer(mask_bytes, bool, len(data))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    hashes = _hash_runs(padded, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, text_bounds), starts, ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lcs_length(sequence: Sequence[Hashable], other: Sequence[Hashable]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[Hashable, int] = {}
    for position, word in enumerate(sequence):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(sequence)) - 1
    for mask in filter(None, map(position_masks.get, other)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(sequence) - row.bit_count()


def batch_lcs_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute `lcs_length` for a batch of byte string pairs, using multi-limb bit vectors."""
    left_matrix = _to_byte_matrix(left)
    right_matrix = _to_byte_matrix(right)
    position_masks = np.zeros(
        (len(left_matrix) // _LIMB_BITS + 1, 256 * len(left) + 1), np.uint64
    )
    for position, codes in enumerate(left_matrix):
        position_masks[position // _LIMB_BITS][codes] |= np.uint64(
            1 << position % _LIMB_BITS
        )
    position_masks[:, -1] = 0
    full_mask = np.uint64((1 << _LIMB_BITS) - 1)
    row = np.full((len(position_masks), len(left)), full_mask)
    for codes in right_matrix:
        matched = row & position_masks.take(codes, axis=1)
        total = row + matched
        for limb in range(1, len(row)):
            total[limb] += total[limb - 1] >> _LIMB_BITS
        row = (total | (row - matched)) & full_mask
    return np.bitwise_count(row ^ full_mask).sum(axis=0, dtype=np.int64)


def _to_byte_matrix(strings: pa.Array) -> np.ndarray:
    """Encode string i as a matrix column of `256 * i + byte` values, padded with -1."""
    data, bounds = to_utf8_buffers(strings)
    sizes = np.diff(bounds)
    matrix = np.full((len(sizes), sizes.max(initial=0)), -1)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        256 * segment_ids(bounds) + data
    )
    return np.ascontiguousarray(matrix.T)


def _hash_runs(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte run in full, in 8-byte blocks."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_runs = np.flatnonzero(lengths > 8)
    bounds = sizes_to_offsets((lengths[long_runs] - 1) // 8)
    run_ids = long_runs[segment_ids(bounds)]
    offsets = 8 + 8 * segment_positions(bounds)
    tail_blocks = (
        blocks[starts[run_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[run_ids] - offsets, 8)]
    )
    hashes[long_runs] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64)), bounds[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)

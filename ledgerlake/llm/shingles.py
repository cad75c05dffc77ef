"""Task-local MinHash signatures and exact Jaccard similarity for sets of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    to_struct_array,
    text_slices,
)
from ledgerlake.llm.words import mix64, split_words

SIGNATURE_LENGTH = 128
SIGNATURE_DTYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 100_000


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets.

    A text with fewer than `length` words yields a single shingle containing all of its words.
    """
    hash_sets = []
    for rows in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[rows]))
        ngrams = words.grams(length)
        for row in range(len(words.bounds) - 1):
            hashes = ngrams[words.of(row)]
            hashes = np.sort(hashes[: max(len(hashes) - length + 1, 1)])
            hash_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return np.concatenate(hash_sets), sizes_to_offsets(
        [len(hash_set) for hash_set in hash_sets]
    )


def sketch(length: int, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle count, 128-bit `fingerprint` and MinHash `signature`.

    Each signature has `SIGNATURE_LENGTH` values.
    """
    shingles, offsets = shingle_sets(texts, length)
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    hashes32 = shingles.astype(np.uint32)
    signatures = np.zeros((SIGNATURE_LENGTH, len(texts)), SIGNATURE_DTYPE)
    permuted = np.empty_like(hashes32)
    for row, multiplier in zip(signatures, _MULTIPLIERS):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    sums = [
        segment_sums(hashes.view(np.int64), offsets)
        for hashes in (shingles, mix64(shingles))
    ]
    return to_struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array(
            map(np.ndarray.tobytes, np.column_stack(sums)), pa.binary()
        ),
        signature=pa.array(map(np.ndarray.tobytes, signatures.T), pa.binary()),
    )


def cluster_by_jaccard(texts: pa.Array, length: int, min_percent: int) -> np.ndarray:
    """Label each text with the smallest index in its connected component.

    Two texts share an edge when their Jaccard similarity is at least `min_percent` percent.
    """
    shingles, offsets = shingle_sets(texts, length)
    sizes = np.diff(offsets)
    text_ids = segment_ids(offsets)
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    n_batches = len(shingles) // _SHINGLES_PER_BATCH + 1
    batch_ids = shingles % np.uint64(n_batches)
    for batch_id in range(n_batches):
        batch_indices = np.flatnonzero(batch_ids == batch_id)
        encoded = pa.array(shingles[batch_indices]).dictionary_encode()
        incidence = np.zeros((len(texts), len(encoded.dictionary)), np.float32)
        incidence[text_ids[batch_indices], encoded.indices.to_numpy()] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )

    labels = np.arange(len(texts))
    while (
        (min_labels := np.where(adjacency, labels, len(texts)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels

"""TF-IDF passage vectors and latent semantic analysis using a distributed randomized SVD.

Each text is split into blocks of `BLOCK_WORDS` words; a passage is a sliding window of two blocks.
Terms are hashes of lowercased words with punctuation removed. Terms are deduplicated within each
block so that a repeated word cannot dominate a passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    dense_sum_over_partitions,
    segment_ids,
    segment_positions,
    sliced,
    sum_over_partitions,
)
from ledgerlake.llm.words import Words, split_words

BLOCK_WORDS = 16
SLICE_BYTES = 1 << 18
MAX_RESIDUAL_AXES = 256

_TERM_BITS = 18
# Term 0 is reserved for block padding and has zero weight.
_N_TERMS = (1 << _TERM_BITS) + 1
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Punctuation and whitespace in the Latin-1, General Punctuation and CJK Unicode blocks.
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_OVERSAMPLING = 8
# Dense matrix multiplication is cheaper for terms in more than this fraction of a batch's blocks.
_DENSITY_THRESHOLD = 1 / 32


class Passages(NamedTuple):
    """Passages from a batch of texts, each with its source `row`, first word and first block."""

    words: Words
    blocks: np.ndarray
    row: np.ndarray
    first_word: np.ndarray
    first_block: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term IDs per selected passage."""
        first_blocks = self.first_block[indices]
        return np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])

    def add_up(self, block_values: np.ndarray) -> np.ndarray:
        """Sum the values of each passage's two blocks."""
        return block_values[self.first_block] + block_values[self.first_block + 1]

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage vector, treating its two blocks as orthogonal."""
        weights = idf[self.blocks]
        return np.sqrt(self.add_up(np.einsum("ij,ij->i", weights, weights)))


class LatentSpace(NamedTuple):
    """IDF-weighted term `vectors` and a term-to-row lookup. Out-of-vocabulary terms use row 0."""

    row_of_term: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage into the latent space."""
        block_vectors = np.zeros(
            (len(passages.blocks), self.vectors.shape[1]), np.float32
        )
        for rows in self.row_of_term[passages.blocks.T]:
            block_vectors += self.vectors.take(rows, axis=0)
        return passages.add_up(block_vectors)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation."""
    cleaned_texts = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    return split_words(pc.utf8_lower(cleaned_texts), _ASCII_SEPARATORS)


def words_to_term_ids(words: Words) -> np.ndarray:
    """Map each word's hash to a term ID."""
    return (words.hashes >> 64 - _TERM_BITS) + 1


def split_passages(texts: pa.Array) -> Passages:
    """Split full texts into passages. A single-block text yields one; an empty text yields none."""
    words = tokenize_normalized(texts)
    n_words = np.diff(words.bounds)
    n_blocks = -(-n_words // BLOCK_WORDS)
    block_offsets = sizes_to_offsets(n_blocks + (n_blocks == 1))
    shifts = np.repeat(block_offsets[:-1] * BLOCK_WORDS - words.bounds[:-1], n_words)
    blocks = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
    blocks.ravel()[np.arange(len(shifts)) + shifts] = words_to_term_ids(words)
    blocks.sort()
    blocks[:, 1:] *= blocks[:, 1:] != blocks[:, :-1]

    offsets = sizes_to_offsets(np.maximum(np.diff(block_offsets) - 1, 0))
    rows = segment_ids(offsets)
    positions = segment_positions(offsets)
    return Passages(
        words, blocks, rows, positions * BLOCK_WORDS, block_offsets[rows] + positions
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's IDF over the `text` column, treating each block as a document."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts, n_blocks = np.zeros(_N_TERMS, np.int64), 0
        for batch in sliced(batches):
            blocks = split_passages(batch["text"]).blocks
            np.add.at(counts, blocks.ravel(), 1)
            n_blocks += len(blocks)
        counts[0] = n_blocks
        return counts

    counts = sum_over_partitions(texts.select("text"), count_terms, _N_TERMS)
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def fit_latent_space(
    texts: DataFrame,
    terms: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_steps: int = 1,
    residual_axes: int = 0,
) -> LatentSpace:
    """Estimate the top right singular vectors of the passage-term matrix A by randomized SVD.

    Follows Halko, Martinsson and Tropp (2011). A has one column per entry in `terms` and one row
    per passage of `text`, scaled so its squared norm is `weight`. A is never collected: tasks
    return only their partial sums of A^T A Q for a thin basis Q. Q is initialized randomly and
    converges towards the singular vectors with each power iteration.

    When passages far outnumber the rank, these vectors capture only frequent terms, which
    discriminate poorly between passages. `residual_axes` adds that many random projections to
    sketch the residual, which reaches its full weight at `MAX_RESIDUAL_AXES`.
    """
    term_ids = np.union1d(terms, [0])
    row_of_term = np.zeros(_N_TERMS, np.int32)
    row_of_term[term_ids] = np.arange(len(term_ids))

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            row_of_term, (basis * idf[term_ids, None]).astype(np.float32, "C")
        )

    def iter_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Passages, np.ndarray]]:
        for batch in sliced(batches, SLICE_BYTES):
            passages = split_passages(batch["text"])
            scale = np.sqrt(batch["weight"].to_numpy())[passages.row] / passages.norms(
                idf
            )
            yield passages, scale.astype(np.float32)[:, None]

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        space = build_space(basis)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros(space.vectors.shape, np.float32)
            for passages, scale in iter_passages(batches):
                block_vectors = np.zeros(
                    (len(passages.blocks), basis.shape[1]), np.float32
                )
                block_vectors[passages.first_block] = space.project(passages) * scale**2
                block_vectors[1:] += block_vectors[:-1].copy()
                _add_to_terms(product, row_of_term[passages.blocks], block_vectors)
            return product * idf[term_ids, None]

        return dense_sum_over_partitions(texts, sum_partition, basis.shape)

    def compute_projected_gram(basis: np.ndarray) -> np.ndarray:
        space = build_space(basis)
        shape = (basis.shape[1], basis.shape[1])

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            points = (
                space.project(passages) * scale
                for passages, scale in iter_passages(batches)
            )
            return sum((x.T @ x for x in points), np.zeros(shape))

        return dense_sum_over_partitions(texts, sum_partition, shape)

    rng = np.random.default_rng(0)
    basis = rng.standard_normal((len(term_ids), rank + _OVERSAMPLING))
    for _ in range(power_steps):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    rotation = np.linalg.eigh(compute_projected_gram(basis)).eigenvectors
    components = basis @ rotation[:, ::-1][:, :rank]
    sketch = rng.normal(0, MAX_RESIDUAL_AXES**-0.5, (len(term_ids), residual_axes))
    return build_space(
        np.hstack([components, sketch - components @ (components.T @ sketch)])
    )


def _add_to_terms(
    sums: np.ndarray, blocks: np.ndarray, block_vectors: np.ndarray
) -> None:
    """Scatter-add each block's vector to its terms' rows of `sums` in place, skipping row 0."""
    nonzero = np.flatnonzero(blocks)
    entries = np.sort(
        blocks.ravel()[nonzero].astype(np.int64) << 32 | nonzero // BLOCK_WORDS
    )
    block_ids = entries & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(entries >> 32, prepend=0))
    rows = entries[starts] >> 32
    sizes = np.diff(starts, append=len(entries))

    is_dense = sizes > _DENSITY_THRESHOLD * len(blocks)
    incidence = np.zeros((is_dense.sum(), len(blocks)), np.float32)
    incidence[
        segment_ids(sizes_to_offsets(sizes[is_dense])),
        block_ids[np.repeat(is_dense, sizes)],
    ] = 1
    sums[rows[is_dense]] += incidence @ block_vectors

    # Sort by descending frequency so that terms with unprocessed blocks always form a prefix.
    sparse_terms = np.argsort(-sizes)[len(incidence) :]
    totals = np.zeros((len(sparse_terms), sums.shape[1]), np.float32)
    n_remaining = len(sparse_terms) - np.cumsum(np.bincount(sizes[sparse_terms]))
    for offset, n_terms in enumerate(n_remaining[:-1]):
        totals[:n_terms] += block_vectors.take(
            block_ids[starts[sparse_terms[:n_terms]] + offset], axis=0
        )
    sums[rows[sparse_terms]] += totals

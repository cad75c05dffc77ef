"""One-bit quantization of rotated vectors, with error bounds for inner product estimates.

A vector x is rotated, and its code is the unit vector c with the signs of the result. The bits are
stored with the `alignment` <c, x> and the norm of the `residual` x - <c, x> c. For any query q,

    <q, x> = <c, x> <q, c> + <q - <q, c> c, residual>.

Popcounts give <q, c> up to the known quantization error of q, and Cauchy-Schwarz bounds the last
term. The codes follow Gao and Long (2024), but this bound is deterministic, not probabilistic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlake.llm.batches import flatten, to_utf8_buffers

CODE_SCHEMA = "bits binary, alignment double, residual double"

_QUERY_BITS = 4
# Double-precision rounding error stays well below this fraction of the product of two norms.
_ROUNDING_TOLERANCE = 1e-6


class Codes(NamedTuple):
    """Sign codes for a batch of vectors. `bits` has one row of 64-bit words per vector."""

    bits: np.ndarray
    n_ones: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Codes":
        """Load codes from the `CODE_SCHEMA` columns of a non-empty Arrow table."""
        bits = (
            to_utf8_buffers(table["bits"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(table), -1)
        )
        n_ones = np.bitwise_count(bits).sum(axis=1, dtype=np.float64)
        return cls(
            bits, n_ones, table["alignment"].to_numpy(), table["residual"].to_numpy()
        )

    def take(self, indices: np.ndarray) -> "Codes":
        """Select the codes at the given indices."""
        return Codes(*[field[indices] for field in self])


def random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_dimensions,) * 2))
    return q * np.where(np.diag(r) < 0, -1, 1)


def as_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Convert integer vectors to a zero-padded matrix with one row per vector."""
    values, offsets = flatten(vectors)
    matrix = np.zeros((len(vectors), n_dimensions), np.int64)
    matrix[np.arange(n_dimensions) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def encode(
    vectors: np.ndarray, rotation: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Rotate and quantize each row of `vectors`, returning the `CODE_SCHEMA` columns."""
    rotated = vectors @ rotation
    sqrt_dim = np.sqrt(len(rotation))
    alignment = np.abs(rotated).sum(axis=1) / sqrt_dim
    return {
        "bits": pa.array(map(np.ndarray.tobytes, _pack_bits(rotated > 0)), pa.binary()),
        "alignment": alignment,
        "residual": np.linalg.norm(
            np.abs(rotated) - alignment[:, None] / sqrt_dim, axis=1
        ),
    }


def estimate_inner_products(
    rotated_query: np.ndarray, codes: Codes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's estimated inner product with each vector and its absolute error bound."""
    min_value = rotated_query.min()
    sqrt_dim = np.sqrt(len(rotated_query))
    scale = (rotated_query.max() - min_value) / ((1 << _QUERY_BITS) - 1) or 1.0
    levels = np.rint((rotated_query - min_value) / scale).astype(np.int64)
    dequantized = min_value + scale * levels

    level_sums = np.zeros(codes.bits.shape, np.uint16)
    for bit_plane in _pack_bits(levels >> np.arange(_QUERY_BITS)[::-1, None] & 1):
        level_sums += level_sums + np.bitwise_count(codes.bits & bit_plane)
    masked_sums = (
        scale * level_sums.sum(axis=1, dtype=np.float64) + min_value * codes.n_ones
    )
    projection = (2 * masked_sums - dequantized.sum()) / sqrt_dim

    norm = np.linalg.norm(rotated_query) * (1 + _ROUNDING_TOLERANCE)
    max_error = (
        np.abs(rotated_query - dequantized).sum() / sqrt_dim
        + _ROUNDING_TOLERANCE * norm
    )
    ortho_norm = np.sqrt(norm**2 - np.maximum(np.abs(projection) - max_error, 0) ** 2)
    return (
        codes.alignment * projection,
        codes.alignment * max_error + codes.residual * ortho_norm,
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    words = np.zeros((len(bits), -(-bits.shape[1] // 64)), np.uint64)
    packed_bytes = np.packbits(bits, axis=1)
    words.view(np.uint8)[:, : packed_bytes.shape[1]] = packed_bytes
    return words

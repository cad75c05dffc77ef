"""An inverted file (IVF) index for inner-product search, tunable to a target recall.

Vectors are clustered into cells with spherical k-means, and each query is compared only with the
vectors in its nearest cells. The number of cells to probe depends on the data, so it is calibrated
on sample queries with known neighbors. Poorly clustered data needs more probes but keeps its recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from ledgerlake.llm.batches import sizes_to_offsets

VECTORS_PER_CELL = 256
"""The average number of vectors per cell."""

_K_MEANS_STEPS = 6
_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class CellIndex:
    """Vectors sorted by cell, with their original row indices in `numbers`."""

    vectors: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    centres: np.ndarray
    n_probes: int
    """The number of cells to search per query."""

    @classmethod
    def of(cls, vectors: np.ndarray) -> "CellIndex":
        """Build an index over `vectors`. Search is exhaustive until calibrated with `tuned`."""
        n_cells = math.ceil(len(vectors) / VECTORS_PER_CELL)
        unit_vectors = _l2_normalize(vectors)
        cell_ids = np.zeros(len(vectors), np.intp)
        centroids = unit_vectors[
            np.random.default_rng(0).permutation(len(vectors))[:n_cells]
        ]
        for _ in range(_K_MEANS_STEPS):
            for row_slice in _batch_slices(len(vectors), n_cells):
                cell_ids[row_slice] = (unit_vectors[row_slice] @ centroids.T).argmax(
                    axis=1
                )
            sums = np.zeros_like(centroids)
            np.add.at(sums, cell_ids, unit_vectors)
            centroids = _l2_normalize(sums)
        sort_order = np.argsort(cell_ids, kind="stable")
        offsets = sizes_to_offsets(np.bincount(cell_ids, minlength=n_cells))
        return cls(vectors[sort_order], sort_order, offsets, centroids, n_cells)

    def tuned(
        self,
        queries: np.ndarray,
        neighbor_ids: np.ndarray,
        recall: float,
        min_probes: int,
    ) -> "CellIndex":
        """Return an index with the fewest probes that achieve `recall` on the sample queries.

        `neighbor_ids` holds the original row index of each query's known neighbor.
        """
        if len(self.centres) <= min_probes or not len(queries):
            return self
        cell_ids = (
            np.searchsorted(
                self.bounds, np.argsort(self.numbers)[neighbor_ids], "right"
            )
            - 1
        )
        scores = queries @ self.centres.T
        cell_ranks = (
            scores >= np.take_along_axis(scores, cell_ids[:, None], axis=1)
        ).sum(axis=1)
        required_probes = int(np.quantile(cell_ranks, recall, method="higher"))
        return replace(self, n_probes=max(required_probes, min_probes))

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and vector indices with inner product >= `threshold`."""
        for query_ids, start, end in self._probes(queries):
            for row_slice in _batch_slices(len(query_ids), end - start):
                batch_ids = query_ids[row_slice]
                hits = np.flatnonzero(
                    queries[batch_ids] @ self.vectors[start:end].T >= threshold
                )
                query_idx, vector_idx = np.divmod(hits, end - start)
                yield batch_ids[query_idx], self.numbers[start + vector_idx]

    def _probes(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield (query indices, start, end) for each vector range and the queries that probe it."""
        if self.n_probes >= len(self.centres):
            yield np.arange(len(queries)), 0, len(self.vectors)
            return
        for row_slice in _batch_slices(len(queries), len(self.centres)):
            scores = queries[row_slice] @ self.centres.T
            cutoffs = np.partition(scores, -self.n_probes, axis=1)[:, -self.n_probes]
            for cell, is_probed in enumerate(scores.T >= cutoffs):
                yield row_slice.start + np.flatnonzero(is_probed), *self.bounds[
                    cell : cell + 2
                ]


def _batch_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    batch_size = max(_PRODUCTS_PER_BATCH // max(n_columns, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

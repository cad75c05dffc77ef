"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Internal
nodes store the minimum of their children, so the root is the leftmost lowest-rank merge. Each merge
updates three leaves in O(log n) time, and merging stops when the root has no mergeable pair.
"""

import numpy as np
import pandas as pd

from ledgerlake.llm.batches import sizes_to_offsets, segment_sums

_TOMBSTONE = -1
_ID_BITS = 32
_LEAVES_PER_BATCH = 1 << 17
# Below this many words, vectorized NumPy calls are slower than a per-word Python loop.
_MIN_VECTORIZED_WORDS = 12


class Merges:
    """A vocabulary's BPE merge rules: (left ID, right ID, merged ID) rows ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0] << _ID_BITS | rules[:, 1])
        self._merged = rules[:, 2].copy()
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._never = len(rules)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word and return the remaining symbols and their new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            word_ids = np.flatnonzero(depths == depth)
            batch_size = max(_LEAVES_PER_BATCH >> depth, 1)
            for batch in np.split(
                word_ids, range(batch_size, len(word_ids), batch_size)
            ):
                mask = np.arange(1 << depth) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(1 << depth))[mask]
                rows = np.full(mask.shape, _TOMBSTONE)
                rows[mask] = symbols[positions]
                if len(batch) >= _MIN_VECTORIZED_WORDS:
                    rows = self._merge_in_step(rows, depth)
                else:
                    rows = np.array(
                        [self._merge_word(row, depth) for row in rows.tolist()]
                    )
                symbols[positions] = rows[mask]
        is_valid = symbols != _TOMBSTONE
        return symbols[is_valid], sizes_to_offsets(segment_sums(is_valid, offsets))

    def _merge_word(self, symbols: list[int], depth: int) -> list[int]:
        """Apply merges to a single word padded to 2 ** depth symbols."""
        width, sentinel = 1 << depth, self._never << depth
        symbols = [*symbols, _TOMBSTONE]
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        tree = [sentinel] * (2 * width)

        def update_leaf(leaf: int) -> None:
            pair = symbols[leaf] << _ID_BITS | symbols[next_pos[leaf]]
            node = width + leaf
            value = self._rank_of.get(pair, self._never) << depth | leaf
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for leaf in range(width):
            update_leaf(leaf)
        while tree[1] < sentinel:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for leaf in (max(prev_pos[left], 0), left, right):
                update_leaf(leaf)
        return symbols[:width]

    def _merge_in_step(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Apply vectorized merges to a batch of words, using one segment tree per word.

        Each iteration applies the next merge to every word that still has one. Word w starts at
        offset 2 * width * w in the tree and the other flattened arrays.
        """
        n_words, width = rows.shape
        symbols = np.hstack([rows, np.full_like(rows, _TOMBSTONE)])
        tree = np.empty_like(symbols)
        tree[:, width:] = self._ranks(
            rows, symbols[:, 1 : width + 1]
        ) << depth | np.arange(width)
        for level in reversed(range(depth)):
            children = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        symbols, tree = symbols.ravel(), tree.ravel()
        next_pos = np.arange(1, len(tree) + 1)
        prev_pos = np.arange(-1, len(tree) - 1)
        starts = np.arange(n_words) * 2 * width
        while len(starts := starts[tree[starts + 1] >> depth < self._never]):
            roots = tree[starts + 1]
            left = starts + (roots & width - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[roots >> depth], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for slots in (np.maximum(prev_pos[left], starts), left, right):
                values = (
                    self._ranks(symbols[slots], symbols[next_pos[slots]]) << depth
                    | slots - starts
                )
                nodes = slots + width
                for _ in range(depth):
                    tree[nodes] = values
                    nodes, values = (nodes + starts) >> 1, np.minimum(
                        values, tree[nodes ^ 1]
                    )
                tree[nodes] = values
        return symbols.reshape(n_words, -1)[:, :width]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << _ID_BITS | right).ravel())
        return np.where(ranks < 0, self._never, ranks).reshape(left.shape)

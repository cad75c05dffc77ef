"""Count three-word windows within a task using a HAT-trie (Askitis and Sinha, 2007).

A window packs three word ids into one integer, padded with `END` if its text segment ends early.
Counts are stored in hash containers small enough to fit in the CPU cache. A full container that
covers several leading words is split by word id range. One that covers a single word bursts into a
new node, which partitions its windows by the next word. Inserts are vectorized over whole arrays.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlake.llm.batches import sizes_to_offsets
from ledgerlake.llm.words import mix64

END = 0
ID_BITS = 21
WINDOW_WORDS = 3

_EMPTY_SLOT = -1


def pack_windows(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Pack triples of word ids into integers, preserving lexicographic order."""
    return (first << ID_BITS | second) << ID_BITS | third


def word_at(windows: np.ndarray, depth: int) -> np.ndarray:
    """Return each window's word id at the zero-based position `depth`."""
    return windows >> ID_BITS * (WINDOW_WORDS - 1 - depth) & (1 << ID_BITS) - 1


class Container:
    """A hash table of window counts that uses linear probing."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray, room: int):
        self._refill(windows, counts, room)

    def add(self, windows: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts of `windows`, which must be distinct, using vectorized probing."""
        if 4 * (self.size + len(windows)) > 3 * len(self._windows):
            self._refill(*self.entries(), self.size + len(windows))
        slot_mask = len(self._windows) - 1
        slots = mix64(windows.view(np.uint64)).view(np.int64) & slot_mask
        while len(windows):
            was_empty = self._windows[slots] == _EMPTY_SLOT
            self._windows[slots[was_empty]] = windows[was_empty]
            is_match = self._windows[slots] == windows
            self._counts[slots[is_match]] += counts[is_match]
            self.size += np.count_nonzero(was_empty & is_match)
            collisions = np.flatnonzero(~is_match)
            windows = windows[collisions]
            counts = counts[collisions]
            slots = (slots[collisions] + 1) & slot_mask

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and their counts in arbitrary order."""
        occupied = np.flatnonzero(self._windows != _EMPTY_SLOT)
        return self._windows[occupied], self._counts[occupied]

    def _refill(self, windows: np.ndarray, counts: np.ndarray, room: int) -> None:
        n_slots = 2 << int(max(room, len(windows)) - 1).bit_length()
        self._windows, self._counts = np.full(n_slots, _EMPTY_SLOT), np.zeros(
            n_slots, np.int64
        )
        self.size = 0
        self.add(windows, counts)


class Node:
    """A trie node. Each child covers the word ids at `depth` from its first id up to the next child's."""

    def __init__(
        self, container_size: int, depth: int = 0, child: Container | None = None
    ):
        empty = np.zeros(0, np.int64)
        self.depth = depth
        self._container_size = container_size
        self._first_ids = [0]
        self.children = [child or Container(empty, empty, room=1)]
        self._burst_full_containers()

    @property
    def size(self) -> int:
        """The number of distinct windows."""
        return sum(child.size for child in self.children)

    def add(self, windows: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts of `windows`, which must be distinct and in ascending order."""
        starts = np.searchsorted(word_at(windows, self.depth), self._first_ids).tolist()
        for child, start, end in zip(
            self.children, starts, [*starts[1:], len(windows)]
        ):
            if start < end:
                child.add(windows[start:end], counts[start:end])
        self._burst_full_containers()

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all windows in the subtree and their counts."""
        windows, counts = zip(*[child.entries() for child in self.children])
        return np.concatenate(windows), np.concatenate(counts)

    def _burst_full_containers(self) -> None:
        ranges = zip(
            self._first_ids, [*self._first_ids[1:], 1 << ID_BITS], self.children
        )
        self._first_ids, self.children = zip(
            *[entry for child_range in ranges for entry in self._burst(*child_range)]
        )

    def _burst(
        self, first_id: int, end_id: int, child: "Container | Node"
    ) -> Iterator[tuple[int, "Container | Node"]]:
        """Yield (first id, child) pairs for a word id range, splitting or bursting an overfull container."""
        if isinstance(child, Node) or child.size <= self._container_size:
            yield first_id, child
        elif end_id - first_id == 1:
            yield first_id, Node(self._container_size, self.depth + 1, child)
        else:
            windows, counts = child.entries()
            word_ids = word_at(windows, self.depth)
            median = int(np.partition(word_ids, len(word_ids) // 2)[len(word_ids) // 2])
            is_majority = 2 * np.count_nonzero(word_ids == median) > len(word_ids)
            split_points = sorted({first_id, median, median + int(is_majority), end_id})
            buckets = np.searchsorted(split_points, word_ids, "right") - 1
            order = np.argsort(buckets.astype(np.uint8), kind="stable")
            offsets = sizes_to_offsets(
                np.bincount(buckets, minlength=len(split_points) - 1)
            )
            for bucket, indices in enumerate(np.split(order, offsets[1:-1])):
                container = Container(
                    windows[indices], counts[indices], room=2 * len(indices)
                )
                yield from self._burst(
                    split_points[bucket], split_points[bucket + 1], container
                )

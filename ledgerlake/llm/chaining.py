"""Find aligned passages in two texts from their shared k-mers, using seed-chain-extend."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, product
from math import ceil
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.words import lcs_length

# Chain score penalty per word skipped in either text; each matched word scores 1.
GAP_COST = 0.25

# A longer burst of edits ends a passage that is already long enough. Short passages may span it.
_MAX_CONSECUTIVE_EDITS = 5
# Longer gaps are not aligned end to end; the matches on both sides are extended into them instead.
_MAX_GAP_WORDS = 2_000
# Below this identity, matching words at the end of a passage are treated as coincidental.
_END_IDENTITY = 0.5

# An extension endpoint: (text words consumed, source words consumed, words matched).
_Endpoint = tuple[int, int, int]


class Match(NamedTuple):
    """Aligned word ranges in a text and its source, with `n_matched` matching words."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_matched: int

    @property
    def identity(self) -> float:
        """The fraction of words in the longer range that match."""
        return self.n_matched / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _FenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries over (value, item) pairs."""

    def __init__(self, size: int):
        self._best = [(-np.inf, -1)] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self._best):
            self._best[place] = max(self._best[place], entry)
            place += place & -place

    def best_up_to(self, place: int) -> tuple[float, int]:
        best = self._best[0]
        while place:
            best = max(best, self._best[place])
            place -= place & -place
        return best


def find_anchors(kmers: np.ndarray, source_kmers: np.ndarray, k: int) -> list[Match]:
    """Return runs of shared k-mers sorted by start, using each k-mer's first source occurrence.

    When a repeated word produces consecutive identical k-mers, only the first is an anchor.
    """
    if not len(source_kmers):
        return []
    distinct, first_positions = np.unique(source_kmers, return_index=True)
    lookup_idx = np.searchsorted(distinct[:-1], kmers)
    is_anchor = distinct[lookup_idx] == kmers
    is_anchor[1:] &= kmers[1:] != kmers[:-1]
    text_pos = np.flatnonzero(is_anchor)
    source_pos = first_positions[lookup_idx[text_pos]]
    is_boundary = np.ones(len(text_pos) + 1, bool)
    is_boundary[1:-1] = (text_pos[1:] != text_pos[:-1] + 1) | (
        source_pos[1:] != source_pos[:-1] + 1
    )
    offsets = np.flatnonzero(is_boundary)
    run_starts = offsets[:-1]
    lengths = offsets[1:] - offsets[:-1] + k - 1
    runs = zip(
        text_pos[run_starts].tolist(), source_pos[run_starts].tolist(), lengths.tolist()
    )
    return [
        Match(start, start + n, src_start, src_start + n, n)
        for start, src_start, n in runs
    ]


def chain_anchors(anchors: Sequence[Match]) -> Iterator[list[Match]]:
    """Group anchors, which must be sorted by start, into collinear chains, highest score first.

    The gap cost separates into one term per anchor. A sweep over the text can therefore find each
    anchor's best predecessor with an O(log n) prefix-maximum query over source positions.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = _FenwickTree(len(source_ends))
    pending = sorted(range(len(anchors)), key=lambda idx: -anchors[idx].end)
    scores, predecessors = [], []
    for anchor in anchors:
        while (earlier := anchors[pending[-1]]).end <= anchor.start:
            idx = pending.pop()
            adjusted_score = scores[idx] + GAP_COST * (earlier.end + earlier.source_end)
            tree.offer(
                bisect_right(source_ends, earlier.source_end), (adjusted_score, idx)
            )
        adjusted_score, idx = tree.best_up_to(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.n_matched + max(gain, 0))
        predecessors.append(idx if gain > 0 else None)

    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chains(
    words: list[int],
    source: list[int],
    anchors: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Match]:
    """Chain the anchors and yield aligned passages that meet `min_words` and `min_identity`."""
    covered, short_cores = bytearray(len(words)), []
    for chain in chain_anchors(anchors):
        for core in _close_gaps(words, source, chain, min_identity):
            if covered.find(0, core.start, core.end) < 0:
                continue
            left_ends, right_ends = _find_extension_endpoints(
                words, source, core, min_identity, len(words)
            )
            match = _extend_match(core, left_ends[-1], right_ends[-1])
            if match.end - match.start < min_words:
                match = _find_longest_extension(
                    words, source, match, min_words, min_identity
                )
            if match.end - match.start < min_words:
                short_cores.append(core)
            else:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                yield match
    for core in short_cores:
        if covered.find(0, core.start, core.end) >= 0:
            if match := _align_across_edit_bursts(
                words, source, core, min_words, min_identity
            ):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                yield match


def _align_across_edit_bursts(
    words: list[int],
    source: list[int],
    core: Match,
    min_words: int,
    min_identity: float,
) -> Match | None:
    """Find the best-aligned passage around a short match, however its edits are distributed.

    The longest common subsequence (LCS) bounds the passage length, which in turn bounds the search
    window. Once these bounds converge, they give the number of unmatched words at which to prune.
    """

    def compute_lcs(window: int) -> int:
        spans = (words, core.start, core.end), (
            source,
            core.source_start,
            core.source_end,
        )
        contexts = [
            text[max(start - window, 0) : end + window] for text, start, end in spans
        ]
        return lcs_length(*contexts)

    if compute_lcs(min_words) < min_identity * min_words:
        return None
    window = 3 * min_words
    max_edits = round((1 - min_identity) * window)
    while (
        max_len := ceil((lcs_len := compute_lcs(window)) / min_identity)
    ) - core.n_matched < window:
        if max_len - lcs_len >= max_edits:
            break
        window = max_len - core.n_matched
    before = words[: core.start][::-1], source[: core.source_start][::-1]
    after = words[core.end :], source[core.source_end :]
    upper_bounds = [
        _most_matched(*side, max_len - lcs_len, 3 * min_words)
        for side in (before, after)
    ]
    if all(upper_bounds):
        lengths = (
            np.add.outer(*[np.arange(len(b)) for b in upper_bounds])
            + core.end
            - core.start
        )
        max_identities = (np.add.outer(*upper_bounds) + core.n_matched) / lengths
        if not ((max_identities >= min_identity) & (lengths >= min_words)).any():
            return None
    left_ends, right_ends = (
        _furthest(*side, max_edits, max_len - lcs_len) for side in (before, after)
    )
    return _find_best_extension(core, left_ends, right_ends, min_words, min_identity)


def _most_matched(
    words: list[int], source: list[int], max_unmatched: int, max_extension: int
) -> list[int] | None:
    """Return an upper bound on matched words for each prefix length an alignment can cover.

    Return None if the alignment could cover more than `max_extension` words.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(source[: max_extension + max_unmatched]):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    upper_bounds, row = [0], -1
    for n_words, word in enumerate(words[:max_extension], 1):
        match_mask = row & position_masks.get(word, 0)
        row = (row + match_mask) | (row - match_mask)
        lcs_len = (~row & (1 << n_words + max_unmatched) - 1).bit_count()
        if n_words - lcs_len > max_unmatched:
            return upper_bounds
        upper_bounds.append(lcs_len)
    return upper_bounds if len(words) <= max_extension else None


def _find_best_extension(
    core: Match,
    left_ends: list[_Endpoint],
    right_ends: list[_Endpoint],
    min_words: int,
    min_identity: float,
) -> Match | None:
    """Return the highest-scoring valid passage over all left and right endpoint pairs, if any."""
    core_counts = (
        core.end - core.start,
        core.source_end - core.source_start,
        core.n_matched,
    )
    lengths, source_lengths, n_matched = (
        (np.array(left_ends)[:, None] + right_ends + core_counts).reshape(-1, 3).T
    )
    meets_identity = n_matched / np.maximum(lengths, source_lengths) >= min_identity
    candidates = np.flatnonzero(meets_identity & (lengths >= min_words))
    if not len(candidates):
        return None
    left, right = divmod(
        candidates[(3 * n_matched - lengths)[candidates].argmax()], len(right_ends)
    )
    return _extend_match(core, left_ends[left], right_ends[right])


def _furthest(
    words: list[int], source: list[int], max_edits: int, max_unmatched: int
) -> list[_Endpoint]:
    """Return the prefix-alignment endpoints that match more words than any with fewer edits."""
    text_len, source_len = len(words), len(source)
    endpoints, wavefronts = [(0, 0, 0)], [(0, 0, 0)]
    for _ in range(max_edits + 1):
        next_wavefronts: dict[int, _Endpoint] = {}
        for i, j, n_matched in wavefronts:
            while i < text_len and j < source_len and words[i] == source[j]:
                i, j, n_matched = i + 1, j + 1, n_matched + 1
            if n_matched > endpoints[-1][2]:
                endpoints.append((i, j, n_matched))
            can_skip_text = i + 1 < text_len and i - n_matched < max_unmatched
            can_skip_source = j + 1 < source_len and j - n_matched < max_unmatched
            _advance_wavefronts(
                next_wavefronts, i, j, n_matched, can_skip_text, can_skip_source
            )
        wavefronts = next_wavefronts.values()
    return endpoints


def _advance_wavefronts(
    wavefronts: dict[int, _Endpoint],
    i: int,
    j: int,
    n_matched: int,
    can_skip_text: bool,
    can_skip_source: bool,
) -> None:
    """Try each allowed single edit and keep the furthest endpoint per diagonal in `wavefronts`."""
    can_substitute = can_skip_text and can_skip_source
    if can_substitute and (endpoint := (i + 1, j + 1, n_matched)) > wavefronts.get(
        i - j, ()
    ):
        wavefronts[i - j] = endpoint
    if can_skip_text and (endpoint := (i + 1, j, n_matched)) > wavefronts.get(
        i - j + 1, ()
    ):
        wavefronts[i - j + 1] = endpoint
    if can_skip_source and (endpoint := (i, j + 1, n_matched)) > wavefronts.get(
        i - j - 1, ()
    ):
        wavefronts[i - j - 1] = endpoint


def _find_longest_extension(
    words: list[int],
    source: list[int],
    core: Match,
    max_extension: int,
    min_identity: float,
) -> Match:
    """Extend a match into lower-identity regions as far as the result meets `min_identity`."""
    end_pairs = product(
        *_find_extension_endpoints(
            words, source, core, min(min_identity, _END_IDENTITY), max_extension
        )
    )
    candidates = (
        match
        for ends in end_pairs
        if (match := _extend_match(core, *ends)).identity >= min_identity
    )
    return max(candidates, key=lambda match: match.end - match.start, default=core)


def _find_extension_endpoints(
    words: list[int],
    source: list[int],
    core: Match,
    min_identity: float,
    max_extension: int,
) -> tuple[list[_Endpoint], list[_Endpoint]]:
    return (
        _extend(
            words,
            source,
            core.start - 1,
            core.source_start - 1,
            -1,
            min_identity,
            max_extension,
        ),
        _extend(
            words, source, core.end, core.source_end, 1, min_identity, max_extension
        ),
    )


def _extend_match(core: Match, left: _Endpoint, right: _Endpoint) -> Match:
    source_span = core.source_start - left[1], core.source_end + right[1]
    n_matched = left[2] + core.n_matched + right[2]
    return Match(core.start - left[0], core.end + right[0], *source_span, n_matched)


def _close_gaps(
    words: list[int], source: list[int], chain: list[Match], min_identity: float
) -> Iterator[Match]:
    """Align the gaps between anchors, splitting the chain where the texts differ too much."""
    current, *remaining = chain
    for anchor in remaining:
        gap = words[current.end : anchor.start]
        source_gap = source[current.source_end : anchor.source_start]
        gap_len = max(len(gap), len(source_gap))
        lcs_len = lcs_length(gap, source_gap) if gap_len <= _MAX_GAP_WORDS else 0
        n_matched = current.n_matched + lcs_len + anchor.n_matched
        merged = Match(
            current.start,
            anchor.end,
            current.source_start,
            anchor.source_end,
            n_matched,
        )
        within_budget = (
            gap_len - lcs_len <= _MAX_CONSECUTIVE_EDITS + (1 - min_identity) * gap_len
        )
        if within_budget and merged.identity >= min_identity:
            current = merged
        else:
            yield current
            current = anchor
    yield current


def _extend(
    words: list[int],
    source: list[int],
    first: int,
    source_first: int,
    step: int,
    min_identity: float,
    max_extension: int,
) -> list[_Endpoint]:
    """Return candidate endpoints within `max_extension` words in one direction, best last.

    This is an X-drop extension: for each edit count, every diagonal advances while its words match.
    The edit penalty makes the score break even at `min_identity`, and diagonals that drop too far
    below the best score are pruned.
    """
    text_limit = min(len(words) - first if step > 0 else first + 1, max_extension)
    source_limit = len(source) - source_first if step > 0 else source_first + 1
    endpoints, best_score = [], 0.0
    wavefronts = {0: (0, 0, 0)}
    for n_edits in count():
        next_wavefronts: dict[int, _Endpoint] = {}
        for i, j, n_matched in wavefronts.values():
            while (
                i < text_limit
                and j < source_limit
                and words[first + step * i] == source[source_first + step * j]
            ):
                i, j, n_matched = i + 1, j + 1, n_matched + 1
            score = (1 - min_identity) * n_matched - min_identity * n_edits
            if score >= best_score:
                endpoints.append((i, j, n_matched))
                best_score = score
            if best_score - score < min_identity * _MAX_CONSECUTIVE_EDITS:
                _advance_wavefronts(
                    next_wavefronts, i, j, n_matched, i < text_limit, j < source_limit
                )
        if not next_wavefronts:
            return endpoints
        wavefronts = next_wavefronts

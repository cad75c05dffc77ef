"""Lattices of all possible segmentations of words into subword vocabulary pieces."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ledgerlake.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    to_utf8_buffers,
)

# Words never contain whitespace, so whitespace characters are safe to use as boundary markers.
_WORD_START, _TEXT_END, _BARRIER = " ", "\t", "\n"
_TEXT_END_PRIOR = 1e-3
_ZIPF_OFFSET = 2.7


class Lattice(NamedTuple):
    """Lattice arcs for a batch of words. Word i spans nodes `bounds[i]` to `bounds[i + 1] - 1`.

    Arcs are grouped by the offsets in `steps`: group n holds those leaving any word's nth node.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        return self._forward(log_probs[self.pieces])[self.bounds[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under `log_probs` with the forward-backward algorithm."""
        weights = log_probs[self.pieces]
        forward = self._forward(weights)
        backward = self._backward(weights)
        word_ids = segment_ids(self.bounds)[self.sources]
        arc_log_probs = forward[self.sources] + weights + backward[self.targets]
        posteriors = np.exp(arc_log_probs - backward[self.bounds[:-1]][word_ids])
        return np.bincount(
            self.pieces, posteriors * word_counts[word_ids], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self.bounds[-1], -np.inf)
        log_alpha[self.bounds[:-1]] = 0
        for start, end in pairwise(self.steps):
            incoming = log_alpha[self.sources[start:end]] + weights[start:end]
            np.logaddexp.at(log_alpha, self.targets[start:end], incoming)
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        log_beta = np.full(self.bounds[-1], -np.inf)
        log_beta[self.bounds[1:] - 1] = 0
        for end, start in pairwise(self.steps[::-1]):
            outgoing = log_beta[self.targets[start:end]] + weights[start:end]
            np.logaddexp.at(log_beta, self.sources[start:end], outgoing)
        return log_beta


class Vocabulary:
    """A byte-level trie of subword pieces and their natural log probabilities."""

    def __init__(self, log_probs: dict[bytes, float]):
        self.pieces = list(log_probs)
        self.log_probs = np.array(list(log_probs.values()))
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build a lattice of all piece matches in the words. An empty word marks end of text."""
        words = words.cast(pa.string())
        prefix = pc.if_else(pc.equal(words, ""), _TEXT_END, _WORD_START)
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(prefix, words, _BARRIER, "")
        )

        arcs, length = [], 0
        sources = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(sources):
            nodes = self._edges.get_indexer(nodes << 8 | data[sources + length]) + 1
            active = np.flatnonzero(nodes)
            sources = sources[active]
            nodes = nodes[active]
            length = length + 1
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            arcs.append((sources[matches], sources[matches] + length, pieces[matches]))

        sources, targets, pieces = map(np.concatenate, zip(*arcs))
        positions = segment_positions(offsets)
        arc_steps = positions.astype(np.min_scalar_type(positions.max()))[sources]
        order = np.argsort(arc_steps, kind="stable")
        step_offsets = sizes_to_offsets(np.bincount(arc_steps))
        return Lattice(
            sources[order], targets[order], pieces[order], step_offsets, offsets
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model file and normalize its scores into a probability distribution.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the
    pieces, so they are converted to probabilities using Zipf's law. Bytes missing from the
    vocabulary fall back to the minimum probability so that every word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    skip_checks = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    scores = {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace("▁", _WORD_START).encode()
        content = piece.removeprefix(_WORD_START.encode())
        if b"".join(content.split()) == content and not any(
            check(piece_id) for check in skip_checks
        ):
            scores[piece] = model.get_score(piece_id)

    if all(score.is_integer() for score in scores.values()):
        ranked = enumerate(sorted(scores, key=scores.get, reverse=True))
        scores = {piece: -np.log(rank + _ZIPF_OFFSET) for rank, piece in ranked}
    single_bytes = [
        bytes([byte]) for byte in range(256) if chr(byte) not in _TEXT_END + _BARRIER
    ]
    scores = dict.fromkeys(single_bytes, min(scores.values())) | scores
    shift = np.log1p(-_TEXT_END_PRIOR) - np.logaddexp.reduce(list(scores.values()))
    log_probs = {piece: score + shift for piece, score in scores.items()}
    return Vocabulary(log_probs | {_TEXT_END.encode(): np.log(_TEXT_END_PRIOR)})

"""A skip-chain conditional random field (CRF) for token tagging (Sutton and McCallum, 2004).

Edges connect each token to the next one and to distant identical or similar tokens. All edges of
one kind share a potential table, so evidence about one mention propagates to the others. Skip
edges introduce cycles, so marginals are estimated with loopy belief propagation.

Label 0 means "no entity", and its potentials are fixed at 0. A confident non-entity token therefore
sends zero messages, so only the few possible entities and the tokens they update need to send any.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 40
# Message updates smaller than this, in log odds, are not propagated.
_TOLERANCE = 0.01
_LEARNING_RATE = 1.0
_MAX_GRADIENT = 20.0


class Graph(NamedTuple):
    """Token features and the edges between tokens.

    `features` has one row per feature template, holding each token's feature ID or 0 for none. The
    first `n_local` templates do not depend on skip edges. `successors` has one row per edge kind,
    starting with the linear chain, holding the index of each token's later neighbour or -1 for
    none. A token has at most one incoming edge of each kind.
    """

    features: np.ndarray
    n_local: int
    successors: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Return two rows per edge kind: each token's successor, then its predecessor."""
        adjacency = np.full((len(self.successors), 2, self.successors.shape[1]), -1)
        adjacency[:, 0] = self.successors
        kinds, tokens = np.nonzero(self.successors >= 0)
        adjacency[kinds, 1, self.successors[kinds, tokens]] = tokens
        return adjacency.reshape(2 * len(self.successors), -1)


class Field(NamedTuple):
    """CRF parameters: feature `weights` per label and edge `potentials` per label pair."""

    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_edge_kinds: int, n_labels: int) -> "Field":
        """Create a zero-initialized model in which all labels are equally likely."""
        shapes = (n_features + 1, n_labels), (n_edge_kinds, n_labels, n_labels)
        return cls(*[np.zeros(shape, np.float32) for shape in shapes])

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self.propagate(graph)[0])

    def decode(self, graph: Graph, margin: float) -> np.ndarray:
        """Predict each token's most likely label, keeping only entities with a confident mention.

        Cycles can reinforce a label by counting the same evidence repeatedly. To guard against
        this, at least one of the mentions connected by skip edges must outscore "no entity" by
        `margin`, in log odds, without using those edges.
        """
        labels = self.propagate(graph)[0].argmax(axis=1)
        tokens = np.flatnonzero(labels)
        successors = graph.successors[:, tokens]
        kinds, sources = np.nonzero((successors >= 0) & (labels[successors] > 0))
        edges = np.array([sources, np.searchsorted(tokens, successors[kinds, sources])])

        scores = self.weights[
            graph.features[: graph.n_local, tokens], labels[tokens]
        ].sum(axis=0)
        chain_edges = edges[:, kinds == 0]
        scores[chain_edges[0]] += self.potentials[0, *labels[tokens[chain_edges]]]
        mentions = _connected_components(len(tokens), chain_edges)
        entities = _connected_components(len(tokens), edges)
        is_confident = np.bincount(mentions, scores)[mentions] > margin
        labels[tokens[~np.isin(entities, entities[is_confident])]] = 0
        return labels

    def propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Run loopy belief propagation.

        Returns each token's belief and latest message from each of its `neighbours`, as log odds.
        """
        beliefs = self.weights.take(graph.features[0], axis=0)
        featurized = np.flatnonzero(graph.features[1:].any(axis=0))
        beliefs[featurized] += self.weights.take(
            graph.features[1:, featurized], axis=0
        ).sum(axis=0)
        neighbours = graph.neighbours()
        messages = np.zeros((len(neighbours), *beliefs.shape), np.float32)
        factors = [
            table
            for forward in np.exp(self.potentials)
            for table in (forward, forward.T)
        ]
        # Schedule tokens by entity probability at first, then whenever their inputs change.
        entity_probs = 1 - _softmax(beliefs)[:, 0]
        pending = np.array(
            [entity_probs * np.abs(f - 1).max() > _TOLERANCE for f in factors]
        )

        for _ in range(_MAX_ITERATIONS):
            if not pending.any():
                break
            for direction, factor in enumerate(factors):
                sources = np.flatnonzero(pending[direction])
                pending[direction] = False
                sources = sources[neighbours[direction].take(sources) >= 0]
                targets = neighbours[direction].take(sources)
                incoming = messages[direction ^ 1]
                cavity = beliefs.take(sources, axis=0) - messages[direction].take(
                    sources, axis=0
                )
                delta = np.log(_softmax(cavity) @ factor) - incoming.take(
                    targets, axis=0
                )
                changed = np.flatnonzero(
                    np.abs(delta.T, order="C").max(axis=0) > _TOLERANCE
                )
                targets, delta = targets[changed], delta[changed]
                incoming[targets] += delta
                beliefs[targets] += delta
                pending[
                    np.delete(np.arange(len(factors)), direction ^ 1)[:, None], targets
                ] = True
        return beliefs, messages

    def gradient(self, graph: Graph, labels: np.ndarray) -> "Field":
        """Compute the gradient of the labels' log likelihood: observed minus expected counts."""
        beliefs, messages = self.propagate(graph)
        errors = -_softmax(beliefs)
        may_be_entity = (errors[:, 0] > _TOLERANCE**2 - 1) | (labels > 0)
        errors[np.arange(len(labels)), labels] += 1
        weights = np.zeros_like(self.weights)
        potentials = np.zeros_like(self.potentials)

        features = graph.features[:, may_be_entity]
        for label, label_errors in enumerate(errors[may_be_entity].T[1:], start=1):
            tiled_errors = np.tile(label_errors, len(features))
            weights[:, label] = np.bincount(
                features.ravel(), tiled_errors, len(weights)
            )
        for kind, successors in enumerate(graph.successors):
            sources = np.flatnonzero(
                (successors >= 0) & may_be_entity & may_be_entity[successors]
            )
            targets = successors[sources]
            source_logits = beliefs[sources] - messages[2 * kind, sources]
            target_logits = beliefs[targets] - messages[2 * kind + 1, targets]
            joint = (
                source_logits[:, :, None]
                + target_logits[:, None]
                + self.potentials[kind]
            )
            expected = _softmax(joint.reshape(len(sources), potentials[kind].size)).sum(
                axis=0
            )
            np.add.at(potentials[kind], (labels[sources], labels[targets]), 1)
            potentials[kind] -= expected.reshape(potentials[kind].shape)
        weights[0] = potentials[:, 0] = potentials[:, :, 0] = 0
        return Field(weights, potentials)

    def trained(
        self, batches: Sequence[tuple[Graph, np.ndarray]], n_steps: int
    ) -> "Field":
        """Train a copy with AdaGrad, averaging its parameters over the second half of the steps."""
        model, averaged_model = (
            Field(*[param.copy() for param in self]) for _ in range(2)
        )
        grad_sq_sums = [np.ones_like(param) for param in self]
        for step in range(n_steps):
            grads = model.gradient(*batches[step % len(batches)])
            # Clip gradients, since large early ones would shrink all later AdaGrad updates.
            scale = _MAX_GRADIENT / max(np.abs(grads.weights).max(), _MAX_GRADIENT)
            for param, grad, grad_sq_sum, average in zip(
                model, grads, grad_sq_sums, averaged_model
            ):
                grad_sq_sum += (scale * grad) ** 2
                param += _LEARNING_RATE * scale * grad / np.sqrt(grad_sq_sum)
                average += (param - average) / max(step - n_steps // 2, 1)
        return averaged_model


def _connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _softmax(logits: np.ndarray) -> np.ndarray:
    by_label = np.ascontiguousarray(logits.T)
    exp_logits = np.exp(by_label - by_label.max(axis=0))
    return (exp_logits / exp_logits.sum(axis=0)).T

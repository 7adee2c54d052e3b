"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Edges connect each token to its neighbours and to similar distant tokens. All edges of one type
share a potential over label pairs. The graph has cycles, so marginals are estimated with loopy
belief propagation, vectorized over all tokens in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BP_ITERATIONS = 4
EPOCHS = 60
LEARNING_RATE = 0.6
L2_PENALTY = 0.05


class Graph(NamedTuple):
    """Token feature ids for each template, and edge endpoints for each edge type.

    Endpoints are arrays of token indices, or slices for the linear chain.
    """

    features: list[np.ndarray]
    edges: list[tuple[np.ndarray | slice, np.ndarray | slice]]


class Weights(NamedTuple):
    """Log potentials with shapes (features, labels) and (edge types, labels, labels)."""

    features: np.ndarray
    edges: np.ndarray


def marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label (rows) for each token (columns)."""
    return _softmax(_propagate_beliefs(graph, weights)[0])


def fit(graph: Graph, labels: np.ndarray, n_features: int, n_labels: int) -> Weights:
    """Maximise the likelihood of `labels` with AdaGrad, taking expectations from the beliefs."""
    active_features, feature_indices = np.unique(graph.features, return_inverse=True)
    graph = graph._replace(features=list(feature_indices))
    targets = (labels == np.arange(n_labels)[:, None]).astype(np.float32)
    weights = Weights(
        np.zeros((len(active_features), n_labels), np.float32),
        np.zeros((len(graph.edges), n_labels, n_labels), np.float32),
    )
    accumulators = [np.ones_like(param) for param in weights]
    for _ in range(EPOCHS):
        for param, grad, acc in zip(
            weights, _gradient(graph, weights, targets), accumulators
        ):
            grad -= L2_PENALTY * param
            acc += grad**2
            param += LEARNING_RATE * grad / np.sqrt(acc)
    features = np.zeros((n_features, n_labels), np.float32)
    features[active_features] = weights.features
    return Weights(features, weights.edges)


def _gradient(graph: Graph, weights: Weights, targets: np.ndarray) -> Weights:
    """Return the log-likelihood gradient: observed counts minus the model's expected counts."""
    beliefs, messages = _propagate_beliefs(graph, weights)
    grads = Weights(*map(np.zeros_like, weights))
    for label, residual in enumerate(targets - _softmax(beliefs)):
        template_grads = (
            np.bincount(ids, residual, len(grads.features)) for ids in graph.features
        )
        grads.features[:, label] = sum(template_grads)
    for grad, (a, b), (to_a, to_b), potential in zip(
        grads.edges, graph.edges, messages, np.exp(weights.edges)
    ):
        left = _stable_exp(beliefs[:, a] - to_a)
        right = _stable_exp(beliefs[:, b] - to_b)
        left /= (left * (potential @ right)).sum(axis=0)
        grad[:] = targets[:, a] @ targets[:, b].T - potential * (left @ right.T)
    return grads


def _propagate_beliefs(
    graph: Graph, weights: Weights
) -> tuple[np.ndarray, list[tuple]]:
    """Return the log beliefs and, for each edge type, the final messages to both endpoints."""
    unary = weights.features.take(graph.features[0], axis=0)
    for ids in graph.features[1:]:
        unary += weights.features.take(ids, axis=0)
    beliefs = unary = np.ascontiguousarray(unary.T)
    messages = [(0.0, 0.0)] * len(graph.edges)
    for _ in range(BP_ITERATIONS):
        messages = [
            (
                np.log(potential @ _stable_exp(beliefs[:, b] - to_b)),
                np.log(potential.T @ _stable_exp(beliefs[:, a] - to_a)),
            )
            for (a, b), (to_a, to_b), potential in zip(
                graph.edges, messages, np.exp(weights.edges)
            )
        ]
        beliefs = unary.copy()
        for endpoints, incoming in zip(graph.edges, messages):
            for tokens, message in zip(endpoints, incoming):
                _add_message(beliefs, tokens, message)
    return beliefs, messages


def _add_message(
    beliefs: np.ndarray, tokens: np.ndarray | slice, message: np.ndarray
) -> None:
    if isinstance(tokens, slice):
        beliefs[:, tokens] += message
    else:
        for belief, label_message in zip(beliefs, message):
            np.add.at(belief, tokens, label_message)


def _stable_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(logits - logits.max(axis=0), -40))


def _softmax(logits: np.ndarray) -> np.ndarray:
    scaled = _stable_exp(logits)
    return scaled / scaled.sum(axis=0)

"""A conditional random field (CRF) on a graph with cycles (Sutton and McCallum, 2004).

Each node's label scores come from its feature weights. Each edge adds the weight for its kind when both endpoints have
the same label. Loopy belief propagation estimates the marginals for both tagging and the likelihood gradient.
"""

from dataclasses import dataclass

import numpy as np

FEATURE_SPACE = 2**16

_INFERENCE_ITERATIONS = 6
_MAX_AGREEMENT = 12.0


@dataclass(frozen=True)
class Graph:
    """CRF input. ``features`` and ``values`` have one column per node; ``ends`` and ``kinds`` have one per edge."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, group_count: int) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, row, group_count) for row in values], np.float32
    )


@dataclass(frozen=True)
class RandomField:
    """A CRF with unary ``weights`` per label and feature, and a pairwise ``agreement`` weight per edge kind."""

    weights: np.ndarray
    agreement: np.ndarray

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label marginals and the probability that each edge's endpoints share a label."""
        slots = zip(graph.features, graph.values, strict=True)
        unary_scores = sum(
            self.weights.take(features, axis=1) * values for features, values in slots
        )
        senders = graph.ends.ravel()
        receivers = graph.ends[::-1].ravel()
        edge_count = len(graph.kinds)
        coupling = np.expm1(self.agreement)[graph.kinds]
        scores = unary_scores
        messages = np.zeros((len(unary_scores), 2 * edge_count), np.float32)
        for _ in range(_INFERENCE_ITERATIONS):
            # Compute each sender's belief excluding the incoming message from the receiver.
            cavity_beliefs = _softmax(
                scores.take(senders, axis=1) - np.roll(messages, edge_count, axis=1)
            )
            messages = np.log1p(cavity_beliefs * np.tile(coupling, 2))
            scores = unary_scores + _sum_by(receivers, messages, unary_scores.shape[1])
        chance_agreement = (
            cavity_beliefs[:, :edge_count] * cavity_beliefs[:, edge_count:]
        ).sum(axis=0)
        return _softmax(scores), (coupling + 1) * chance_agreement / (
            1 + coupling * chance_agreement
        )

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        kind_count: int,
        steps: int = 80,
        penalty: float = 0.02,
    ) -> "RandomField":
        """Maximize the log-likelihood of ``labels`` using RMSProp, with an L2 ``penalty`` on the weights."""
        feature_ids, dense_ids = np.unique(graph.features, return_inverse=True)
        graph = Graph(dense_ids, graph.values, graph.ends, graph.kinds)
        model = cls(
            np.zeros((label_count, len(feature_ids)), np.float32),
            np.zeros(kind_count, np.float32),
        )
        one_hot = labels == np.arange(label_count)[:, None]
        agrees = np.equal(*labels[graph.ends])
        mean_squares = [
            np.full_like(model.weights, 1e-3),
            np.full_like(model.agreement, 1e-3),
        ]
        for step in range(steps):
            node_probs, edge_probs = model.beliefs(graph)
            errors = ((one_hot - node_probs)[:, None] * graph.values).reshape(
                label_count, -1
            )
            grads = (
                _sum_by(dense_ids.ravel(), errors, len(feature_ids)),
                np.bincount(graph.kinds, agrees - edge_probs, kind_count),
            )
            for parameters, grad, mean_square in zip(
                (model.weights, model.agreement), grads, mean_squares, strict=True
            ):
                grad = grad - penalty * parameters
                mean_square += 0.2 * (grad**2 - mean_square)
                parameters += (
                    0.4 * (1 - step / steps) * grad / np.sqrt(mean_square + 1e-3)
                )
            model.agreement.clip(0, _MAX_AGREEMENT, out=model.agreement)
        weights = np.zeros((label_count, FEATURE_SPACE), np.float32)
        weights[:, feature_ids] = model.weights
        return cls(weights, model.agreement)

"""A gated-attention classifier for bags of passages.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A passage
``x`` is embedded as ``h = tanh(Ex)`` and weighted by a per-document softmax of
``w . (tanh(Vh) * sigmoid(Uh))``. The weighted sum of the embeddings is scored by a logistic layer.
All layers are trained jointly on document-level labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from probelake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from probelake.llm.passages import Bags

_EMBEDDING, _ATTENTION = 32, 16
_BATCH_BAGS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.03

# Floor on the standard deviation, so standardization does not amplify near-constant training features.
_MIN_STD = 0.1
# Width of the uniform noise added to standardized features in training, to avoid overfitting small label sets.
_NOISE = 3.0


class _ForwardPass(NamedTuple):
    """Per-layer activations from a forward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class GatedAttention:
    """Gated-attention model. The last row of each layer's weight matrix is its bias."""

    mean: np.ndarray
    spread: np.ndarray
    layers: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int = 1500, seed: int = 0
    ) -> "GatedAttention":
        """Train on one binary label (0 or 1) per bag. With no bags, the model scores everything 0.5."""
        rng = np.random.default_rng(seed)
        n_features = bags.features.shape[1]
        shapes = {
            "embed": (n_features, _EMBEDDING),
            "content": (_EMBEDDING, _ATTENTION),
            "gate": (_EMBEDDING, _ATTENTION),
            "attend": (_ATTENTION, 1),
        }
        layers = {
            name: rng.normal(0, 0.5 / rows**0.5, (rows + 1, cols))
            for name, (rows, cols) in shapes.items()
        }
        layers["score"] = np.zeros((_EMBEDDING + 1, 1))
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), layers)
        std = np.maximum(bags.features.std(axis=0), _MIN_STD)
        model = cls(bags.features.mean(axis=0, dtype=float), std, layers)
        model._descend(bags, labels, steps, rng)
        return model

    def score(self, bags: Bags) -> np.ndarray:
        """Return the predicted probability of label 1 for each bag."""
        return self._forward(bags).scores

    def attention(self, bags: Bags) -> np.ndarray:
        """Return each passage's attention weight within its bag, for interpreting scores."""
        return self._forward(bags).attention[:, 0]

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each layer."""
        forward, gradients = self._forward(bags), {}

        def backprop(
            name: str, inputs: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            gradients[name] = np.vstack(
                [inputs.T @ grad_output, grad_output.sum(axis=0)]
            )
            return grad_output @ self.layers[name][:-1].T

        bag_ids = segment_ids(bags.sizes)
        grad_pooled = backprop(
            "score", forward.pooled, (forward.scores - labels)[:, None] / len(labels)
        )[bag_ids]
        grad_logits = forward.attention * (
            grad_pooled * (forward.embedded - forward.pooled[bag_ids])
        ).sum(axis=1, keepdims=True)
        grad_gated = backprop("attend", forward.content * forward.gate, grad_logits)
        grad_embedded = (
            forward.attention * grad_pooled
            + backprop(
                "content",
                forward.embedded,
                grad_gated * forward.gate * (1 - forward.content**2),
            )
            + backprop(
                "gate",
                forward.embedded,
                grad_gated * forward.content * forward.gate * (1 - forward.gate),
            )
        )
        backprop("embed", forward.inputs, grad_embedded * (1 - forward.embedded**2))
        return gradients

    def _forward(self, bags: Bags) -> _ForwardPass:
        def apply_layer(name: str, inputs: np.ndarray) -> np.ndarray:
            return inputs @ self.layers[name][:-1] + self.layers[name][-1]

        bag_ids = segment_ids(bags.sizes)
        offsets = lengths_to_offsets(bags.sizes)[:-1]
        inputs = (bags.features - self.mean) / self.spread
        embedded = np.tanh(apply_layer("embed", inputs))
        content = np.tanh(apply_layer("content", embedded))
        gate = _sigmoid(apply_layer("gate", embedded))
        logits = apply_layer("attend", content * gate)
        weights = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
        attention = weights / np.add.reduceat(weights, offsets)[bag_ids]
        pooled = np.add.reduceat(attention * embedded, offsets)
        return _ForwardPass(
            inputs,
            embedded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(apply_layer("score", pooled))[:, 0],
        )

    def _descend(
        self, bags: Bags, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Optimize with AdamW (decoupled weight decay), decaying the learning rate linearly to zero."""
        offsets = lengths_to_offsets(bags.sizes)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(weights) for name, weights in self.layers.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_BAGS)
            features = bags.features[
                concat_ranges(offsets[batch_indices], bags.sizes[batch_indices])
            ]
            noise = (rng.random(features.shape, np.float32) - 0.5) * (
                _NOISE * self.spread
            )
            batch = Bags(features + noise, bags.sizes[batch_indices])
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(batch, labels[batch_indices]).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                direction = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                self.layers[name] -= learning_rate * (
                    direction + _WEIGHT_DECAY * self.layers[name]
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

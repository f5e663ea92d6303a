"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018): model and training."""

from dataclasses import dataclass

import numpy as np

from viewmill.llm.batches import positions_within_runs

_HIDDEN_DIM = 24
_ATTENTION_DIM = 12
_STEPS = 600
_BAGS_PER_STEP = 96
_CHUNK_ROWS = 8192
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class GatedAttention:
    """Bag classifier that encodes each instance and scores the attention-weighted mean of the encodings.

    Each bag occupies consecutive rows of ``features``. ``counts`` holds the bag sizes, which must be at least 1.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, width: int, seed: int) -> "GatedAttention":
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (width, _HIDDEN_DIM),
            "encoder_bias": (_HIDDEN_DIM,),
            "content": (_HIDDEN_DIM, _ATTENTION_DIM),
            "gate": (_HIDDEN_DIM, _ATTENTION_DIM),
            "attention": (_ATTENTION_DIM,),
            "output": (_HIDDEN_DIM,),
            "output_bias": (1,),
        }
        return cls({name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()})

    def _forward(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        w = self.weights
        offsets = np.cumsum(counts) - counts
        encoded = np.tanh(features @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        attention_logits = (content * gate) @ w["attention"]
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, offsets), counts)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), counts)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        return (
            _sigmoid(pooled @ w["output"] + w["output_bias"]),
            attention,
            encoded,
            content,
            gate,
            pooled,
        )

    def predict(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight within its bag."""
        return self._forward(features, counts)[:2]

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        w = self.weights
        scores, attention, encoded, content, gate, pooled = self._forward(
            features, counts
        )
        error = (scores - labels) / len(labels)
        weighted_error = np.repeat(error, counts) * attention
        grad_attention_logits = weighted_error * (
            encoded @ w["output"] - np.repeat(pooled @ w["output"], counts)
        )
        grad_product = np.outer(grad_attention_logits, w["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_error, w["output"])
            + grad_content @ w["content"].T
            + grad_gate @ w["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (content * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }


def compute_bag_gradients(
    model: GatedAttention,
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    bag_indices: np.ndarray,
) -> dict[str, np.ndarray]:
    """Accumulate gradients for the selected bags in chunks to limit memory use when bags are large."""
    offsets = np.cumsum(counts) - counts
    accumulated = dict.fromkeys(model.weights, 0.0)
    for chunk in np.split(
        bag_indices,
        np.flatnonzero(np.diff(np.cumsum(counts[bag_indices]) // _CHUNK_ROWS)) + 1,
    ):
        row_indices = np.repeat(offsets[chunk], counts[chunk]) + positions_within_runs(
            counts[chunk]
        )
        for name, gradient in model.gradients(
            features[row_indices], counts[chunk], labels[chunk]
        ).items():
            accumulated[name] += gradient * len(chunk) / len(bag_indices)
    return accumulated


def train(
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    feature_decay: np.ndarray,
    seed: int,
) -> GatedAttention:
    """Train on bag labels with Adam. ``feature_decay`` is the encoder's L2 penalty for each feature."""
    model = GatedAttention.untrained(features.shape[1], seed)
    rng = np.random.default_rng(seed)
    first_moment, second_moment = (dict.fromkeys(model.weights, 0.0) for _ in range(2))
    for step in range(1, _STEPS + 1):
        bag_indices = rng.choice(
            len(counts), min(_BAGS_PER_STEP, len(counts)), replace=False
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_bag_gradients(
            model, features, counts, labels, bag_indices
        ).items():
            gradient = (
                gradient
                + (feature_decay[:, None] if name == "encoder" else _WEIGHT_DECAY)
                * model.weights[name]
            )
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            model.weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model

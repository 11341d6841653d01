"""Attention-based multiple-instance learning, where each bag of vectors has one label.

Each vector is encoded, gated attention weights the encodings within their bag, and the weighted
mean is scored. Only bag-level labels are needed, and the attention weights show which vectors drove
the prediction. See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning",
2018.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyweir.llm.texts import sizes_to_bounds, segment_ids

Weights = dict[str, np.ndarray]


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for Adam with decoupled weight decay (AdamW).

    ``noise`` is the standard deviation of the Gaussian noise added to the standardized inputs,
    which reduces overfitting when labels are scarce.
    """

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    noise: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class AttentionModel:
    """A trained network, with the centre and scale used to standardize its inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def score(
        self, vectors: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each vector's attention weight."""
        result = _forward(
            self.weights, _standardize(vectors, self.centre, self.scale), bounds
        )
        return result.scores, result.attention


def train_attention_model(
    vectors: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    scale: np.ndarray,
    config: TrainingConfig,
) -> AttentionModel:
    """Minimize cross-entropy over bags, which must be non-empty. With no bags, scores are 0.5."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(vectors.shape[1], config, rng)
    if not len(labels):
        return AttentionModel(np.zeros(vectors.shape[1]), scale, weights)
    centre = vectors.mean(axis=0, dtype=np.float64)
    bag_sizes = np.diff(bounds)
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, config.steps + 1):
        bags = rng.integers(len(labels), size=config.bags_per_step)
        row_indices = np.concatenate(
            [np.arange(bounds[bag], bounds[bag + 1]) for bag in bags]
        )
        inputs = _standardize(vectors[row_indices], centre, scale)
        batch = inputs + rng.normal(0, config.noise, inputs.shape), sizes_to_bounds(
            bag_sizes[bags]
        )
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        for name, grad in compute_gradients(weights, *batch, labels[bags]).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            update = first_moment[name] / (1 - 0.9**step)
            update /= np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return AttentionModel(centre, scale, weights)


def init_weights(
    input_size: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    def init_dense(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    return {
        "encoder": init_dense(input_size, config.encoding_size),
        "encoder_bias": np.zeros(config.encoding_size),
        "content": init_dense(config.encoding_size, config.attention_size),
        "gate": init_dense(config.encoding_size, config.attention_size),
        "attention": init_dense(config.attention_size),
        "output": np.zeros(config.encoding_size),
        "output_bias": np.zeros(1),
    }


def compute_gradients(
    weights: Weights, inputs: np.ndarray, bounds: np.ndarray, labels: np.ndarray
):
    """Return the gradients of the mean cross-entropy loss with respect to all weights."""
    encoded, content, gate, attention, pooled, scores = _forward(
        weights, inputs, bounds
    )
    bag_ids = segment_ids(bounds)
    d_logit = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
    d_energy = attention * np.sum(d_pooled * (encoded - pooled[bag_ids]), axis=1)
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (encoded > 0) * (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    return {
        "encoder": inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _forward(weights: Weights, inputs: np.ndarray, bounds: np.ndarray) -> _ForwardPass:
    bag_ids, starts = segment_ids(bounds), bounds[:-1]
    encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _ForwardPass(encoded, content, gate, attention, pooled, scores)


def _standardize(
    vectors: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardize and clip the features, so that a single outlier cannot dominate the others."""
    return np.clip((vectors - centre) / scale, -3, 3)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))

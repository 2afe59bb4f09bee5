"""Quality scoring with a temperature-scaled, two-layer MLP over pooled random-indexing vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortgauge.llm.random_indexing import fit_word_vectors
from cohortgauge.llm.tasks import CachedBroadcast, apply_text_udf
from cohortgauge.llm.training import (
    SampleLimit,
    filter_binary_labels,
    draw_sample,
    fit_temperature,
    softmax,
)

_STEPS = 1500
_BATCH_ROWS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002

QualityModel = Callable[[bytes], float]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: SampleLimit = SampleLimit(rows=8000, text_bytes=2**25),
    hidden_units: int = 32,
) -> QualityModel:
    """Fit word vectors on all texts and a classifier on ``labels`` (id and label, 1 for good).

    The network is trained on a sample bounded by ``limit``, with a fifth held out for temperature
    calibration. Null ids and labels are ignored. Duplicate texts count once, and a text with both
    labels counts once per label. Unless both classes are present, the model returns a constant: 0
    if all labelled texts are bad and 1 otherwise.
    """
    sample = draw_sample(docs.select(doc_id, text), filter_binary_labels(labels), limit)
    if len(sample.classes) < 2:
        constant = float(sample.classes != [0])
        return lambda content: constant

    vectors = fit_word_vectors(docs, text=text)
    features = np.array([vectors.pooled(content) for content in sample.texts])
    # The sample is class-balanced, so reweight it to restore the original class proportions.
    weights = (sample.shares / np.bincount(sample.targets))[sample.targets]
    is_holdout = sample.for_calibration
    network = _fit_network(
        features[~is_holdout],
        sample.targets[~is_holdout],
        weights[~is_holdout],
        hidden_units,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]),
        sample.targets[is_holdout],
        weights[is_holdout],
    )
    return lambda content: softmax(
        network.logits(vectors.pooled(content)) / temperature
    )[1]


def score(
    docs: DataFrame, model: QualityModel, *, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add the probability that each full text is good, replacing any column named ``output``.

    Null, empty and blank texts pool to the zero vector and receive the network's score for it.
    Identical texts get the same score, no other column is read, and empty input gives empty output.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    probability = apply_text_udf(
        lambda content: broadcast_model.value(content), text, "double"
    )
    return docs.withColumn(output, probability)


@dataclass(frozen=True)
class _MLP:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and two logits."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(self, features: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss, with weight decay, for each parameter."""
        hidden_weights, _, output_weights, _ = self.parameters
        inputs, hidden, logits = self._layers(features)
        logits_grad = (softmax(logits) - np.eye(2)[targets]) / len(targets)
        hidden_grad = logits_grad @ output_weights.T * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad + _WEIGHT_DECAY * output_weights,
            logits_grad.sum(axis=0),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_biases = self.parameters
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        return inputs, hidden, hidden @ output_weights + output_biases


def _fit_network(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, n_hidden: int
) -> _MLP:
    """Train with Adam on mini-batches sampled in proportion to ``weights``."""
    rng = np.random.default_rng(0)
    n_inputs = features.shape[1]
    parameters = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, (n_hidden, 2)),
        np.zeros(2),
    ]
    network = _MLP(features.mean(axis=0), features.std(axis=0) + 0.01, parameters)
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    batches = rng.choice(len(targets), (_STEPS, _BATCH_ROWS), p=weights / weights.sum())
    for step, batch_indices in enumerate(batches, start=1):
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(features[batch_indices], targets[batch_indices])
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= lr * m / (np.sqrt(v) + 1e-8)
    return network

"""A text classifier on averaged subword embeddings with a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016). A word
is represented by itself and its character n-grams, each hashed to a row of a shared embedding
matrix. An out-of-vocabulary spelling therefore shares most of its vectors with similar words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cohortgauge.llm import characters
from cohortgauge.llm.characters import CharClass
from cohortgauge.llm.tasks import split_passages
from cohortgauge.llm.training import softmax

_EPOCHS = 4
_MIN_STEPS = 3000
_MIN_STEPS_PER_CLASS = 100
_EMBEDDING_RATE = 2.0
_OUTPUT_RATE = 0.2
# Cap on a subword's count within one text when computing learning rate scales.
_MAX_REPEATS = 8
# The G statistic at which a subword's learning rate scale is damped by half.
_HALF_EVIDENCE = 30
# Subwords whose learning rate scale is below this fraction of the maximum keep a zero vector.
_MIN_LEARNING_RATE_SCALE = 0.01

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordConfig:
    """Subword settings: n-grams of the given ``lengths`` in words of ``word_kinds`` characters."""

    lengths: range
    word_kinds: CharClass
    bucket_bits: int

    def of(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash bucket of each subword, in arrays of bounded size.

        Word boundaries count as characters.
        """
        for passage in split_passages(text):
            code_points = characters.to_code_points(passage)
            in_word = (
                characters.classify_chars(code_points) & self.word_kinds.value
            ) != 0
            code_points = characters.lower(code_points)
            code_points *= in_word
            word_hashes = characters.hash_words(code_points, in_word).astype(np.uint32)
            for start in range(0, len(code_points), characters.WINDOW):
                end = start + characters.WINDOW
                window = slice(start, end + self.lengths.stop)
                hashes = [
                    word_hashes[start:end],
                    *self._grams(code_points[window], in_word[window]),
                ]
                yield np.concatenate(hashes) * np.uint32(0x9E3779B1) >> (
                    32 - self.bucket_bits
                )

    def bag(self, text: bytes) -> Bag:
        """Return a text's distinct buckets and the subword count of each."""
        chunks = self.of(text)
        buckets, counts = np.unique(next(chunks), return_counts=True)
        for chunk in chunks:
            totals = np.bincount(chunk, minlength=2**self.bucket_bits)
            totals[buckets] += counts
            buckets = np.flatnonzero(totals).astype(np.uint32)
            counts = totals[buckets]
        return buckets, counts.astype(np.float32)

    def _grams(
        self, code_points: np.ndarray, in_word: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield hashes of the n-grams starting in a window; inputs include a short lookahead."""
        hashes = code_points
        within_word = np.ones(len(code_points) - 1, bool)
        for length in range(1, self.lengths.stop):
            if length > 1:
                hashes = (hashes[:-1] + np.uint32(length)) * np.uint32(0x2545F491)
                hashes += code_points[length - 1 :]
            if length > 2:
                within_word = within_word[:-1] & in_word[length - 2 : -1]
            if length in self.lengths:
                overlaps_word = in_word if length == 1 else in_word[:-1] | in_word[1:]
                is_valid = within_word if length > 2 else overlaps_word
                yield hashes[: characters.WINDOW][is_valid[: characters.WINDOW]]


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. ``is_known`` marks the buckets that occurred in training."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    is_known: np.ndarray

    def read(self, text: bytes) -> tuple[np.ndarray, float]:
        """Return the logits for a full text and the fraction of its subwords in known buckets."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        n_subwords = n_known = 0
        for chunk in self.subwords.of(text):
            buckets = chunk.astype(np.intp)
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += len(buckets)
            n_known += np.count_nonzero(self.is_known.take(buckets))
        n_subwords = max(n_subwords, 1)
        return (
            embedding_sum / n_subwords @ self.weights + self.biases,
            n_known / n_subwords,
        )


def fit_classifier(
    texts: list[bytes],
    targets: np.ndarray,
    config: SubwordConfig,
    dimensions: int,
    min_input_scale: float | Sequence[float] = 1.0,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer with stochastic gradient descent.

    ``targets`` must be contiguous class indices starting at 0. Classes are sampled uniformly. Each
    time a text is sampled, its mean embedding is scaled by a random factor between its class's
    ``min_input_scale`` and 1, to simulate dilution with neutral words.
    """
    bags = [config.bag(text) for text in texts]
    class_sizes = np.bincount(targets)
    lr_scales, is_known = _compute_learning_rate_scales(
        bags, targets, 2**config.bucket_bits
    )
    for row, (buckets, counts) in enumerate(bags):
        trainable = lr_scales[buckets] > 0
        bags[row] = (
            buckets[trainable],
            counts[trainable] / counts.sum() * lr_scales[buckets[trainable]],
        )
    norms = np.array([np.linalg.norm(inputs) for _, inputs in bags])
    reference_norm = (
        max(np.median(norms[targets == target]) for target in range(len(class_sizes)))
        or 1
    )

    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(lr_scales), dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(class_sizes))).astype(
        np.float32
    )
    biases = np.zeros(len(class_sizes), np.float32)
    n_steps = max(
        _EPOCHS * len(bags), _MIN_STEPS, _MIN_STEPS_PER_CLASS * len(class_sizes)
    )
    rows = rng.choice(len(bags), n_steps, p=1 / class_sizes[targets] / len(class_sizes))
    input_scales = rng.uniform(
        np.broadcast_to(min_input_scale, class_sizes.shape)[targets[rows]], 1
    )
    for row, scale, decay in zip(
        rows, input_scales, np.linspace(1, 0, n_steps, dtype=np.float32)
    ):
        buckets, inputs = bags[row][0].astype(np.intp), bags[row][1] * np.float32(
            scale / reference_norm
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = inputs @ vectors
        error = softmax(hidden @ weights + biases)
        error[targets[row]] -= 1
        error *= decay
        step = _EMBEDDING_RATE / max(1, inputs @ inputs) * (weights @ error)
        embeddings[buckets] = vectors - inputs[:, None] @ step[None, :]
        weights -= _OUTPUT_RATE / max(1, hidden @ hidden) * np.outer(hidden, error)
        biases -= _OUTPUT_RATE * error

    embeddings *= (lr_scales / reference_norm)[:, None]
    return SubwordClassifier(config, embeddings, weights, biases, is_known)


def _compute_learning_rate_scales(
    bags: list[Bag], targets: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's learning rate scale and a mask of the buckets seen in training.

    A few discriminative words contribute little to an average, so plain gradient descent would fit
    common words first. The scale is therefore the log ratio of a subword's highest to lowest class
    frequency (after Wang and Manning, "Baselines and bigrams", 2012), damped for low counts.
    """

    def count_occurrences(rows: np.ndarray) -> np.ndarray:
        counts = np.zeros(n_buckets, np.float32)
        for row in rows:
            buckets, bag_counts = bags[row]
            counts[buckets] += np.minimum(bag_counts, _MAX_REPEATS)
        return counts

    totals = count_occurrences(np.arange(len(bags)))
    is_known = totals > 0
    g_statistic, max_rate, min_rate = 0, 0, np.inf
    for target in np.unique(targets):
        observed = count_occurrences(np.flatnonzero(targets == target))[is_known]
        class_share = (observed.sum() + 1) / (totals.sum() + 1)
        g_statistic += (
            2
            * observed
            * np.log(np.maximum(observed, 1) / (class_share * totals[is_known]))
        )
        rate = observed / class_share + 0.5
        max_rate = np.maximum(max_rate, rate)
        min_rate = np.minimum(min_rate, rate)

    lr_scales = np.zeros(n_buckets, np.float32)
    lr_scales[is_known] = (
        np.log(max_rate / min_rate) * g_statistic / (g_statistic + _HALF_EVIDENCE)
    )
    lr_scales[lr_scales < _MIN_LEARNING_RATE_SCALE * lr_scales.max()] = 0
    return lr_scales, is_known

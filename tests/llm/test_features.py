"""Test classifier features, scores and gradients against loop-based reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex

from cohortgauge.llm import (
    characters,
    language,
    quality,
    random_indexing,
    tasks,
    toxicity,
)
from cohortgauge.llm.characters import CharClass
from cohortgauge.llm.subwords import SubwordConfig, fit_classifier
from cohortgauge.llm.training import softmax
from tests.llm.made_up import documents, generate_text
from tests.llm.plain import hash_word

TEXTS = [
    "",
    "a",
    "It's 4 bl0ck, École!",
    "漢字だけの文。\u3000続き" * 9,
    "x1" * 60,
    generate_text(1),
    generate_text(2),
]


@pytest.fixture(params=["whole", "cut"])
def any_cuts(request, monkeypatch) -> None:
    """Run each test on unsplit texts, then with passages and windows of a few characters."""
    if request.param == "cut":
        monkeypatch.setattr(tasks, "PASSAGE_BYTES", 11)
        monkeypatch.setattr(characters, "WINDOW", 3)


def count_hash_buckets(text: str, subwords: SubwordConfig) -> Counter:
    pattern = (
        r"[\p{L}\p{M}\p{N}]+"
        if CharClass.DIGIT in subwords.word_kinds
        else r"[\p{L}\p{M}]+"
    )
    hashes = []
    for word in regex.findall(pattern, text.lower()):
        hashes.append(hash_word(word))
        for length in subwords.lengths:
            padded = word if length == 1 else f"\0{word}\0"
            for start in range(len(padded) - length + 1):
                value = ord(padded[start])
                for position, char in enumerate(
                    padded[start + 1 : start + length], start=2
                ):
                    value = (value + position) * 0x2545F491 + ord(char)
                hashes.append(value)
    return Counter(
        value * 0x9E3779B1 % 2**32 >> 32 - subwords.bucket_bits for value in hashes
    )


@pytest.mark.parametrize("subwords", [toxicity.SUBWORDS, language.SUBWORDS])
def test_logits_are_computed_from_mean_subword_embedding(subwords, any_cuts):
    examples = [generate_text(n, 20, ["en", "de"][n % 2]).encode() for n in range(6)]
    model = fit_classifier(examples, np.arange(6) % 2, subwords, dimensions=4)
    for text in TEXTS:
        buckets = count_hash_buckets(text, subwords)
        assert dict(zip(*subwords.bag(text.encode()))) == buckets
        embedding_sum = sum(
            (model.embeddings[n] for n in buckets.elements()), np.zeros(4)
        )
        logits = embedding_sum / max(buckets.total(), 1) @ model.weights + model.biases
        known_ratio = sum(model.is_known[n] for n in buckets.elements()) / max(
            buckets.total(), 1
        )
        actual_logits, actual_known_ratio = model.read(text.encode())
        assert (*actual_logits, actual_known_ratio) == pytest.approx(
            (*logits, known_ratio), abs=1e-4
        )


def test_word_vectors_sum_neighbour_index_vectors(spark, any_cuts):
    n_rows, dim = random_indexing._SPELLING_ROWS, 32
    contexts = np.zeros((n_rows, dim))
    for hashes in ([hash_word(word) for word in text.split()] for text in TEXTS):
        for i, word_hash in enumerate(hashes):
            for j, neighbour_hash in enumerate(hashes):
                if 1 <= abs(i - j) <= 2:
                    shift, positive_index = divmod(neighbour_hash >> 32, dim)
                    contexts[word_hash % n_rows, positive_index] += 1
                    contexts[
                        word_hash % n_rows,
                        (positive_index + 1 + shift % (dim - 1)) % dim,
                    ] -= 1
    mean_direction = contexts.sum(axis=0) / np.linalg.norm(contexts.sum(axis=0))
    table = contexts - np.outer(contexts @ mean_direction, mean_direction)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-3)

    vectors = random_indexing.fit_word_vectors(documents(spark, enumerate(TEXTS)))
    assert np.abs(vectors.table[:n_rows] - table).max() < 1e-6
    embeddings = [table[hash_word(word) % n_rows] for word in TEXTS[-1].split()]
    adjacent_similarity = sum(
        left @ right for left, right in pairwise(embeddings)
    ) / len(embeddings)
    pooled = vectors.pooled(TEXTS[-1].encode())
    assert (*pooled[:dim], pooled[-3]) == pytest.approx(
        (*np.mean(embeddings, axis=0), adjacent_similarity), abs=1e-5
    )


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    targets = rng.integers(2, size=9)
    parameters = [rng.normal(size=shape) for shape in [(3, 4), 4, (4, 2), 2]]
    network = quality._MLP(features.mean(axis=0), features.std(axis=0), parameters)

    def compute_loss() -> float:
        cross_entropy = -np.log(
            softmax(network.logits(features))[range(9), targets]
        ).mean()
        return cross_entropy + quality._WEIGHT_DECAY / 2 * sum(
            (p**2).sum() for p in parameters[::2]
        )

    for parameter, gradient in zip(parameters, network.gradients(features, targets)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )

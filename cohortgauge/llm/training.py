"""Shared classifier training utilities: held-out folds, bounded sampling and calibration."""

from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cohortgauge.llm.tasks import utf8
from cohortgauge.operators.frames import create_literal_df, alias_columns
from cohortgauge.operators.ranking import top_n_per_group
from cohortgauge.sources.scratch import staged

_SAMPLING_RANGE = 2**53


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on the size of a training sample, independent of corpus size.

    The ``rows`` and ``text_bytes`` budgets are split evenly across labels, and unused bytes are
    redistributed. Texts are never truncated. Every label is represented: if none of its texts fit,
    the shortest is included anyway. Having more labels than ``rows`` is an error.
    """

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """A training sample. ``targets`` index ``classes``; ``shares`` are full-data class proportions."""

    texts: list[bytes]
    targets: np.ndarray
    classes: list[Hashable]
    shares: np.ndarray

    @property
    def for_calibration(self) -> np.ndarray:
        """Boolean mask that holds out every fifth text of each class for calibration."""
        is_held_out = np.zeros(len(self.texts), bool)
        for target in range(len(self.classes)):
            is_held_out[np.flatnonzero(self.targets == target)[4::5]] = True
        return is_held_out


def in_fold(doc_id: str, n_folds: int, fold: int) -> Column:
    """Return whether an id's string form hashes (CRC-32) to ``fold``. Null ids match every fold."""
    return coalesce(crc32(col(doc_id).cast("string")) % n_folds == fold, lit(True))


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Filter an (id, label) DataFrame to rows whose label is 0 or 1."""
    int_labels = labels.toDF("id", "label").withColumn(
        "label", col("label").try_cast("int")
    )
    return int_labels.filter(col("label").isin(0, 1))


def draw_sample(texts: DataFrame, labels: DataFrame, limit: SampleLimit) -> Sample:
    """Draw a deterministic stratified sample of distinct labelled texts, bounded by ``limit``.

    Both DataFrames have two columns, with the id first. A label applies to every text with its id.
    Null ids, null labels and labels with no matching text are ignored. Only ids and sampled texts
    are shuffled.
    """
    texts = texts.toDF("id", "text")
    labels = (
        labels.toDF("id", "label")
        .filter("id IS NOT NULL AND label IS NOT NULL")
        .distinct()
    )
    labels = labels.join(texts.select("id").distinct(), "id", "semi")
    labels = staged(
        labels.withColumn(
            "draw", pmod(xxhash64("id"), _SAMPLING_RANGE) / _SAMPLING_RANGE
        )
    )
    classes = labels.groupBy("label").agg(
        *alias_columns(count=F.count("*"), least=F.min("draw"))
    )
    class_stats = classes.take(limit.rows + 1)
    if len(class_stats) > limit.rows:
        raise ValueError(
            f"a sample of {limit.rows} rows cannot hold all labels; raise its limit"
        )
    if not class_stats:
        return Sample([], np.zeros(0, int), [], np.zeros(0))
    counts = {label: count for label, count, _ in class_stats}
    quota = limit.rows // len(class_stats)

    classes = broadcast(
        create_literal_df(texts.sparkSession, class_stats, classes.schema.toDDL())
    )
    approx_rank = when(
        col("draw") > col("least"), col("draw") * col("count")
    ).otherwise(0)
    sampled_labels = (
        labels.join(classes, "label")
        .filter(approx_rank < quota)
        .orderBy(approx_rank, "label")
    )
    sampled_labels = broadcast(sampled_labels.limit(limit.rows).select("id", "label"))
    examples = texts.join(sampled_labels, "id").select(
        utf8("text").alias("text"), "label"
    )
    examples = staged(
        examples.distinct().withColumns(
            {"key": xxhash64("text", "label"), "size": octet_length("text")}
        )
    )

    candidates = top_n_per_group(
        examples.select("key", "label", "size"), ["label"], ["key"], quota, "turn"
    )
    keys = zip(
        _select_within_byte_limit(
            candidates.select("turn", "key", "label", "size").collect(), limit
        )
    )
    selected_keys = broadcast(create_literal_df(texts.sparkSession, keys, "key long"))
    table = examples.join(selected_keys, "key", "semi").toArrow().sort_by("key")

    classes, targets = np.unique(table["label"].to_pylist(), return_inverse=True)
    totals = np.array([counts[label] for label in classes.tolist()])
    return Sample(
        table["text"].to_pylist(), targets, classes.tolist(), totals / totals.sum()
    )


def _select_within_byte_limit(
    candidates: list[tuple[int, int, Hashable, int]], limit: SampleLimit
) -> set[int]:
    """Select keys from (rank, key, label, size) tuples by byte budget, at least one per label."""
    shortest_keys = {
        label: key
        for _, key, label, _ in sorted(candidates, key=lambda c: (-c[3], c[1]))
    }
    label_budgets = dict.fromkeys(shortest_keys, limit.text_bytes // len(shortest_keys))
    selected: dict[int, Hashable] = {}
    for _, key, label, size in sorted(candidates):
        if size <= label_budgets[label]:
            label_budgets[label] -= size
            selected[key] = label
    selected |= {
        shortest_keys[label]: label
        for label in shortest_keys.keys() - selected.values()
    }

    remaining_bytes = limit.text_bytes - sum(
        size for _, key, _, size in candidates if key in selected
    )
    for _, key, label, size in sorted(candidates):
        if key not in selected and size <= remaining_bytes:
            remaining_bytes -= size
            selected[key] = label
    return set(selected)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Targets are smoothed as in Platt scaling to avoid overconfidence on an error-free sample.
    """
    if not len(targets):
        return 1.0
    n_rows, n_classes = logits.shape
    smoothed_targets = (n_rows * np.eye(n_classes)[targets] + 2 / n_classes) / (
        n_rows + 2
    )

    def log_loss(temperature: float) -> float:
        neg_log_probs = -np.log(softmax(logits / temperature) + 1e-300)
        return np.average(
            (smoothed_targets * neg_log_probs).sum(axis=1), weights=weights
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))

"""Fit word vectors over a full corpus using random indexing.

Every word has a fixed, sparse, random index vector, and its word vector is the sum of the index
vectors of its neighbours across all occurrences (Sahlgren, "An introduction to random indexing",
2005). Integer sums can be merged in any order, so each task computes partial sums that Spark then
merges. Words are hashed into a fixed number of rows, so the table does not grow with the corpus.

Each word has two views: its spelling and its shape (case, punctuation and length). The shape
provides a reliable vector even when the spelling is rare.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortgauge.llm import characters
from cohortgauge.llm.tasks import each, split_passages, utf8

_SPELLING_ROWS = 2**15
_SHAPE_ROWS = 2**12
_BLOCK_ROWS = 2**6
_N_VIEWS = 2


@dataclass(frozen=True)
class WordVectors:
    """A table of unit-length word vectors. Rows that no corpus word hashed to are zero."""

    table: np.ndarray

    def pooled(self, text: bytes) -> np.ndarray:
        """Pool all of a text's word vectors into one feature vector, zero if it has no words.

        For both spellings and shapes, the features are the mean vector, its norm (low if words
        vary) and the mean dot product of adjacent vectors (high if words repeat).
        """
        vector_sum = np.zeros((_N_VIEWS, self.table.shape[1]))
        dot_sum = np.zeros(_N_VIEWS)
        n_words = 0
        for (rows, _), n_overlap in _iter_word_chunks(text, overlap=1):
            vectors = self.table.take(rows, axis=0)
            n_new = rows.shape[1] - n_overlap
            vector_sum += np.ones(n_new, np.float32) @ vectors[:, n_overlap:]
            dot_sum += [np.vdot(view[1:], view[:-1]) for view in vectors]
            n_words += n_new
        mean = vector_sum / max(n_words, 1)
        # The last feature, 1 / sqrt(n_words), indicates the sampling noise in the others.
        stats = [
            np.linalg.norm(mean, axis=1),
            dot_sum / max(n_words, 1),
            [n_words and n_words**-0.5],
        ]
        return np.concatenate([mean.ravel(), *stats])


def fit_word_vectors(
    docs: DataFrame, *, text: str = "text", dimensions: int = 32, window: int = 2
) -> WordVectors:
    """Fit word vectors by summing contexts of up to ``window`` words per side over all texts."""
    shape = (_SPELLING_ROWS + _SHAPE_ROWS) // _BLOCK_ROWS, _BLOCK_ROWS * dimensions

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for content in each(batch["text"]):
                _accumulate_contexts(sums.reshape(-1), content, dimensions, window)
        yield _nonzero_blocks_to_batch(sums)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for block, partial_sum in zip(each(batch["block"]), each(batch["sums"])):
                sums[block] += np.frombuffer(partial_sum, np.int64)
        yield _nonzero_blocks_to_batch(sums)

    schema = "block long, sums binary"
    partial_sums = docs.select(utf8(text).alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    contexts = np.zeros(shape)
    for block, sums in (
        partial_sums.repartition("block").mapInArrow(merge_sums, schema).collect()
    ):
        contexts[block] = np.frombuffer(sums, np.int64)
    views = np.split(contexts.reshape(-1, dimensions), [_SPELLING_ROWS])
    return WordVectors(
        np.concatenate(
            [_remove_common_component(view) for view in views], dtype=np.float32
        )
    )


def _nonzero_blocks_to_batch(sums: np.ndarray) -> pa.RecordBatch:
    (block_ids,) = np.nonzero(sums.any(axis=1))
    blocks = pa.array([sums[block].tobytes() for block in block_ids], pa.binary())
    return pa.record_batch({"block": block_ids, "sums": blocks})


def _iter_word_chunks(text: bytes, overlap: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield bounded chunks of a text's ``_words``, each with its count of carried-over words."""
    previous_tail = np.zeros((2, _N_VIEWS, 0), np.intp)
    for words in map(_words, split_passages(text)):
        for start in range(0, words.shape[-1], characters.WINDOW):
            chunk = np.concatenate(
                [previous_tail, words[..., start : start + characters.WINDOW]], axis=-1
            )
            yield chunk, previous_tail.shape[-1]
            previous_tail = chunk[..., -overlap:]


def _words(passage: bytes) -> np.ndarray:
    """Return each word's table row and hash, for both the spelling and shape views."""
    code_points = characters.to_code_points(passage)
    classes = characters.classify_chars(code_points)
    in_word = classes != 0
    starts, ends = characters.word_bounds(in_word)
    shapes = np.minimum(ends - starts, 12) // 2
    for class_bits in (
        np.bitwise_or.reduceat(classes, starts),
        classes[starts],
        classes[ends - 1],
    ):
        shapes = shapes << 8 | class_bits
    spellings = characters.hash_words(code_points, in_word)
    shapes = characters.scrambled(shapes.view(np.uint64))
    rows = [spellings % _SPELLING_ROWS, _SPELLING_ROWS + shapes % _SHAPE_ROWS]
    return np.array([rows, [spellings >> 32, shapes >> 32]], np.intp)


def _accumulate_contexts(
    sums: np.ndarray, text: bytes, dimensions: int, window: int
) -> None:
    """Add the index vectors of each word's neighbours to ``sums`` in place.

    An index vector has one +1 and one -1 entry, at positions derived from the word's hash.
    """
    for (rows, hashes), n_overlap in _iter_word_chunks(text, overlap=window):
        offsets = rows * dimensions
        positive_dims = hashes % dimensions
        negative_dims = (
            positive_dims + 1 + hashes // dimensions % (dimensions - 1)
        ) % dimensions
        for dims, sign in (positive_dims, 1), (negative_dims, -1):
            flat_indices = []
            for distance in range(1, window + 1):
                start = max(distance, n_overlap)
                right = np.s_[:, start:]
                left = np.s_[:, start - distance : -distance]
                flat_indices += [
                    offsets[right] + dims[left],
                    offsets[left] + dims[right],
                ]
            np.add.at(
                sums, np.concatenate(flat_indices, axis=None), sums.dtype.type(sign)
            )


def _remove_common_component(contexts: np.ndarray) -> np.ndarray:
    """Project out the direction that frequent words add to every context, then L2-normalise."""
    common = _l2_normalise(contexts.sum(axis=0))
    return _l2_normalise(contexts - np.outer(contexts @ common, common))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)

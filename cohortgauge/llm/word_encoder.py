"""Tokenization of Arrow text batches, deduplicating words so that each is tokenized only once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortgauge.llm.vocabularies import Vocabulary


class WordEncoder:
    """A caching encoder that produces the same token ids as ``vocabulary``, as NumPy ``dtype``.

    The cache holds the first words seen, which include the frequent ones, up to a fixed size.
    """

    def __init__(self, vocabulary: Vocabulary, dtype: str, memory_bytes: int = 2**25):
        self._vocabulary = vocabulary
        self._dtype = dtype
        self._memory_bytes = memory_bytes
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.from_numpy_dtype(np.dtype(dtype))))
        # Sorted hashes of the cached words, and each word's index in the cache.
        self._hashes = np.zeros(1, np.int64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = binary_to_numpy(texts)
        is_boundary = self._vocabulary.word_bounds(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = numpy_to_binary(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(self._dtype, copy=False), token_offsets

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, calling the tokenizer on cache misses."""
        hashes = np.fromiter(map(hash, words.to_numpy(zero_copy_only=False)), np.int64)
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        words = words.take(sort_order)
        insertion_points = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places.take(insertion_points, mode="clip")
        is_new = np.asarray(pc.not_equal(self._words.take(cache_indices), words))

        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        if self._words.nbytes + ids.nbytes <= self._memory_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(
                self._hashes, insertion_points[is_new], hashes[is_new]
            )
            self._places = np.insert(
                self._places, insertion_points[is_new], cache_indices[is_new]
            )
        cache_indices[sort_order] = cache_indices.copy()
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(
            map(self._vocabulary.encode, texts), pa.list_(pa.uint32()), size=len(words)
        )
        return ids.cast(self._ids.type)


def binary_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow binary values to a flat byte array and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def numpy_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into Arrow binary values without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Batch binary values into slices of about ``target_bytes`` bytes.

    Only the last value in a slice can take it over the target.
    """
    _, starts = np.unique(
        binary_to_numpy(values)[1][:-1] // target_bytes, return_index=True
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))

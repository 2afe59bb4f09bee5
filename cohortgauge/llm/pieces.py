"""Tokenize documents and split them into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cohortgauge.llm.tasks import CachedBroadcast, release_memory, utf8
from cohortgauge.llm.vocabularies import JsonVocabulary
from cohortgauge.llm.word_encoder import WordEncoder, numpy_to_binary, iter_slices
from cohortgauge.operators.frames import alias_columns

_SLICE_BYTES = 2**21


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int,
    end_id: int,
    dtype: str = "<u4",
    special_tokens: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is encoded in full with a ``tokenizers`` file, without adding special tokens, and
    ``end_id`` is appended; a null or empty text yields only ``end_id``. Special token strings in
    the text are encoded as their ids unless ``special_tokens`` is false.

    Only documents longer than ``max_length`` are split, into full-length pieces and a remainder.
    ``start`` is the piece's token offset in its document, and ``ids`` holds its token ids as bytes
    of the numpy type ``dtype``. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are ignored. A very long text needs memory for its bytes and
    token ids, whether or not it contains whitespace; see ``vocabularies`` for the one exception.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    if max(end_id, get_vocabulary_size(tokenizer_file) - 1) > np.iinfo(dtype).max:
        raise ValueError(f"the ids of {tokenizer_file} do not fit {dtype}")
    vocabulary = JsonVocabulary(tokenizer_file, special_tokens=special_tokens)
    broadcast_encoder = CachedBroadcast(
        docs.sparkSession, WordEncoder(vocabulary, dtype)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                release_memory()
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, offsets, max_length
                )

    input_df = docs.select(*alias_columns(doc_id=col(doc_id), text=utf8(text)))
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return input_df.mapInArrow(
        tokenize_and_split, StructType([input_df.schema["doc_id"], *piece_fields])
    )


def get_vocabulary_size(tokenizer_file: str) -> int:
    """Return the number of token ids defined in a ``tokenizers`` file."""
    return Tokenizer.from_file(str(tokenizer_file)).get_vocab_size()


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-np.diff(offsets) // max_length)
    doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    )
    piece_offsets = np.append(offsets[doc_index] + piece_index * max_length, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_length,
            "length": np.diff(piece_offsets),
            "ids": numpy_to_binary(ids, piece_offsets).cast(pa.binary()),
        }
    )

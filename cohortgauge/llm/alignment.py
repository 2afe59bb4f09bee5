"""Token alignment between two tokenizers, for cross-vocabulary distillation or model transfer.

Documents are shuffled by their full text, so each distinct text is tokenised and aligned once, and
its token id pairs are weighted by its number of copies. Each text's links are then scored against
those corpus-wide counts, using a size-limited broadcast for the most frequent pairs and a join for
the rest. Finally, the metrics are joined back to the document ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortgauge.llm.tasks import CachedBroadcast, each, release_memory, utf8
from cohortgauge.llm.vocabularies import Vocabulary
from cohortgauge.llm.word_encoder import WordEncoder, binary_to_numpy, iter_slices
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_SLICE_BYTES = 2**20
_LONG_TEXT_BYTES = 2**21
_MEMORY_BYTES = 2**24
_GROUPS_AT_ONCE = 2**16
_TOKENS_AT_ONCE = 2**19
# Delimiters in serialised groups: "," between ids, "|" between sides and ";" between groups.
_MARKS = b",|;"
# A token id pair, encoded as ``a * size of B + b``, and its link count within one text.
_TALLY = np.dtype([("pair", "<i8"), ("links", "<i4")])
_ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups binary, tallies binary"
)


@dataclass(frozen=True)
class Alignment:
    """The result of ``align``.

    * ``pairs``: one row per linked ``a_id`` and ``b_id``, with the ``count`` of documents that
      contain the link and ``is_best``, true if no other pair with that A id has a higher count.
    * ``documents``: one row per input row, with ``doc_id``, the token counts ``n_a`` and ``n_b``,
      ``n_groups``, ``n_links``, ``n_best`` (the number of best-pair links), ``count_sum`` (the sum
      of pair counts over its links) and ``groups`` (the ids, formatted as ``a1,a2|b1;a3|b2,b3``).
    """

    pairs: DataFrame
    documents: DataFrame


def align(
    docs_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    condense: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = 2**21,
) -> Alignment:
    """Encode each space-prefixed text with both vocabularies and align the tokens by byte offset.

    Shared token boundaries split the tokens into groups, and tokens with overlapping byte ranges
    are linked. ``groups`` is several times larger than the text; ``condense`` can reduce it before
    it is stored or shuffled. ``broadcast_pairs`` does not affect the result.

    A text has no tokens, and therefore zero counts and empty groups, if it is null or empty or
    fails to round-trip through either vocabulary. Every row counts as a document and gets a result,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    aligner = _Aligner(a, b)
    input_df = docs_df.select(*alias_columns(doc_id=col(doc_id), text=utf8(text)))
    digest = unhex(sha2("text", 256)).alias("digest")
    prefixed_text = when(length("text") > 0, concat(lit(b" "), "text")).otherwise(
        col("text")
    )
    distinct_df = input_df.groupBy("text").agg(count("*").alias("copies"))
    aligned_df = _aligned(
        distinct_df.select(digest, "copies", prefixed_text.alias("text")), aligner
    )
    aligned_df = staged(
        aligned_df.withColumn("groups", condense(col("groups").cast("string")))
    )

    counts_df = staged(_count_pairs(aligned_df, aligner.n_b_ids))
    metrics_df = aligned_df.drop("tallies").join(
        _score_alignments(aligned_df, counts_df, broadcast_pairs), "digest"
    )
    doc_metrics_df = lookup_join(
        staged(input_df.select("doc_id", digest)), metrics_df, ["digest"]
    )
    b_id = (col("pair") % aligner.n_b_ids).alias("b_id")
    return Alignment(
        counts_df.select("a_id", b_id, "count", "is_best"),
        doc_metrics_df.select("doc_id", *MEASURES, "groups"),
    )


def _aligned(texts_df: DataFrame, aligner: "_Aligner") -> DataFrame:
    broadcast_aligner = CachedBroadcast(texts_df.sparkSession, aligner)
    schema = StructType.fromDDL(f"digest binary, copies long, {_ALIGNED}")
    arrow_schema = to_arrow_schema(schema)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "text"):
            release_memory()
            columns = zip(*broadcast_aligner.value.align(batch["text"]))
            yield pa.record_batch(
                [batch["digest"], batch["copies"], *columns], schema=arrow_schema
            )

    return texts_df.mapInArrow(align_batches, schema)


def _count_pairs(aligned_df: DataFrame, n_b_ids: int) -> DataFrame:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "tallies", 8 * _SLICE_BYTES):
            link_counts, offsets = _unpack_counts(batch)
            weighted = {
                "pair": link_counts["pair"],
                "n": np.repeat(batch["copies"], np.diff(offsets)),
            }
            sums = (
                pa.table(weighted)
                .group_by("pair", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from sums.to_batches()

    partial_counts_df = aligned_df.select("copies", "tallies").mapInArrow(
        aggregate_batches, "pair long, n_sum long"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(F.sum("n_sum").alias("count"))
    counts_df = staged(counts_df.withColumn("a_id", expr(f"pair DIV {n_b_ids}")))
    # Safe to broadcast: at most one row per id in vocabulary A.
    max_counts_df = broadcast(
        counts_df.groupBy("a_id").agg(F.max("count").alias("highest"))
    )
    return counts_df.join(max_counts_df, "a_id").withColumn(
        "is_best", expr("count = highest")
    )


def _score_alignments(
    aligned_df: DataFrame, counts_df: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each ``digest``."""
    counts_df = counts_df.select("pair", "count", col("is_best").cast("byte"))
    frequent_df = counts_df.where(
        col("count") >= _find_count_threshold(counts_df, broadcast_pairs)
    )
    # A sentinel larger than any pair keeps every binary search result in bounds.
    sentinel = {"pair": np.iinfo(np.int64).max, "count": 0, "is_best": np.int8(0)}
    table = frequent_df.toArrow().sort_by("pair")
    columns = [np.append(table[name], value) for name, value in sentinel.items()]
    broadcast_lookup = CachedBroadcast(counts_df.sparkSession, columns)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pair_counts, is_best = broadcast_lookup.value
        for batch in _slice_batches(batches, "tallies"):
            link_counts, offsets = _unpack_counts(batch)
            indices = np.searchsorted(pairs, link_counts["pair"])
            is_rare = pairs[indices] != link_counts["pair"]
            links = np.where(is_rare, 0, link_counts["links"])
            rare_pairs = pa.record_batch(
                {n: link_counts[n][is_rare] for n in _TALLY.names}
            ).to_struct_array()
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_best": np.diff(
                        _prefix_sums_at(links * is_best[indices], offsets)
                    ),
                    "count_sum": np.diff(
                        _prefix_sums_at(links * pair_counts[indices], offsets)
                    ),
                    "rare": pa.ListArray.from_arrays(
                        _prefix_sums_at(is_rare, offsets), rare_pairs
                    ),
                }
            )

    schema = "digest binary, n_best long, count_sum long, rare array<struct<pair long, links int>>"
    scored_df = staged(
        aligned_df.select("digest", "tallies").mapInArrow(score_batches, schema)
    )
    rare_pairs_df = lookup_join(
        scored_df.select("digest", inline("rare")), counts_df, ["pair"], "inner"
    )
    rare_scores_df = rare_pairs_df.selectExpr(
        "digest", "links * is_best", "links * count"
    )
    agg_exprs = alias_columns(n_best=F.sum("n_best"), count_sum=F.sum("count_sum"))
    return (
        scored_df.drop("rare").union(rare_scores_df).groupBy("digest").agg(*agg_exprs)
    )


def _find_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``max_pairs`` pairs."""
    histogram = dict(
        counts_df.groupBy(length(F.bin("count"))).agg(count("*")).collect()
    )
    n_pairs_by_power = [
        sum(n for bits, n in histogram.items() if bits > power) for power in range(63)
    ]
    return 2 ** sum(n > max_pairs for n in n_pairs_by_power)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], size)
    )


def _unpack_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_numpy(batch["tallies"])
    return data.view(_TALLY), offsets // _TALLY.itemsize


def _prefix_sums_at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values, dtype=np.int64))[indices]


class _VocabularyEncoder:
    """Encoder for one vocabulary, with a lookup table of token bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.token_bytes(), pa.large_binary())
        self.lengths = np.diff(binary_to_numpy(self._tokens)[1]).astype(np.int32)
        dtype = np.min_scalar_type(len(self._tokens)).str
        self._vocabulary = vocabulary
        self._encoder = WordEncoder(vocabulary, dtype, _MEMORY_BYTES)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, or an empty array if they do not decode back to the text."""
        ids, offsets = self._ids_of(texts)
        decoded, token_offsets = bytearray(), np.zeros(len(ids) + 1, np.int32)
        for start in range(0, len(ids), _TOKENS_AT_ONCE):
            data, chunk_offsets = binary_to_numpy(
                self._tokens.take(ids[start : start + _TOKENS_AT_ONCE])
            )
            token_offsets[start : start + len(chunk_offsets)] = (
                len(decoded) + chunk_offsets
            )
            decoded += data.data
        spans = pairwise(token_offsets[offsets].tolist())
        is_exact = [text == decoded[a:b] for text, (a, b) in zip(each(texts), spans)]
        return (
            ids[a : b if exact else a]
            for exact, (a, b) in zip(is_exact, pairwise(offsets))
        )

    def _ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Only the last text in a slice can be long. Long texts bypass the word encoder, which
        # would copy their ids many times.
        last_text = texts[-1].as_py()
        if len(last_text) <= _LONG_TEXT_BYTES:
            return self._encoder.encode(texts)
        ids, offsets = self._encoder.encode(texts[:-1])
        last_ids = np.asarray(
            self._vocabulary.encode(last_text.decode(errors="replace")), ids.dtype
        )
        release_memory()
        return np.append(ids, last_ids), np.append(offsets, len(ids) + len(last_ids))


class _Aligner:
    """Aligns the tokens of two vocabularies for individual texts."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._a = _VocabularyEncoder(a)
        self._b = _VocabularyEncoder(b)
        self.n_b_ids = len(self._b.lengths)
        id_strings = np.arange(max(len(self._a.lengths), self.n_b_ids)).astype("S7")
        # Lookup table of every id and delimiter combination, padded with zero bytes.
        self._written = np.char.add(
            id_strings[:, None], np.frombuffer(_MARKS, "S1")
        ).astype("S8")

    def align(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield one row per text, matching the ``_ALIGNED`` schema."""
        for a, b in zip(self._a.encode(texts), self._b.encode(texts)):
            yield self._measure(a, b) if len(a) and len(b) else (0, 0, 0, 0, b"", b"")

    def _measure(self, a: np.ndarray, b: np.ndarray) -> tuple:
        # Each span between adjacent token boundaries is exactly one link. Bit flag 1 marks the end
        # of its A token, and bit flag 2 the end of its B token.
        a_ends = np.cumsum(self._a.lengths[a], dtype=np.int32)
        end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[np.cumsum(self._b.lengths[b], dtype=np.int32)] += 2
        end_flags = end_flags[end_flags > 0]
        group_ends = np.flatnonzero(end_flags == 3)
        sizes = len(a), len(b), len(group_ends), len(end_flags)
        split_points = group_ends[_GROUPS_AT_ONCE:-1:_GROUPS_AT_ONCE] + 1
        del a_ends, group_ends

        groups = bytearray()
        pairs = np.empty(len(end_flags), np.int64)
        for start, end in pairwise([0, *split_points, len(end_flags)]):
            chunk_flags = end_flags[start:end]
            is_a_end = chunk_flags & 1
            is_b_end = chunk_flags >> 1
            n_a = np.cumsum(is_a_end, dtype=np.intp)
            n_b = np.cumsum(is_b_end, dtype=np.intp)
            pairs[start:end] = (
                a[n_a - is_a_end] * np.int64(self.n_b_ids) + b[n_b - is_b_end]
            )
            chunk_group_ends = np.flatnonzero(chunk_flags == 3)
            groups += self._write(
                a[: n_a[-1]], b[: n_b[-1]], n_a[chunk_group_ends], n_b[chunk_group_ends]
            )
            a, b = a[n_a[-1] :], b[n_b[-1] :]
        del groups[-1]

        pairs.sort()
        run_ends = np.append(np.flatnonzero(pairs[1:] != pairs[:-1]), len(pairs) - 1)
        link_counts = np.empty(len(run_ends), _TALLY)
        link_counts["pair"], link_counts["links"] = pairs[run_ends], np.diff(
            run_ends, prepend=-1
        )
        return *sizes, groups, link_counts.tobytes()

    def _write(
        self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
    ) -> bytes:
        """Serialise groups as text, given each side's cumulative token count at each group end."""
        delimiters = np.zeros(len(a) + len(b), np.intp)
        delimiters[n_a + np.append(0, n_b[:-1]) - 1] = _MARKS.index(b"|")
        delimiters[n_a + n_b - 1] = _MARKS.index(b";")
        is_b = np.logical_xor.accumulate(delimiters > 0) ^ (delimiters > 0)
        ids = np.empty(len(delimiters), np.intp)
        ids[~is_b], ids[is_b] = a, b
        return (
            self._written.take(ids * len(_MARKS) + delimiters)
            .tobytes()
            .translate(None, b"\0")
        )

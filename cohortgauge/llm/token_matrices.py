"""Write training files of token ids using best-fit-decreasing sequence packing.

The method follows Ding et al., "Fewer truncations improve language modeling" (2024). Pieces are
hash-partitioned into shards of bounded size, so token ids are shuffled only once. Each shard is
packed longest piece first, using a segment tree over free space to find the best-fit sequence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cohortgauge.llm.pieces import split_into_pieces, get_vocabulary_size


def write_token_matrices(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = 2048,
    shard_bytes: int = 2**23,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences, write them to a new Parquet directory and return its rows.

    * ``shard`` and ``row`` identify a sequence.
    * ``input_ids`` and ``position_ids`` each hold one matrix row: ``sequence_length``
      little-endian unsigned integers of ``id_bytes`` bytes. Positions restart at 0 with each
      segment. Padding uses ``pad_id`` and position 0. ``as_matrix`` stacks the rows.
    * ``cu_seqlens`` is 0 followed by each segment's end offset, as attention kernels expect.
    * ``doc_ids`` and ``starts`` give each segment's source document and token offset within it.

    No tokens are dropped: long documents are split as in ``split_into_pieces``, and a null or
    empty text yields only ``end_id``. Special token strings are encoded as plain text, so a text
    cannot inject an end-of-document token. Duplicate rows and null ids are packed like any other;
    without them, the output is independent of the input's physical layout. Ties are broken by id,
    other columns are ignored and empty input writes no rows. Each task packs about ``shard_bytes``
    of text at a time. The write fails if ``path`` already exists.
    """
    max_value = max(
        get_vocabulary_size(tokenizer_file) - 1, end_id, pad_id, sequence_length - 1
    )
    dtype = "<u2" if max_value < 2**16 else "<u4"
    pieces = split_into_pieces(
        docs,
        tokenizer_file,
        max_length=sequence_length,
        end_id=end_id,
        dtype=dtype,
        special_tokens=False,
        doc_id=doc_id,
        text=text,
    )
    aggregates = count("*"), count_distinct(doc_id), F.sum(octet_length(text))
    n_docs, n_distinct_ids, n_bytes = docs.agg(*aggregates).first()
    n_shards = (n_docs + (n_bytes or 0)) // shard_bytes + 1
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Salt with the partition id to spread duplicate rows across shards; it is stable on retry.
    salt = spark_partition_id() if n_distinct_ids < n_docs else lit(0)
    shard_hash = xxhash64("doc_id", "piece", "ids", salt)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, sequence_length, pad_id, dtype)

    id_type = pieces.schema["doc_id"].dataType.simpleString()
    sequences = (
        pieces.withColumn("shard", pmod(shard_hash, n_shards).cast("int"))
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack,
            "shard int, row int, id_bytes int, input_ids binary, position_ids binary, "
            f"cu_seqlens array<int>, doc_ids array<{id_type}>, starts array<long>",
        )
    )
    sequences.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Stack the ``input_ids`` or ``position_ids`` of one or more packed sequences into a matrix."""
    dtype = f"<u{sequences['id_bytes'][0]}"
    return np.frombuffer(b"".join(sequences[column].to_pylist()), dtype).reshape(
        len(sequences), -1
    )


def assign_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each length in order to the fullest sequence it fits; return the sequence indices."""
    tree = _FreeSpaceTree(capacity)
    assignments, n_sequences = [], 0
    for length in lengths:
        sequence_id, free_space = tree.take(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        tree.put(sequence_id, free_space - length)
        assignments.append(sequence_id)
    return assignments


class _FreeSpaceTree:
    """A segment tree of open sequences by free space. Each node holds its subtree's maximum."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._n_leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and free space, or None if nothing fits."""
        if self._most[1] < required_space:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most[2 * node] < required_space)
        free_space = node - self._n_leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        max_free = free_space if self._sequences[free_space] else 0
        while node and self._most[node] != max_free:
            self._most[node] = max_free
            node, max_free = node // 2, max(max_free, self._most[node ^ 1])


def _pack_shard(pieces: pa.Table, capacity: int, pad_id: int, dtype: str) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    assignments = np.array(assign_best_fit(pieces["length"].to_pylist(), capacity))
    pieces = pieces.take(np.argsort(assignments, kind="stable"))
    row_offsets = np.append(0, np.cumsum(np.bincount(assignments))).astype(np.int32)

    n_rows = len(row_offsets) - 1
    input_ids = np.full((n_rows, capacity), pad_id, dtype)
    position_ids = np.zeros((n_rows, capacity), dtype)
    positions = np.arange(capacity, dtype=dtype)
    cu_seqlens = [[0] for _ in range(n_rows)]
    for row, piece in zip(np.sort(assignments).tolist(), pieces["ids"]):
        segment = np.frombuffer(piece.as_buffer(), dtype)
        start = cu_seqlens[row][-1]
        end = cu_seqlens[row][-1] + len(segment)
        input_ids[row, start:end], position_ids[row, start:end] = (
            segment,
            positions[: len(segment)],
        )
        cu_seqlens[row].append(end)

    return pa.table(
        {
            "shard": pa.repeat(pieces["shard"][0], n_rows),
            "row": np.arange(n_rows, dtype=np.int32),
            "id_bytes": np.full(n_rows, input_ids.itemsize, np.int32),
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets, pieces["doc_id"].combine_chunks()
            ),
            "starts": pa.ListArray.from_arrays(
                row_offsets, pieces["start"].combine_chunks()
            ),
        }
    )

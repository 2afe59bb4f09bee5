"""Test that chunking and sequence packing preserve tokens, avoid overlaps and limit padding."""

import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cohortgauge.llm import jobs
from cohortgauge.llm.configurations import find_optimal_configurations
from cohortgauge.llm.packing import pack_pieces, plan_lots
from cohortgauge.llm.pieces import split_into_pieces
from cohortgauge.llm.token_matrices import (
    as_matrix,
    assign_best_fit,
    write_token_matrices,
)
from cohortgauge.llm.vocabularies import JsonVocabulary
from cohortgauge.operators.frames import create_literal_df
from tests.failures import simulate_executor_loss
from tests.llm import made_up


def compute_expected_chunks(
    rows: list[tuple],
    tokenizer_file,
    chunk_size: int,
    end_id: int,
    special_tokens: bool = True,
) -> Counter:
    """Tokenize each text in full and count the resulting (doc_id, start, ids) chunks."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    chunks = Counter()
    tokenizer.encode_special_tokens = not special_tokens
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        chunks.update(
            (doc_id, n, ids[n : n + chunk_size]) for n in range(0, len(ids), chunk_size)
        )
    return chunks


def collect_chunks(docs, tokenizer_file, chunk_size: int) -> Counter:
    chunks = split_into_pieces(
        docs, tokenizer_file, max_length=chunk_size, end_id=0
    ).collect()
    assert all(
        (row.start, 4 * row.length) == (row.piece * chunk_size, len(row.ids))
        for row in chunks
    )
    return Counter(
        (row.doc_id, row.start, tuple(np.frombuffer(row.ids, "<u4"))) for row in chunks
    )


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count sequences, asserting that each is filled from offset 0 without gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabularies, name):
    rng = random.Random(0)
    parts = [
        *" \n\t.,'!-#aZ1é×÷\u0301Σ\u00a0\u2003漢",
        "  ",
        "s",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(30)))) for n in range(3000)]
    docs = made_up.documents(spark, rows)
    assert JsonVocabulary(vocabularies / name, special_tokens=True)._splits_at_words
    assert collect_chunks(docs, vocabularies / name, 7) == compute_expected_chunks(
        rows, vocabularies / name, 7, 0
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fast_path_encoding_matches_tokenizer(vocabularies, name):
    vocabulary = JsonVocabulary(vocabularies / name, special_tokens=True)
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    rng = random.Random(0)
    assert vocabulary._shortcut(" Übung") and not vocabulary._shortcut("it's")
    for char in map(chr, range(0x600)):
        for word in (
            char,
            f" {char}",
            f"Ab{char}",
            f" {char}{chr(rng.randrange(0x530))}Σ",
        ):
            assert (
                vocabulary.encode(word)
                == tokenizer.encode(word, add_special_tokens=False).ids
            )


def test_chunking_preserves_all_tokens_of_edge_case_rows(odd_docs, vocabularies):
    tokenizer_file = vocabularies / "word_bpe_49k.json"
    assert collect_chunks(odd_docs, tokenizer_file, 2048) == compute_expected_chunks(
        made_up.EDGE_CASE_ROWS, tokenizer_file, 2048, 0
    )


def test_context_dependent_tokenizer_falls_back_to_full_text(
    spark, vocabularies, tmp_path
):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(tokenizer_file := str(tmp_path / "prefixing.json"))
    rows = [(n, made_up.generate_text(n)) for n in range(20)]
    assert collect_chunks(
        made_up.documents(spark, rows), tokenizer_file, 50
    ) == compute_expected_chunks(rows, tokenizer_file, 50, 0)


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    lengths = random.Random(0).choices(range(1, capacity + 1), k=1500)
    free_space = []
    for length, sequence_id in zip(
        lengths, assign_best_fit(lengths, capacity), strict=True
    ):
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(capacity)
        assert free_space[sequence_id] == min(candidates, default=capacity)
        free_space[sequence_id] -= length


def test_token_matrices_round_trip_edge_case_rows(odd_docs, vocabularies, tmp_path):
    tokenizer_file = vocabularies / "byte_bpe_50k.json"
    options = {"end_id": 50256, "pad_id": 9}
    path = str(tmp_path / "sequences")
    sequences = write_token_matrices(
        odd_docs,
        tokenizer_file,
        path,
        **options,
        sequence_length=512,
        shard_bytes=2**19,
    ).toArrow()
    actual = Counter()
    matrices = (
        as_matrix(sequences).tolist(),
        as_matrix(sequences, "position_ids").tolist(),
    )
    for row, ids, positions in zip(sequences.to_pylist(), *matrices):
        spans = list(pairwise(row["cu_seqlens"]))
        for doc_id, start, (span_start, span_end) in zip(
            row["doc_ids"], row["starts"], spans, strict=True
        ):
            actual[doc_id, start, tuple(ids[span_start:span_end])] += 1
        padding = 512 - spans[-1][1]
        assert positions == [n for a, b in spans for n in range(b - a)] + [0] * padding
        assert ids[512 - padding :] == [9] * padding
    assert actual == compute_expected_chunks(
        made_up.EDGE_CASE_ROWS, tokenizer_file, 512, 50256, special_tokens=False
    )
    assert (as_matrix(sequences) == 50256).sum() == len(made_up.EDGE_CASE_ROWS)
    assert len(set(sequences["shard"].to_pylist())) > 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_matrices(odd_docs, tokenizer_file, path, **options)


def test_sequences_are_independent_of_input_partitioning(spark, vocabularies, tmp_path):
    docs = made_up.documents(
        spark, [(n, made_up.generate_text(n, 5 + n)) for n in range(100)]
    )
    options = {"end_id": 0, "sequence_length": 256, "shard_bytes": 2**13}
    tokenizer_file = vocabularies / "byte_bpe_50k.json"
    single_partition_rows, multi_partition_rows = (
        write_token_matrices(
            docs.repartition(n), tokenizer_file, str(tmp_path / str(n)), **options
        ).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)


def test_best_fit_decreasing_keeps_corpus_padding_below_one_percent(
    spark, study_tables
):
    token_counts = [
        row.cu_seqlens[-1] for row in jobs.token_matrices(spark, study_tables).collect()
    ]
    assert sum(token_counts) / (2048 * len(token_counts)) > 0.99


def test_optimal_configurations_outperform_greedy_packing():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([1200, 600, 600, 600])
    configurations, sequence_counts = find_optimal_configurations(sizes, demands, 100)
    assert (configurations @ sizes <= 100).all()
    assert sequence_counts @ configurations == pytest.approx(demands)
    assert sequence_counts.sum() == pytest.approx(900)
    assert (
        max(assign_best_fit(np.repeat(sizes, demands)[::-1].tolist(), 100)) + 1 == 1100
    )


def test_planning_does_not_hang_after_fork():
    script = """
import subprocess
from cohortgauge.llm.packing import plan_lots
subprocess.run(["true"], preexec_fn=int)
plan_lots(dict.fromkeys(range(700, 2000), 3), 2048, 256, 1 / 3)
"""
    root = Path(__file__).parents[2]
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True, timeout=120)


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_all_chunks_and_has_bounded_size(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 300, 2048])
    max_count = rng.choice([1, 50, 10**12])
    counts = {rng.randint(1, capacity): rng.randint(1, max_count) for _ in range(400)}
    lots = plan_lots(
        counts, capacity, rng.choice([1, 8, 64]), rng.choice([0.1, 0.25, 0.5])
    )
    planned_counts = Counter()
    for lot in lots:
        assert (
            sum(length * repeats for length, repeats in lot.runs) == capacity - lot.free
        )
        assert 0 <= lot.free < capacity and lot.size > 0
        for length, repeats in lot.runs:
            planned_counts[length] += lot.size * repeats
    assert planned_counts == counts
    assert len(lots) < 1500


def compute_min_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal number of sequences using bitmask dynamic programming."""
    best = {0: (1, 0)}
    for mask in range(1, 2 ** len(lengths)):
        indices = [n for n in range(len(lengths)) if mask >> n & 1]
        transitions = [(best[mask ^ 1 << n], lengths[n]) for n in indices]
        best[mask] = min(
            (count, used + size) if used + size <= capacity else (count + 1, size)
            for (count, used), size in transitions
        )
    return best[2 ** len(lengths) - 1][0]


def test_small_plans_are_within_one_sequence_of_optimal():
    optimality_gaps = Counter()
    for seed in range(200):
        rng = random.Random(seed)
        lengths = rng.choices(
            range(rng.choice([1, 15, 25]), rng.choice([50, 101])), k=11
        )
        n_sequences = sum(
            lot.size for lot in plan_lots(Counter(lengths), 100, 256, 0.25)
        )
        optimality_gaps[n_sequences - compute_min_sequence_count(lengths, 100)] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[0] >= 180


def test_grouping_outperforms_best_fit_decreasing_at_three_chunks_per_sequence():
    lengths = random.Random(0).choices(range(520, 850), k=30_000)
    n_sequences = sum(lot.size for lot in plan_lots(Counter(lengths), 2048, 256, 0.25))
    assert n_sequences < 1.02 * sum(lengths) / 2048
    assert n_sequences < 0.93 * max(
        assign_best_fit(sorted(lengths, reverse=True), 2048)
    )


def test_packing_of_ties_duplicates_and_nulls_is_stable_after_executor_loss(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = (
        [(None, 30)] * 400
        + [(n % 50, 1 + n * n % 100) for n in range(800)]
        + [(1, 100)] * 3
    )
    chunks_df = made_up.with_colliding_columns(
        create_literal_df(spark, rows, "doc_id long, length long")
    )
    packed_df = pack_pieces(chunks_df, 100, ties=["doc_id"])
    packed_rows = packed_df.collect()
    assert Counter(row[:2] for row in packed_rows) == Counter(rows)
    assert (
        count_sequences(packed_rows, 100)
        < 1.06 * sum(length for _, length in rows) / 100
    )
    simulate_executor_loss(spark)
    assert Counter(packed_df.collect()) == Counter(packed_rows)
    made_up.assert_colliding_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 100"):
        pack_pieces(create_literal_df(spark, [[5], [length]], "length int"), 100)


def test_job_packs_all_chunks_within_one_percent_of_lower_bound(
    spark, study_tables, vocabularies
):
    rows = (
        jobs.table(spark, study_tables, "documents").select("doc_id", "text").collect()
    )
    packed_rows = jobs.packed_pieces(spark, study_tables).collect()
    assert sorted(
        (row.doc_id, row.start, row.length, row.ids_crc32) for row in packed_rows
    ) == sorted(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in compute_expected_chunks(
            rows, vocabularies / "word_bpe_49k.json", 2048, 0
        )
    )
    assert (
        count_sequences(packed_rows, 2048)
        < 1.01 * sum(row.length for row in packed_rows) / 2048
    )


def test_empty_input_returns_no_sequences(no_docs, vocabularies, tmp_path):
    assert jobs.build_packing_plan(no_docs).isEmpty()
    tokenizer_file = vocabularies / "byte_bpe_50k.json"
    assert write_token_matrices(
        no_docs, tokenizer_file, str(tmp_path / "none"), end_id=0
    ).isEmpty()

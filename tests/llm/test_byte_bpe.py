"""Test the backtracking BPE encoder against tiktoken's merge-based implementation."""

import sys
from hashlib import sha256
from itertools import batched, chain

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortgauge.llm import byte_bpe, jobs
from cohortgauge.operators.frames import create_literal_df
from tests.comparison import get_physical_plan
from tests.llm.made_up import EDGE_CASE_ROWS, assert_colliding_columns_preserved

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aeist .\n-=0'é", "the", "ing", "aaaa"])
).map("".join)


def build_tiktoken_encoding(ranks: byte_bpe.Ranks) -> tiktoken.Encoding:
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(vocabularies):
    return byte_bpe.read_ranks(vocabularies / "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabularies, name):
    token_ranks = byte_bpe.read_ranks(vocabularies / name)
    encoder = byte_bpe.Encoder(token_ranks)
    reference = build_tiktoken_encoding(token_ranks)

    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(st.text() | REPETITIVE_TEXT_STRATEGY)
    def assert_matches_reference(text: str) -> None:
        assert encoder.encode(text.encode()).tolist() == reference.encode_ordinary(text)

    assert_matches_reference()


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Only the contraction is ever merged, and only if the character before it is not a symbol.
    tokens = [*(bytes([byte]) for byte in range(256)), b"'s"]
    token_ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = byte_bpe.Encoder(token_ranks)
    reference = build_tiktoken_encoding(token_ranks)
    for code_points in batched(
        chain(range(0xD800), range(0xE000, sys.maxunicode + 1)), 2**12
    ):
        text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
        assert encoder.encode(text.encode()).tolist() == reference.encode_ordinary(text)


def test_backtracks_when_longest_match_violates_merge_order():
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab"]
    encoder = byte_bpe.Encoder({token: rank for rank, token in enumerate(tokens)})
    assert [tokens[rank] for rank in encoder.encode(b"abcab")] == [b"a", b"bc", b"ab"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Encoder({b"a": 0})


def test_edge_case_rows_match_tiktoken_and_round_trip(odd_docs, ranks):
    result_df = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)
    rows = result_df.select("text", "ids", "bytes").collect()
    reference = build_tiktoken_encoding(ranks)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
    assert_colliding_columns_preserved(result_df)

    fused_df = byte_bpe.encode_and_decode(odd_docs, ranks).select("text", "coded.*")
    assert fused_df.collect() == rows
    assert (
        get_physical_plan(result_df).count("over_batch(")
        == get_physical_plan(fused_df).count("over_batch(")
        == 1
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    ids_df = create_literal_df(
        spark, [[None], [[]], [[64, None]], [[-1]], [[10**6]]], "ids array<int>"
    )
    decoded = [row.bytes for row in byte_bpe.decode(ids_df, ranks).collect()]
    assert decoded == [b"", b"", None, None, None]


def test_empty_input_returns_empty_output(no_docs, ranks):
    assert byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks).isEmpty()


def test_round_trip_job_hashes_ids_and_decoded_bytes(spark, study_tables, ranks):
    texts = dict(
        jobs.table(spark, study_tables, "documents").select("doc_id", "text").collect()
    )
    reference = build_tiktoken_encoding(ranks)
    for doc_id, *result in jobs.bpe_round_trip(spark, study_tables).collect():
        ids = reference.encode_ordinary(text := texts.pop(doc_id))
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        ]
        assert result == [len(ids), *digests]
    assert not texts

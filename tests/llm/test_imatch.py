"""Test I-Match fingerprints against a set-based reference implementation."""

import random
import struct
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import log

import pytest
import regex
import xxhash
from pyspark.sql.functions import avg, expr

from cohortgauge.llm import imatch
from cohortgauge.llm.neighbours import with_neighbour
from cohortgauge.operators.frames import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)
from tests.llm.plain import splitmix64, hash_word

IDF_BOUNDS = {"min_idf": log(3), "max_idf": log(100)}
N_LEXICON_SUBSETS = len(imatch.SUBSET_SHARES)
DUPLICATE_ROWS = [(n * n - 500, generate_text(n // 2, 3 + n // 2)) for n in range(120)]


def extract_terms(text: str | None) -> frozenset[str]:
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def build_reference_lexicon(texts: list[str]) -> set[str]:
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    return {term for term, count in doc_freqs.items() if 3 <= len(texts) / count <= 100}


def compute_reference_signatures(text: str, lexicon_terms: set[str]) -> list[int]:
    """Compute one unsigned signature per subset from the text's distinct terms."""
    hashes = {term: hash_word(term) for term in extract_terms(text)}
    signatures = []
    for index, fraction in enumerate([*imatch.SUBSET_SHARES, *imatch.OPEN_SHARES]):
        eligible = [
            h
            for term, h in hashes.items()
            if term in lexicon_terms or index >= N_LEXICON_SUBSETS
        ]
        sampled = [
            h
            for h in eligible
            if h * (splitmix64(index) | 1) % 2**32 < fraction * 2**32
        ]
        packed = struct.pack(
            f"<{len(sampled)}Q", *sorted(sampled, key=lambda h: h ^ 2**63)
        )
        signatures.append(xxhash.xxh64_intdigest(packed) if sampled else 0)
    return signatures


def compute_similarity(left: list[int], right: list[int]) -> float:
    matches = [a == b for a, b in zip(left, right) if a or b]
    return sum(matches) / len(matches) if matches else 1.0


def collect_fingerprints(docs, lexicon) -> list[tuple]:
    fingerprints_df = imatch.fingerprint(docs, lexicon).select("text", "fingerprint")
    return sorted(fingerprints_df.collect(), key=repr)


def test_fingerprint_depends_on_term_set_and_its_prefix_on_lexicon_terms(spark):
    texts = [generate_text(n) for n in range(200)]
    shuffled = " ".join(random.Random(0).sample(texts[0].split(), 80))
    texts += [
        shuffled.upper(),
        texts[1] + " unique",
        texts[2] + " th er on",
        "xa",
        "xb",
        "A, b!",
    ]
    lexicon_terms = build_reference_lexicon(texts)
    docs = documents(spark, enumerate(texts))
    lexicon = imatch.Lexicon(docs, **IDF_BOUNDS)
    assert lexicon.terms.count() == len(lexicon_terms)
    fingerprints = [
        (extract_terms(text), signatures)
        for text, signatures in collect_fingerprints(docs, lexicon)
    ]
    agreement = Counter(
        (
            a & lexicon_terms == b & lexicon_terms,
            x[0] == y[0],
            x[:N_LEXICON_SUBSETS] == y[:N_LEXICON_SUBSETS],
        )
        for (a, x), (b, y) in combinations(fingerprints, 2)
    )
    assert agreement.keys() == {(True,) * 3, (False,) * 3}
    assert agreement[True, True, True] == 6
    assert all((a == b) == (x == y) for (a, x), (b, y) in combinations(fingerprints, 2))


@pytest.mark.parametrize("broadcast_terms", [2**22, 0])
def test_signatures_and_similarities_match_reference(
    spark, as_if_large, configure, broadcast_terms
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs = documents(spark, DUPLICATE_ROWS)
    lexicon_terms = build_reference_lexicon([text for _, text in DUPLICATE_ROWS])
    pairs = with_neighbour(docs).withColumn("edited", expr("substr(text, 9) || ' new'"))
    result_df = imatch.compare_fingerprints(
        pairs, imatch.Lexicon(docs, **IDF_BOUNDS, broadcast_terms=broadcast_terms)
    )
    expected = []
    for (doc_id, text), (_, neighbour) in zip(
        DUPLICATE_ROWS, DUPLICATE_ROWS[-1:] + DUPLICATE_ROWS
    ):
        edited = f"{text[8:]} new"
        original_sigs, edited_sigs, neighbour_sigs = (
            compute_reference_signatures(t, lexicon_terms)
            for t in (text, edited, neighbour)
        )
        hex_fingerprints = (
            "-".join(f"{value:x}" for value in signatures)
            for signatures in (original_sigs, edited_sigs)
        )
        similarities = compute_similarity(
            original_sigs, edited_sigs
        ), compute_similarity(original_sigs, neighbour_sigs)
        digest = sha256(edited.encode()).hexdigest()
        expected.append((doc_id, len(text), digest, *hex_fingerprints, *similarities))
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(7, "é😀")], [(None, "ab")], []])
def test_pairs_each_document_with_its_predecessor_by_id(spark, rows):
    sorted_rows = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text in rows
    )
    pairs = zip(sorted_rows, sorted_rows[-1:] + sorted_rows)
    expected = Counter(
        (doc_id, text, neighbour) for (_, doc_id, text), (*_, neighbour) in pairs
    )
    assert (
        Counter(map(tuple, with_neighbour(documents(spark, rows)).collect()))
        == expected
    )


def test_subsets_sample_configured_fraction_of_terms(spark):
    docs = documents(spark, [(n, f"word{n}") for n in range(2000)])
    options = {"subset_shares": (1, 0.5), "open_shares": (0.5,)}
    fingerprints_df = imatch.fingerprint(docs, imatch.Lexicon(docs), **options)
    patterns = Counter(
        tuple(map(bool, row.fingerprint)) for row in fingerprints_df.collect()
    )
    assert all(pattern[0] for pattern in patterns)
    assert list(patterns.values()) == pytest.approx([500] * 4, rel=0.15)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    lexicon = imatch.Lexicon(
        documents(spark, [(n, generate_text(n, 300)) for n in range(200)])
    )
    rows = [
        (
            n_replaced,
            generate_text(n, 300),
            " ".join(
                generate_text(n, 300).split()[n_replaced:]
                + generate_text(n + 1, n_replaced).split()
            ),
        )
        for n in range(40)
        for n_replaced in (0, 10, 150, 300)
    ]
    pairs = imatch.fingerprint(documents(spark, rows, ", edited string"), lexicon)
    pairs = imatch.fingerprint(pairs, lexicon, text="edited", output="other")
    means = pairs.groupBy("doc_id").agg(
        avg(imatch.fingerprint_similarity("fingerprint", "other"))
    )
    unchanged, lightly_edited, half_replaced, fully_replaced = (
        mean for _, mean in sorted(means.collect())
    )
    assert (
        unchanged == 1 > lightly_edited > 3 * half_replaced > 0.1 > 10 * fully_replaced
    )


def test_broadcast_and_join_fingerprints_match_on_edge_case_rows(odd_docs, as_if_large):
    broadcast_rows = collect_fingerprints(
        odd_docs, imatch.Lexicon(odd_docs, **IDF_BOUNDS)
    )
    join_lexicon = imatch.Lexicon(odd_docs, **IDF_BOUNDS, broadcast_terms=0)
    assert collect_fingerprints(odd_docs, join_lexicon) == broadcast_rows
    assert_colliding_columns_preserved(imatch.fingerprint(odd_docs, join_lexicon))

    assert len(broadcast_rows) == len(EDGE_CASE_ROWS)
    signatures_by_text = dict(broadcast_rows)
    assert all(
        signatures == signatures_by_text[text] for text, signatures in broadcast_rows
    )
    assert all(
        any(signatures) == bool(extract_terms(text))
        for text, signatures in broadcast_rows
    )


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    rows = [([0, 0], [0, 0]), ([1, 0], [0, 0]), ([1, 2, 0], [3, 2, 0]), (None, [1])]
    pairs = create_literal_df(spark, rows, "a array<long>, b array<long>")
    similarities = [
        value
        for (value,) in pairs.select(imatch.fingerprint_similarity("a", "b")).collect()
    ]
    assert similarities == [1.0, 0.0, 0.5, None]


def test_empty_input_returns_no_rows(no_docs):
    assert imatch.fingerprint(no_docs, imatch.Lexicon(no_docs)).isEmpty()

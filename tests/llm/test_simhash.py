"""Test SimHash fingerprints, pairs and connected components against reference implementations."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from cohortgauge.llm import jobs
from cohortgauge.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from cohortgauge.operators.frames import create_literal_df
from tests.comparison import capture_executed_plans
from tests.failures import simulate_executor_loss
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)


@cache
def fingerprint_of(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(rows: list[tuple]) -> list[list[tuple]]:
    """Return connected components by all-pairs comparison, each sorted by ID with nulls last."""
    components: list[list[tuple]] = []
    for row in rows:
        fingerprint = fingerprint_of(row[1])
        adjacent = [
            component
            for component in components
            if any(
                (fingerprint ^ fingerprint_of(text)).bit_count() <= 2
                for _, text in component
            )
        ]
        components = [c for c in components if c not in adjacent] + [
            sum(adjacent, [row])
        ]
    return [sorted(c, key=lambda row: (row[0] is None, row[0])) for c in components]


def assert_components(result_df, rows: list[tuple]) -> None:
    assert Counter(
        (row[0], row[1] % 2**64, *row[2:4]) for row in result_df.collect()
    ) == Counter(
        (doc_id, fingerprint_of(text), component[0][0], len(component))
        for component in find_connected_components(rows)
        for doc_id, text in component
    )


def test_components_match_reference_on_edge_cases(odd_docs):
    assert_components(find_near_duplicates(odd_docs), EDGE_CASE_ROWS)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    text = lit("one two é")
    assert spark.range(1).select(simhash(text) == xxhash64(text)).first()[0]


def test_transitive_near_duplicates_form_one_component_after_executor_loss(
    spark, as_if_large
):
    words = generate_text(0, 600).split()
    rows = [(n, " ".join(words[n : n + 400])) for n in range(150)]
    rows += [(n, generate_text(8)) for n in range(150, 400)]
    assert 5 < max(
        len(component) for component in find_connected_components(rows[:150])
    )
    docs_df = documents(spark, rows)
    plans = capture_executed_plans(
        spark, lambda: drop_near_duplicates(docs_df).collect()
    )
    assert not re.search("Cartesian|NestedLoop", plans)

    result_df = find_near_duplicates(docs_df)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_components(result_df, rows)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 1000), (2, 8), (3, 100), (0, 1)]
)
def test_finds_each_hamming_pair_once_regardless_of_bucket_size(
    spark, max_distance, bucket_size
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    variable_bits = [63, 47, 31, 15, *rng.sample(range(15), 5)]
    values = {
        centre ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(400)
    }
    for base_value in (rng.getrandbits(64) for _ in range(100)):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values |= {base_value, base_value ^ sum(1 << bit for bit in flipped_bits)}
    signed_values = sorted(value - 2**64 * (value >> 63) for value in values)

    fingerprints_df = create_literal_df(
        spark, [[value] for value in signed_values], "value long"
    )
    assert sorted(
        find_hamming_pairs(fingerprints_df, max_distance, bucket_size).collect()
    ) == [
        (low, high)
        for low, high in combinations(signed_values, 2)
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = Counter(
        component[0] for component in find_connected_components(EDGE_CASE_ROWS)
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == expected
    assert_colliding_columns_preserved(deduplicated_df)


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_job_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [(0, None), *((n, generate_text(n)) for n in range(1, 40))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.near_duplicates(spark, str(tmp_path)).select(
        "doc_id", "fingerprint"
    )
    assert dict(result_df.collect()) == {
        n: f"{fingerprint_of(text):016x}" for n, text in rows
    }

"""Test exact deduplication against SQL and pure-Python reference implementations."""

import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, substring

from cohortgauge.llm import jobs, sql
from cohortgauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from cohortgauge.llm.rows import split_by_bitmap_filter
from tests.comparison import assert_same_rows, capture_executed_plans
from tests.failures import simulate_executor_loss
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
)


def group_by_normalised_text(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by normalised text, sorting each group by ID with nulls last."""
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return list(groups.values())


def compute_expected_dedup_results(rows: list[tuple]) -> Counter:
    return Counter(
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in group_by_normalised_text(rows)
        for doc_id, _ in group
    )


def test_job_matches_reference_sql(spark, study_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{study_tables}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql.EXACT_DUPLICATES))
    assert_same_rows(jobs.exact_duplicates(spark, study_tables), expected)


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: substring(sha256(text), 1, 1)],
    ids=["sound", "colliding"],
)
def test_groups_edge_case_rows_by_text_despite_hash_collisions(odd_docs, digest):
    result_df = find_exact_duplicates(odd_docs, n_salts=2, digest=digest)
    assert Counter(
        row[:4] for row in result_df.collect()
    ) == compute_expected_dedup_results(EDGE_CASE_ROWS)


def test_skewed_dedup_avoids_python_udfs_and_survives_executor_loss(spark, as_if_large):
    rows = [
        (n, f"text {n % 400}" if n % 3 else "hot" + " " * (1 + n % 5))
        for n in range(1500)
    ]
    docs = documents(spark, rows)
    plans = capture_executed_plans(spark, lambda: drop_exact_duplicates(docs).collect())
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)

    result_df = find_exact_duplicates(docs)
    result_df.collect()
    simulate_executor_loss(spark)
    assert Counter(
        row[:4] for row in result_df.collect()
    ) == compute_expected_dedup_results(rows)


def test_keeps_one_unmodified_row_per_duplicate_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        g[0] for g in group_by_normalised_text(EDGE_CASE_ROWS)
    )
    assert_colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
    assert drop_exact_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize(("n_words", "most_suspects"), [(1, 5000), (2**10, 600)])
def test_bitmap_filter_has_no_false_negatives(spark, n_words, most_suspects):
    candidates_df, unmatched_df = split_by_bitmap_filter(
        spark.range(5000), col("id"), spark.range(0, 5000, 10), n_words
    )
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert 5000 - unmatched_df.count() == candidates_df.count() <= most_suspects

"""Tests comparing releases with reference SQL and standard HMAC. All secrets are dummy values."""

import hmac

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortgauge.operators.disclosure import make_pseudonymiser
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.report import sql
from cohortgauge.plans.report.jobs import pseudonymised_cohort_release
from tests.comparison import (
    assert_same_rows,
    capture_executed_plans,
    to_sorted_rows,
    run_sql,
)
from tests.made_up import make_census_row, make_hospital_record


def compute_pseudonym(identifier: str, secret: str) -> str:
    return hmac.new(secret.encode(), identifier.encode(), "sha256").hexdigest()


def pseudonymise_table(table: pa.Table, secret: str) -> pa.Table:
    pseudonyms = [
        compute_pseudonym(identifier, secret)
        for identifier in table["identifier"].to_pylist()
    ]
    return table.set_column(0, "pseudonym", pa.array(pseudonyms, pa.string()))


def test_released_tables_match_reference_sql_and_omit_secret(
    spark, tables, tmp_path, as_if_large
):
    members_df = pseudonymised_cohort_release(
        spark, tables, output=str(tmp_path), secret="sesame"
    )
    expected = run_sql(sql.IDENTIFIED_RELEASE_MEMBERS, tables)
    assert_same_rows(members_df, pseudonymise_table(expected, "sesame"))
    expected = run_sql(sql.IDENTIFIED_RELEASE_RECORDS, tables)
    assert_same_rows(
        spark.table("released_records"), pseudonymise_table(expected, "sesame")
    )
    assert not any(
        b"sesame" in path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )


def test_release_overwrites_previous_and_suppresses_quasi_identifiers_in_two_steps(
    spark, deliver, tmp_path
):
    quasi_identifiers = [
        (1, "north"),
        (1, "north"),
        (1, "south"),
        (1, None),
        (2, "north"),
    ]
    census_rows = [
        make_census_row(
            final_nhs_number=f"P{n}", sex_census=sex, region_code_census=region
        )
        for n, (sex, region) in enumerate(quasi_identifiers)
    ]
    source = deliver(
        census_linked=census_rows * 2,
        hes_ae=[make_hospital_record(1, "P0"), make_hospital_record(2, "other")] * 2,
    )
    output = str(tmp_path / "release")
    assert pseudonymised_cohort_release(
        spark, deliver(), output=output, secret="old"
    ).isEmpty()
    (secret_file := tmp_path / "secret.txt").write_text("new\n")
    pseudonymised_cohort_release(
        spark, source, output=output, secret_file=str(secret_file), k=2
    )

    expected_values = (
        [(1950, 1, "north")] * 2 + [(1950, 1, None)] * 2 + [(None, None, None)]
    )
    assert set(spark.table("released_members").collect()) == {
        (compute_pseudonym(f"P{n}", "new"), *values, None, int(n == 0))
        for n, values in enumerate(expected_values)
    }
    joined_df = spark.table("released_records").join(
        spark.table("released_members"), "pseudonym"
    )
    assert to_sorted_rows(joined_df.select("type", "year")) == [("ae", 2015)]


@pytest.mark.parametrize("secret", ["s", "é" * 32, "longer than one block " * 3])
def test_pseudonyms_match_hmac_without_leaking_key_in_query_plans(spark, secret):
    identifiers = ["", "P1", "p1", "P1 ", "😀"]
    pseudonym_col = make_pseudonymiser(spark, secret.encode())(col("id"))
    pseudonyms_df = create_literal_df(spark, zip(identifiers), "id string").select(
        "id", pseudonym_col
    )
    assert dict(pseudonyms_df.collect()) == {
        value: compute_pseudonym(value, secret) for value in identifiers
    }
    assert (
        "0x"
        not in capture_executed_plans(spark, pseudonyms_df.collect)
        + pseudonyms_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize("secret", [None, ""])
def test_release_to_output_path_requires_secret(spark, deliver, tmp_path, secret):
    with pytest.raises(ValueError, match="secret"):
        pseudonymised_cohort_release(
            spark, deliver(), output=str(tmp_path), secret=secret
        )

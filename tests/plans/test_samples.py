"""Samples are whole, fair and repeatable."""

from collections import Counter, defaultdict

import pytest

from cohortgauge.operators.sampling import sample_strata
from cohortgauge.plans.hospital import jobs as hospital
from cohortgauge.plans.hospital import sql as hospital_sql
from cohortgauge.plans.linkage import jobs as linkage
from cohortgauge.plans.linkage.identifiers import PATIENT_KEYS
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql


def test_the_preview_shows_finished_ages(spark, awkward_tables):
    shown = to_sorted_rows(hospital.patient_ages_preview(spark, awkward_tables))
    assert len(set(shown)) == len(shown) == 100
    assert set(shown) <= set(
        to_sorted_rows(run_sql(hospital_sql.PATIENT_YEAR_AGES, awkward_tables))
    )


def test_each_match_key_gives_fifty_people_or_all(spark, tables):
    strata = defaultdict(set)
    draws = defaultdict(list)
    links = "SELECT key_seq, census_person_id FROM linkage_info WHERE census_person_id IS NOT NULL"
    for key, person in to_sorted_rows(run_sql(links, tables)):
        strata[key].add(person)
    for key, *draw in to_sorted_rows(linkage.linkage_review_sample(spark, tables)):
        draws[key].append(draw)

    assert draws.keys() == strata.keys()
    for key, people in strata.items():
        numbers, drawn, sizes, weights = zip(*draws[key])
        assert sorted(numbers) == list(range(1, min(len(people), 50) + 1))
        assert len(set(drawn) & people) == len(numbers)
        assert set(zip(sizes, weights)) == {(len(people), len(people) / len(numbers))}


def test_draws_depend_on_the_seed_but_not_on_repeats_or_order(spark):
    def draw(df, seed: int) -> list[tuple]:
        return to_sorted_rows(sample_strata(df, "person", ["stratum"], 1, seed))

    people = spark.range(4000).selectExpr("id div 4 AS stratum", "id % 4 AS person")
    repeated = people.union(people.filter("person = 0")).repartition(5)
    sample = draw(repeated, seed=1)
    assert sample == draw(people, seed=1) != draw(people, seed=2)
    times_drawn = Counter(person for _, _, person, *_ in sample)
    assert [times_drawn[person] for person in range(4)] == pytest.approx(
        [250] * 4, abs=50
    )


def test_a_sampled_patient_keeps_every_row_in_every_source(spark, tables):
    report = {
        name: rest
        for name, *rest in to_sorted_rows(linkage.linked_patient_sample(spark, tables))
    }
    samples = {name: spark.table(f"{name}_sample").toArrow() for name in PATIENT_KEYS}
    saved_ids = {
        name: set(samples[name][key].to_pylist()) for name, key in PATIENT_KEYS.items()
    }
    chosen = set.union(*saved_ids.values())
    assert None not in chosen

    for name, key in PATIENT_KEYS.items():
        whole = run_sql(f"FROM {name}", tables)
        identifiers = whole[key].to_pylist()
        assert_same_rows(
            samples[name], whole.filter([value in chosen for value in identifiers])
        )
        n = len(set(identifiers) - {None})
        assert report[name] == [n, len(saved_ids[name]), len(samples[name])]
        assert abs(len(saved_ids[name]) - n / 10) <= 1.5 * n**0.5

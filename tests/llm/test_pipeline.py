"""End-to-end pipeline tests on a small synthetic corpus with injected bad records."""

import re
from collections import Counter
from collections.abc import Callable

import pytest

import corpus_pipeline
from cohortgauge.llm import jobs
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.sources.scratch import staged
from tests.llm import made_up
from tests.llm.made_up import generate_text
from tests.llm.test_simhash import fingerprint_of

LANGUAGES = list(made_up.SYLLABLES)
GOOD_QUALITY_ROWS = [
    (n, generate_text(n, 30 + 5 * n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(150)
]
SPAM_ROWS = [
    (n, generate_text(n).upper().replace(" ", "!! "), "en") for n in range(200, 260)
]
UNKNOWN_LANGUAGE_ROW = (
    300,
    generate_text(300, 200).lower().translate({n: n + 975 for n in range(97, 123)}),
    None,
)
EXACT_DUPLICATE_ROW = (301, GOOD_QUALITY_ROWS[30][1].replace(" ", "  "), None)
NEAR_DUPLICATE_ROW = next(
    (302, candidate, "en")
    for candidate in (
        f"{GOOD_QUALITY_ROWS[147][1]} {word}" for word in made_up.SYLLABLES["en"]
    )
    if (
        fingerprint_of(candidate) ^ fingerprint_of(GOOD_QUALITY_ROWS[147][1])
    ).bit_count()
    == 2
)


def write_corpus(spark, directory, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = made_up.with_colliding_columns(
        made_up.documents(spark, rows, ", lang string")
    )
    docs_df.write.parquet(f"{directory}/documents.parquet")
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rows = [
        *GOOD_QUALITY_ROWS,
        *SPAM_ROWS,
        UNKNOWN_LANGUAGE_ROW,
        EXACT_DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
    ]
    labels = [
        (row[0], int(row in GOOD_QUALITY_ROWS)) for row in GOOD_QUALITY_ROWS + SPAM_ROWS
    ]
    source = write_corpus(spark, tmp_path, rows, labels)
    docs_df = original_df = jobs.table(spark, source, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    bad_rows_by_stage = [
        SPAM_ROWS,
        [UNKNOWN_LANGUAGE_ROW],
        [EXACT_DUPLICATE_ROW],
        [NEAR_DUPLICATE_ROW],
    ]
    for (_, stage), bad_rows in zip(filters, bad_rows_by_stage, strict=True):
        docs_df = staged(stage(spark, docs_df, source))
        rows = [row for row in rows if row not in bad_rows]
        assert docs_df.dtypes == original_df.dtypes
        assert sorted(row[:3] for row in docs_df.collect()) == rows
    assert {row.doc_id for row in pack(spark, docs_df, source).collect()} == {
        row[0] for row in GOOD_QUALITY_ROWS
    }


def deduplicate_rows(rows: list[tuple], key_fn: Callable[[str], object]) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    return list({key_fn(row[1] or ""): row for row in sorted_rows}.values())


def compute_expected_stage_rows(stage_name: str, spark, source: str) -> list[tuple]:
    rows = made_up.EDGE_CASE_ROWS
    docs_df = jobs.table(spark, source, "documents")
    if stage_name == "quality":
        scored_df = jobs.with_quality(docs_df, jobs.table(spark, source, "labels"), "p")
        scores = dict(scored_df.select("text", "p").collect())
        return [row for row in rows if scores[row[1]] >= 0.3]
    if stage_name == "language":
        model = jobs.fit_language_model(docs_df)
        return [
            row for row in rows if not model.identify((row[1] or "").encode(), 0.5)[2]
        ]
    if stage_name == "exact_dedup":
        return deduplicate_rows(
            rows, lambda text: re.sub(r"\s+", " ", text, flags=re.ASCII)
        )
    fingerprints = {
        text or "": fingerprint_of(text) for text in {text for _, text in rows}
    }
    return deduplicate_rows(
        rows,
        lambda text: min(
            fp
            for fp in fingerprints.values()
            if (fp ^ fingerprints[text]).bit_count() <= 2
        ),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_returns_expected_edge_case_rows(spark, tmp_path, name, stage):
    rows = [(*row, [None, "en"][n % 2]) for n, row in enumerate(made_up.EDGE_CASE_ROWS)]
    labels = [(n, int(n > 7)) for n in (0, 2, 6, 20, 22, 23)] + [
        (3, None),
        (6, 1),
        (None, 1),
    ]
    source = write_corpus(spark, tmp_path, rows, labels)
    result_df = staged(stage(spark, jobs.table(spark, source, "documents"), source))
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        expected = compute_expected_stage_rows(name, spark, source)
        assert 0 < len(expected) < len(rows)
        assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)
        made_up.assert_colliding_columns_preserved(result_df)


def test_quality_and_language_filters_keep_all_rows_of_unlabelled_corpus(
    spark, tmp_path
):
    source = write_corpus(
        spark, tmp_path, [(n, text, None) for n, text, _ in GOOD_QUALITY_ROWS], []
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(
            spark, jobs.table(spark, source, "documents"), source
        ).count() == len(GOOD_QUALITY_ROWS)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.isEmpty()
    assert packed_df.columns[-2:] == ["sequence_id", "offset"]

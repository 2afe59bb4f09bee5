"""Test the toxicity, quality and language classifiers and the sampling of their training data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortgauge.llm import jobs, language, quality, toxicity
from cohortgauge.llm.random_indexing import fit_word_vectors
from cohortgauge.llm.training import SampleLimit, draw_sample, fit_temperature, softmax
from cohortgauge.operators.frames import create_literal_df
from tests.llm import made_up
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

# Synthetic insults and their misspellings.
INSULTS = ["dunderhead", "blockwit", "muckbrain"]
MISSPELT_INSULTS = ["dunderhed", "bl0ckwit", "MUCKBRAINS"]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    ("job", "label", "recalls"),
    [
        (jobs.toxicity_scores, "toxic", (0.99, 0.92)),
        (jobs.quality_scores, "quality", (0.95, 0.99)),
    ],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, large_study_tables, job, label, recalls
):
    labels_df = jobs.table(spark, large_study_tables, "labels")
    rows = job(spark, large_study_tables).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for target, min_recall in enumerate(recalls):
        correct = [
            row.predicted == target
            for row in rows
            if row.held_out and row[label] == target
        ]
        assert np.mean(correct) > min_recall


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, study_tables):
    docs = jobs.table(spark, study_tables, "documents")
    rows = (
        jobs.languages(spark, study_tables)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy > 0.99
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)
    assert np.mean([row.rejected for row in rows]) < 0.02


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.quality_scores, jobs.languages]
)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path, job
):
    n_folds, fold = jobs.LANGUAGE_FOLD if job is jobs.languages else jobs.LABEL_FOLD
    scores = []
    for flip in (0, 1):
        is_held_out = [zlib.crc32(str(n).encode()) % n_folds == fold for n in range(60)]
        labels = [(n + flip * held_out) % 2 for n, held_out in enumerate(is_held_out)]
        rows = [
            (n, generate_text(n), str(label), label, label)
            for n, label in enumerate(labels)
        ]
        df = documents(spark, rows, ", lang string, quality int, toxic int")
        for name in ("documents", "labels"):
            df.repartition(1 + flip).write.parquet(f"{tmp_path}/{flip}/{name}.parquet")
        scores.append(sorted(job(spark, f"{tmp_path}/{flip}").collect()))
    assert scores[0] == scores[1]


def test_toxicity_model_detects_misspelt_insults(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {INSULTS[n % 3] * (n % 2)}") for n in range(200)
    ]
    model = toxicity.fit(
        documents(spark, rows), make_labels_df(spark, [(n, n % 2) for n in range(200)])
    )
    clean_text = generate_text(999, 30)
    assert model(clean_text.encode()) < 0.2
    assert all(
        model(f"{clean_text} {insult}".encode()) > 0.5 for insult in MISSPELT_INSULTS
    )
    assert (
        model(LONG_TEXT.encode())
        < 0.5
        < model(f"{LONG_TEXT}{' blockwit' * 3000}".encode())
    )


def test_words_in_the_same_contexts_get_similar_vectors(spark):
    templates = {"cat": "my {} purrs", "dog": "my {} purrs", "tax": "pay {} early"}
    texts = [template.format(word) for word, template in templates.items()] + [
        generate_text(n) for n in range(50)
    ]
    vectors = fit_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, tax = (vectors.pooled(word.encode())[:32] for word in templates)
    assert cat @ dog > 0.9 > 0.5 > cat @ tax


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_scores_every_row_with_edge_case_texts_and_labels(spark, odd_docs, classifier):
    labels = [(n, n % 2) for n in range(24)] * 2 + [
        (3, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (999, 1),
    ]
    model = classifier.fit(odd_docs, make_labels_df(spark, labels))
    scored_df = classifier.score(
        odd_docs.withColumn("P", lit("old")), model, output="p"
    )
    rows = scored_df.select("text", "p").collect()
    score_by_text = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score == score_by_text[text] <= 1 for text, score in rows)
    assert score_by_text[None] == score_by_text[""] == score_by_text[" "]
    made_up.assert_colliding_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("classifier", "marks", "score"),
    [
        (toxicity, [], 0),
        (toxicity, [(4, 1)], 1),
        (quality, [], 1),
        (quality, [(4, 0)], 0),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, odd_docs, classifier, marks, score
):
    model = classifier.fit(odd_docs, make_labels_df(spark, marks))
    assert set(classifier.score(odd_docs, model, output="p").select("p").collect()) == {
        (score,)
    }


def test_empty_input_returns_empty_output(spark, no_docs):
    labels_df = make_labels_df(spark, [(1, 0), (2, 1)])
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels_df)).isEmpty()
    assert quality.score(no_docs, quality.fit(no_docs, labels_df)).isEmpty()
    assert language.identify(no_docs, language.fit(no_docs, language="label")).isEmpty()


def test_rejects_unseen_languages_and_texts_without_letters(spark, odd_docs):
    langs = [*made_up.SYLLABLES, None]
    rows = [
        (n, generate_text(n, 5 + n % 60, langs[n % 4] or "en"), langs[n % 4])
        for n in range(400)
    ]
    model = language.fit(documents(spark, rows, ", lang string"))
    identified_df = language.identify(odd_docs, model)
    predictions = dict(identified_df.select("text", "language").collect())
    assert {predictions[text] for text in (None, "", " ", "1234 !?")} == {
        ("und", 0.0, True)
    }
    assert (
        predictions[LONG_TEXT][::2]
        == predictions[generate_text(2)][::2]
        == ("en", False)
    )
    unseen_prediction = predictions["漢字だけの文。\u3000続き"]
    assert unseen_prediction.rejected and unseen_prediction.lang in made_up.SYLLABLES
    assert model.identify(generate_text(999, 20, "fi").encode(), 0.5)[::2] == (
        "fi",
        False,
    )
    made_up.assert_colliding_columns_preserved(identified_df)


@pytest.mark.parametrize(("label", "answers"), [(None, {"und"}), ("xx", {"und", "xx"})])
def test_fits_edge_case_rows_with_zero_or_one_language(odd_docs, label, answers):
    model = language.fit(odd_docs.withColumn("lang", lit(label)))
    rows = language.identify(odd_docs, model).select("language.*").collect()
    assert {row.lang for row in rows} == answers


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = [
        LONG_TEXT,
        *(generate_text(n) if n % 3 else "copy" for n in range(1, 3000)),
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 10 == 0)) for n in range(3000)])
    for limit in SampleLimit(rows=200, text_bytes=10**9), SampleLimit(
        10**6, text_bytes=10**5
    ):
        sample = draw_sample(documents(spark, enumerate(texts)), labels_df, limit)
        assert (
            100
            < len(set(zip(sample.texts, sample.targets)))
            == len(sample.texts)
            <= limit.rows
        )
        assert sum(map(len, sample.texts)) <= limit.text_bytes
        assert sample.targets.mean() == pytest.approx(0.5, abs=0.1)
        assert sample.shares == pytest.approx([0.9, 0.1])


def test_sample_includes_classes_with_only_long_texts(spark):
    texts = [
        *(generate_text(n) for n in range(40)),
        LONG_TEXT,
        LONG_TEXT[:91_000],
        LONG_TEXT[:92_000],
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(n, min(n // 2, 20)) for n in range(43)])
    for text_bytes, expected_lengths in (2**18, [91_000, 92_000]), (2**15, [91_000]):
        sample = draw_sample(docs, labels_df, SampleLimit(1000, text_bytes))
        assert sample.classes == list(range(21))
        assert (
            sorted(len(text) for text in sample.texts if len(text) > 9000)
            == expected_lengths
        )
    with pytest.raises(ValueError, match="cannot hold all labels"):
        draw_sample(docs, labels_df, SampleLimit(20, 2**20))


def test_language_model_scales_to_300_languages(spark):
    def generate_language_text(language_id: int, seed: int) -> str:
        """Generate text in the synthetic language identified by ``language_id``."""
        letters = random.Random(language_id).choices("abcdefghijklmnopqrstuvwxyz", k=36)
        syllables = list(map("".join, zip(*[iter(letters)] * 3)))
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(25)
        )

    rows = [(n, generate_language_text(n % 300, n), str(n % 300)) for n in range(1800)]
    model = language.fit(documents(spark, rows, ", lang string"))
    assert len({model.identify(text.encode(), 0.5)[0] for _, text, _ in rows}) == 300
    predictions = [
        model.identify(generate_language_text(n, 9999).encode(), 0.5)[::2]
        for n in range(300)
    ]
    assert (
        np.mean([pred == (str(n), False) for n, pred in enumerate(predictions)]) > 0.98
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    targets = (rng.random(20_000) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)

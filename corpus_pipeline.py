"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last filter rows without modifying them: extra columns are preserved
regardless of their names, and nulls outside ``text`` never determine whether a row is dropped.
Texts are never truncated, and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortgauge.llm import jobs, language
from cohortgauge.llm.exact_dedup import drop_exact_duplicates
from cohortgauge.llm.rows import get_temp_column_names
from cohortgauge.llm.simhash import drop_near_duplicates
from cohortgauge.session import build_session
from cohortgauge.sources.scratch import staged

logger = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold.

    All rows are kept if there are no training labels. Null and empty texts get the same score, as
    do duplicate rows.
    """
    (score_col,) = get_temp_column_names(docs, "score")
    scored_df = jobs.with_quality(docs, jobs.table(spark, sf_dir, "labels"), score_col)
    return scored_df.filter(col(score_col) >= jobs.MIN_QUALITY).drop(score_col)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified with confidence.

    This includes texts that are null, empty or contain no letters. A null ``lang`` only excludes a
    row from training. All rows are kept if there are no language labels.
    """
    model = jobs.fit_language_model(docs)
    if not model.languages:
        logger.warning("no document names its language, so none is dropped for it")
        return docs
    (prediction_col,) = get_temp_column_names(docs, "answer")
    identified_df = language.identify(docs, model, output=prediction_col)
    return identified_df.filter(~col(prediction_col)["rejected"]).drop(prediction_col)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text counts as one EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

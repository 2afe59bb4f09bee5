"""Jobs that run the corpus operators on a directory of tables, with production settings.

``source`` contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
quality, toxic) and ``pages.parquet`` (page_id, url, html). Vocabularies are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    char_length,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    when,
)

from cohortgauge.llm import byte_bpe, language, main_text, mixing, quality, toxicity
from cohortgauge.llm.alignment import MEASURES, align
from cohortgauge.llm.exact_dedup import find_exact_duplicates
from cohortgauge.llm.packing import pack_pieces
from cohortgauge.llm.pieces import split_into_pieces
from cohortgauge.llm.simhash import find_near_duplicates
from cohortgauge.llm.token_matrices import write_token_matrices
from cohortgauge.llm.training import in_fold
from cohortgauge.llm.vocabularies import JsonVocabulary, SentencePieceVocabulary
from cohortgauge.operators.frames import alias_columns
from cohortgauge.sources.scratch import new_scratch_path

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
# A source's share of the mix is accurate to about one block, so use short blocks for small sources.
BLOCK_WORDS = 128

# (number of folds, index of the held-out fold)
LABEL_FOLD = (5, 0)
LANGUAGE_FOLD = (3, 1)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is toxic. Held-out rows measure generalisation."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    model = toxicity.fit(
        docs, _get_training_labels(table(spark, source, "labels"), "toxic")
    )
    return _predict_labels(toxicity.score(docs, model, output="score"), MIN_TOXICITY)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is useful training data rather than spam or noise."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    return _predict_labels(
        with_quality(docs, table(spark, source, "labels"), "score"), MIN_QUALITY
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions as rejected."""
    docs = table(spark, source, "documents")
    return language.identify(docs, fit_language_model(docs), output="answer").select(
        "doc_id",
        in_fold("doc_id", *LANGUAGE_FOLD).alias("held_out"),
        col("answer.lang").alias("lang_pred"),
        "answer.score",
        "answer.rejected",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(_vocabulary(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    round_trip_df = byte_bpe.encode_and_decode(table(spark, source, "documents"), ranks)
    return round_trip_df.select("doc_id", "coded.*").select(
        "doc_id",
        *alias_columns(
            n_tokens=array_size("ids").cast("long"),
            ids_sha256=sha2(array_join(col("ids").cast("array<string>"), " "), 256),
            decoded_sha256=sha2("bytes", 256),
        ),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id with the same text after whitespace normalisation."""
    assignments = find_exact_duplicates(table(spark, source, "documents"))
    return assignments.drop("identity").withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        table(spark, source, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint_hex, "component_id", "component_size")


def page_texts(
    spark: SparkSession, source: str, *, training_pages: int = 1000
) -> DataFrame:
    """Extract each web page's main text, using a model trained on pages whose markup identifies it."""
    pages = table(spark, source, "pages").select("page_id", "url", "html")
    labelled_df = main_text.label_by_markup(
        main_text.sample_pages(pages, training_pages)
    )
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit(labelled_df, max_pages=training_pages)
    )
    n_chars = char_length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into the fewest training sequences and return each piece's position."""
    return build_packing_plan(table(spark, source, "documents"), tokenizer_dir)


def token_matrices(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed training sequences to the new directory ``output``."""
    return write_token_matrices(
        table(spark, source, "documents"),
        _vocabulary(tokenizer_dir, "byte_bpe_50k.json"),
        output or new_scratch_path(spark),
        end_id=50256,
        sequence_length=SEQUENCE_LENGTH,
    )


def source_mix(spark: SparkSession, source: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    docs = table(spark, source, "documents")
    word_counts = docs.select(
        "doc_id", "source", mixing.count_words("text").alias("size")
    )
    weights = mixing.assign_cyclic_weights(docs.select("source"), SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        word_counts, weights, max_epochs=MAX_EPOCHS, block_tokens=BLOCK_WORDS, seed=seed
    )
    return plan.documents


def token_alignment(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, returning metrics and a digest."""
    alignment = align(
        table(spark, source, "documents"),
        JsonVocabulary(
            _vocabulary(tokenizer_dir, "byte_bpe_50k.json"), special_tokens=False
        ),
        SentencePieceVocabulary(_vocabulary(tokenizer_dir, "piece_bpe_32k.model")),
        condense=lambda groups: sha2(groups, 256),
    )
    digest = when(col("n_groups") > 0, col("groups")).otherwise("")
    return alignment.documents.select(
        "doc_id", *MEASURES, digest.alias("groups_sha256")
    )


def with_quality(docs: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Add quality scores from a model trained without the held-out labels."""
    model = quality.fit(docs, _get_training_labels(labels, "quality"))
    return quality.score(docs, model, output=output)


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model, excluding the held-out documents."""
    return language.fit(docs.filter(~in_fold("doc_id", *LANGUAGE_FOLD)))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces and pack them, replacing token ids with their CRC-32 checksum."""
    tokenizer_path = _vocabulary(tokenizer_dir, "word_bpe_49k.json")
    pieces = split_into_pieces(
        docs, tokenizer_path, max_length=SEQUENCE_LENGTH, end_id=0
    )
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed_df, SEQUENCE_LENGTH, ties=["doc_id", "piece"])


def _get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return labels.filter(~in_fold("doc_id", *LABEL_FOLD)).select("doc_id", label_col)


def _predict_labels(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = in_fold("doc_id", *LABEL_FOLD).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted)


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"give tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return str(Path(directory) / name)

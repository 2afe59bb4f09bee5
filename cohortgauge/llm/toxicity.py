"""Toxicity scoring based on subword embeddings, which also detect misspelt insults."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortgauge.llm.characters import CharClass
from cohortgauge.llm.subwords import SubwordConfig, fit_classifier
from cohortgauge.llm.tasks import CachedBroadcast, apply_text_udf
from cohortgauge.llm.training import (
    SampleLimit,
    filter_binary_labels,
    draw_sample,
    softmax,
)

# Treat digits as word characters, so replacing a letter with a digit only affects nearby n-grams.
SUBWORDS = SubwordConfig(
    range(3, 7), CharClass.LETTER | CharClass.MARK | CharClass.DIGIT, bucket_bits=20
)
# A toxic text should still be classified as toxic at 20% signal strength (fewer or misspelt insults).
_FAINTEST = (1.0, 0.2)

ToxicityModel = Callable[[bytes], float]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: SampleLimit = SampleLimit(rows=8000, text_bytes=2**23),
    dimensions: int = 4,
) -> ToxicityModel:
    """Train a toxicity classifier on a sample of labelled documents, bounded by ``limit``.

    ``labels`` has an id column and a label column (1 for toxic, 0 otherwise). Null ids and labels
    are ignored. Texts are deduplicated per label, so a text with both labels counts once for each.
    The classes are weighted equally. If either class is missing, the model returns a constant:
    1 if all labelled texts are toxic and 0 otherwise.
    """
    sample = draw_sample(docs.select(doc_id, text), filter_binary_labels(labels), limit)
    if len(sample.classes) < 2:
        constant_score = float(sample.classes == [1])
        return lambda content: constant_score
    classifier = fit_classifier(
        sample.texts, sample.targets, SUBWORDS, dimensions, _FAINTEST
    )
    return lambda content: softmax(classifier.read(content)[0])[1]


def score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add the toxicity probability of each full text, replacing any column named ``output``.

    Null, empty and wordless texts embed to the zero vector, so their score depends only on the
    bias terms. Identical texts get identical scores, only the text column is read, and an empty
    input produces an empty result.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    probability = apply_text_udf(
        lambda content: broadcast_model.value(content), text, "double"
    )
    return docs.withColumn(output, probability)

"""Language identification from subword embeddings, with rejection of low-confidence predictions."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cohortgauge.llm.characters import CharClass
from cohortgauge.llm.subwords import SubwordClassifier, SubwordConfig, fit_classifier
from cohortgauge.llm.tasks import CachedBroadcast, apply_text_udf
from cohortgauge.llm.training import SampleLimit, draw_sample, fit_temperature, softmax

UNDETERMINED = "und"
SUBWORDS = SubwordConfig(range(1, 5), CharClass.LETTER | CharClass.MARK, bucket_bits=19)

_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with two parameters calibrated on held-out texts.

    ``temperature`` scales the logits so that probabilities match accuracy. A text is treated as
    outside ``languages`` if the fraction of its subwords seen in training is below ``min_known``.
    """

    languages: list[str]
    classifier: SubwordClassifier | None = None
    temperature: float = 1.0
    min_known: float = 0.0

    def identify(self, text: bytes, min_score: float) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected."""
        if self.classifier is None or not _LETTER_PATTERN.search(
            text.decode(errors="replace")
        ):
            return UNDETERMINED, 0.0, True
        logits, coverage = self.classifier.read(text)
        probabilities = softmax(logits / self.temperature)
        best = probabilities.argmax()
        is_rejected = probabilities[best] < min_score or coverage < self.min_known
        return self.languages[best], probabilities[best], bool(is_rejected)


def fit(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    limit: SampleLimit = SampleLimit(rows=8000, text_bytes=2**23),
    dimensions_per_bit: int = 4,
) -> LanguageModel:
    """Train on a sample, capped by ``limit``, of the documents with a non-null ``language``.

    All languages are included and weighted equally, and duplicate texts count once. The embedding
    dimension scales with the number of bits needed to encode a language. A fifth of the sample is
    held out for calibration. With no labelled documents, the model always predicts ``und``.
    """
    label = col(language).cast("string")
    key = struct(doc_id, label.alias("label"))
    sample = draw_sample(docs.select(key, text), docs.select(key, label), limit)
    if not sample.classes:
        return LanguageModel([])

    dimensions = dimensions_per_bit * max((len(sample.classes) - 1).bit_length(), 2)
    calibration_mask = sample.for_calibration
    train_texts = list(compress(sample.texts, ~calibration_mask))
    classifier = fit_classifier(
        train_texts, sample.targets[~calibration_mask], SUBWORDS, dimensions
    )
    if not calibration_mask.any():
        return LanguageModel(sample.classes, classifier)
    logits, coverage = zip(
        *map(classifier.read, compress(sample.texts, calibration_mask))
    )
    temperature = fit_temperature(np.array(logits), sample.targets[calibration_mask])
    return LanguageModel(
        sample.classes, classifier, temperature, np.quantile(coverage, 0.05) / 2
    )


def identify(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    output: str = "language",
    min_score: float = 0.5,
) -> DataFrame:
    """Add or overwrite the ``output`` column with a struct of ``lang``, ``score`` and ``rejected``.

    ``lang`` is the most likely of the model's languages for the full text, with ties broken
    alphabetically. It is rejected if its calibrated ``score`` is below ``min_score`` or the text is
    out of distribution. A text that is null or has no letters gets ``und`` with score 0 and is
    rejected. Identical texts get the same prediction, other columns are ignored, and empty input
    returns an empty result.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda content: broadcast_model.value.identify(content, min_score),
        text,
        "lang string, score double, rejected boolean",
    )
    return docs.withColumn(output, prediction)

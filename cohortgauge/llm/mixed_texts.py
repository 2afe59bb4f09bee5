"""Extract the text of a mix's planned spans from the documents, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from cohortgauge.llm.mixing import count_words, plan_mix
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

_WORD_AND_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_SPAN_COLUMNS = ("shard", "position", "offset", "start", "length")


def mix_texts(
    docs: DataFrame,
    weights: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    **mix_options: float | None,
) -> DataFrame:
    """Plan a mix by word count and return its ``spans``, each with its ``text``.

    ``mix_options`` are passed to ``plan_mix``. Sort by ``position`` and ``offset`` to read the mix
    in order. Words keep their trailing whitespace, so a document's spans concatenate to its text
    without any leading whitespace. Each text is shuffled and split once, regardless of span count.

    Null, empty and blank texts produce no spans. Rows with null or duplicate ids each contribute
    their own words, and duplicate rows count separately. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    doc_key = concat_ws(":", col(doc_id).cast("string"), xxhash64(text).cast("string"))
    keyed_docs = docs.select(
        *alias_columns(
            identity=doc_key, doc_id=col(doc_id), source=col(source), text=col(text)
        )
    )
    doc_sizes = staged(
        keyed_docs.select("identity", "source", count_words("text").alias("size"))
    )
    spans = staged(plan_mix(doc_sizes, weights, doc_id="identity", **mix_options).spans)
    grouped_spans = staged(
        _group_spans_by_document(
            spans.withColumnRenamed("doc_id", "identity"), doc_sizes
        )
    )
    joined = lookup_join(
        grouped_spans, keyed_docs.drop("source").distinct(), ["identity"], "inner"
    )
    span_texts = joined.select(
        "source", "doc_id", inline(_attach_span_text(col("spans"), col("text")))
    )
    return span_texts.select(*spans.columns, "text")


def _group_spans_by_document(spans: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into arrays, salting duplicates with a bucket per copy."""
    duplicate_counts = staged(doc_sizes.groupBy("identity").count().filter("count > 1"))
    salt = pmod(xxhash64("position", "offset"), "count").alias("lane")
    grouped = lookup_join(spans, duplicate_counts, ["identity"]).groupBy(
        "identity", "source", salt
    )
    return grouped.agg(collect_list(struct(*_SPAN_COLUMNS)).alias("spans"))


def _attach_span_text(spans: Column, text: Column) -> Column:
    def extract_spans(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            start, length = (span[name].cast("int") for name in ("start", "length"))
            return span.withField(
                "text", array_join(F.slice(words, start + 1, length), "")
            )

        return transform(spans, with_text)

    # Bind the words to a lambda argument so the regex runs once rather than once per span.
    return transform(
        array(regexp_extract_all(text, lit(_WORD_AND_WHITESPACE_PATTERN), 0)),
        extract_spans,
    )[0]

"""Exact deduplication with skew-safe salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: per input partition, per digest and salt, and finally
across salts. The full text is part of the grouping key at every stage, so the digest only
partitions rows and never determines equality. However many duplicates a text has, a task receives
it at most once per input partition of a given salt, or once per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from cohortgauge.llm.rows import (
    document_key,
    deduplicate_by_group,
    split_by_bitmap_filter,
)
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

# Matches runs of ASCII whitespace, except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(content: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    n_salts: int = 64,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``identity`` per row.

    Rows are grouped by their full text after ``normalise_whitespace``, and ``keep_id`` is the
    group's smallest id. Null and empty texts form one group. A null id is kept only if the group
    has no other id. Every occurrence of a repeated row is counted and gets the same result.
    Other columns are ignored, and empty input returns an empty result.
    """
    df = docs.select(
        *alias_columns(
            doc_id=col(doc_id),
            identity=document_key(doc_id, text),
            content=normalise_whitespace(text),
        )
    ).withColumn("digest", digest(col("content")))
    digests = staged(df.drop("content"))

    # A text with a unique digest has no duplicates, so it does not need to be shuffled.
    duplicate_digests = (
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates, _ = split_by_bitmap_filter(df, col("digest"), duplicate_digests)
    groups = staged(_aggregate_duplicates(candidates, n_salts))

    assignments = lookup_join(
        digests, groups.filter("content IS NULL").drop("content"), ["digest"]
    )
    collisions = groups.filter("content IS NOT NULL")
    if not collisions.isEmpty():
        resolved_df = lookup_join(df, collisions, ["digest", "content"], "inner").drop(
            "content"
        )
        non_colliding_df = lookup_join(
            assignments, collisions.select("digest"), ["digest"], "anti"
        )
        assignments = non_colliding_df.unionByName(resolved_df)

    keep_id = coalesce("keep_id", "doc_id")
    return assignments.select(
        "doc_id",
        *alias_columns(
            keep_id=keep_id,
            group_size=coalesce("group_size", lit(1)),
            kept=keep_id.eqNullSafe(col("doc_id")),
        ),
        "digest",
        "identity",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n_salts: int = 64
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each ``find_exact_duplicates`` group."""
    assignments = find_exact_duplicates(docs, doc_id=doc_id, text=text, n_salts=n_salts)
    group_key = struct("digest", "keep_id").alias("group")
    duplicates = assignments.filter("group_size > 1").select("identity", group_key)
    return deduplicate_by_group(docs, document_key(doc_id, text), duplicates)


def _aggregate_duplicates(df: DataFrame, n_salts: int) -> DataFrame:
    """Return one row per distinct text. ``content`` is null unless there is a digest collision."""
    salted_df = df.withColumn("salt", spark_partition_id() % n_salts)
    # Spark runs this aggregation in two phases: map-side before the shuffle, and per salt after it.
    partial_groups = salted_df.groupBy("digest", "salt", "content").agg(
        *alias_columns(keep_id=F.min("doc_id"), group_size=count("*"))
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(*alias_columns(keep_id=F.min("keep_id"), group_size=F.sum("group_size")))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", when(has_collision, col("content")))

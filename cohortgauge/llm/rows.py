"""Filter, deduplicate and number corpus rows while shuffling as little text as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortgauge.operators.frames import alias_columns
from cohortgauge.sources.scratch import staged

BITMAP_WORDS = 2**21


def get_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def split_by_bitmap_filter(
    df: DataFrame, key: Column, lookup_keys: DataFrame, n_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches and definite non-matches without shuffling it.

    The single-column ``lookup_keys`` is hashed into a bitmap of ``n_words`` 64-bit words, which
    bounds the broadcast size. False positives increase as the bitmap fills, so the first result
    needs an exact check. There are no false negatives.
    """
    slot_col, bits_col = get_temp_column_names(df, "slot", "bits")

    def locate_bit(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(hashed, 64).cast("int")
        )
        return pmod(shiftright(hashed, 6), n_words), mask

    word_index, mask = locate_bit(lookup_keys[0])
    bitmap = lookup_keys.groupBy(word_index.alias(slot_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    word_index, mask = locate_bit(key)
    probed = df.join(broadcast(bitmap), word_index == col(slot_col), "left")
    is_set = coalesce(bits_col, lit(0)).bitwiseAND(mask) != 0
    return probed.filter(is_set).drop(slot_col, bits_col), probed.filter(~is_set).drop(
        slot_col, bits_col
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents even with null or duplicate ids."""
    return struct(*alias_columns(id=col(doc_id), text=xxhash64(text)))


def deduplicate_by_group(docs: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Keep one row with the smallest id per duplicate group, plus all ungrouped documents.

    ``key`` is the ``document_key`` of ``docs``. ``members`` holds that key as ``identity``, along
    with ``group``, for every row in a group of two or more. Null ids rank last.
    """
    (key_col,) = get_temp_column_names(docs, "identity")
    members = staged(members)
    sort_key = struct(isnull("identity.id"), "identity")
    canonical_keys = members.groupBy("group").agg(
        min_by("identity", sort_key).alias(key_col)
    )
    member_keys = members.select(col("identity").alias(key_col)).distinct()
    drop_keys = member_keys.join(canonical_keys, key_col, "anti")
    candidates, unique_docs = split_by_bitmap_filter(
        docs, key, members.select("identity")
    )
    # Choose the rows to keep by key alone, to avoid shuffling the text of dropped rows.
    keep_keys = staged(
        candidates.select(key.alias(key_col))
        .distinct()
        .join(drop_keys, key_col, "anti")
    )
    prefiltered, _ = split_by_bitmap_filter(candidates, key, keep_keys)
    deduplicated = (
        prefiltered.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(keep_keys, key_col, "semi")
    )
    return unique_docs.union(deduplicated.drop(key_col))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in ascending ``order_by`` order.

    Evenly sized range partitions are sorted in parallel. Ties are numbered in arbitrary order and
    may span partitions. Both steps are staged to shared storage, so the input is computed once and
    task retries cannot change the numbering.
    """
    partition_col, id_col, offset_col = get_temp_column_names(
        df, "part", "place", "shift"
    )
    with_ids = staged(df.withColumn(id_col, monotonically_increasing_id()))
    sorted_df = with_ids.repartitionByRange(*order_by, id_col).sortWithinPartitions(
        *order_by, id_col
    )
    partitioned = staged(
        sorted_df.withColumns(
            {partition_col: spark_partition_id(), id_col: monotonically_increasing_id()}
        )
    )
    # There is one row per partition, so both the global window and the broadcast stay small.
    sizes = partitioned.groupBy(partition_col).agg(
        *alias_columns(size=count("*"), first=F.min(id_col))
    )
    n_preceding = F.sum("size").over(Window.orderBy(partition_col)) - col("size")
    offsets = sizes.select(
        partition_col, (n_preceding - col("first")).alias(offset_col)
    )
    joined = partitioned.join(broadcast(offsets), partition_col)
    return joined.withColumn(output_col, col(id_col) + col(offset_col)).drop(
        partition_col, id_col, offset_col
    )

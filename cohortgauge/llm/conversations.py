"""Detect faults in chat transcripts and repair their role sequences at minimum edit cost.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. Faults and edits are computed on narrow rows, in evenly
sized ranges and chunks, so any skew in conversation length is tolerated. Texts are shuffled last,
to the partition that holds their edits.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    first,
    isnull,
    lit,
    pmod,
    right,
    rtrim,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortgauge.llm import viterbi
from cohortgauge.llm.rows import with_row_number, split_by_bitmap_filter
from cohortgauge.llm.viterbi import EditCosts
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import null_safe_join
from cohortgauge.operators.ranking import with_running_totals
from cohortgauge.sources.scratch import staged

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ROWS_PER_BATCH = 4096
_CONTENT_BYTES = 16
_TURN_KEY_COLUMNS = ("conv_id", "turn", "role")


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    chunk_rows: int = 4096,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per edit of the minimum-cost repair, breaking ties by edit code order.

    * ``edit`` is ``K`` (keep), ``R`` (switch role), ``D`` (delete) or ``I`` (insert an empty
      turn), with its ``cost``. ``place`` and ``step`` order the edits within a ``conv_id``.
    * ``role`` and ``text`` hold the repaired turn, and are null for deleted rows.
    * ``turn``, ``fault`` and ``illegal`` describe the input row, and are null for inserts. The
      fault is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same role and
      text earlier in the conversation) and ``truncated`` (no trailing ``.``, ``!`` or ``?``).
      The first two are always deleted. ``illegal`` flags an invalid role transition to the next row.
    * ``lane`` is the salt that splits a conversation too long for one task; otherwise null.

    Rows are ordered by turn (nulls first), then role, then full text. A null role or text is treated
    as empty, rows with a null id form one conversation, and a repeated row is a duplicate. Other
    columns are ignored, and empty input returns no edits. ``chunk_rows`` does not affect the edits.
    """
    role, text = (coalesce(col(name).cast("string"), lit("")) for name in (role, text))
    df = turns.select(
        *alias_columns(conv_id=col(conv_id), turn=col(turn), role=role, text=text)
    )
    speaker_key = to_json(struct("conv_id", "role"))
    digest = unhex(sha2(concat(speaker_key, "text"), 256))
    content_hash = substring(digest, 1, _CONTENT_BYTES)

    # Only rows that share a turn key need their text for sorting and a tiebreaker for later lookup.
    turn_key = struct(*_TURN_KEY_COLUMNS)
    duplicate_keys = staged(
        df.groupBy(*_TURN_KEY_COLUMNS)
        .count()
        .where("count > 1")
        .select(turn_key.alias("slot"))
    )
    tied_df, unique_df = split_by_bitmap_filter(df, turn_key, duplicate_keys)
    tied_df = tied_df.withColumn("tie", content_hash)
    faults_df = staged(
        _detect_faults(
            *(part.withColumn("content", content_hash) for part in (tied_df, unique_df))
        )
    )

    fault = col("fault")
    symbol = viterbi.symbol(
        col("role"), fault == "truncated", fault.isin("blank", "duplicate"), col("ends")
    )
    edits = viterbi.find_min_cost_edits(
        faults_df.withColumn("symbol", symbol), costs, chunk_rows
    )
    texts = union_by_name([tied_df.distinct(), unique_df])
    return _attach_repaired_turns(
        staged(edits.join(faults_df, "place")),
        texts,
        _compute_salt_counts(faults_df, chunk_rows),
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Convert ``repair_conversations`` edits to its input format, with consecutive turns from 0.

    Conversations whose rows were all deleted are omitted. Turns are numbered in evenly sized ranges
    to avoid skew from long conversations, at the cost of one extra shuffle of the texts.
    """
    turns = edits.where("edit != 'D'").select(
        "conv_id", "place", "step", "role", "text"
    )
    # The running total needs a non-null key, even when the id is null.
    keyed_df = staged(turns).withColumns(
        {"key": to_json(struct("conv_id")), "one": lit(1)}
    )
    numbered_df = with_running_totals(keyed_df, ["key"], ["place", "step"], "one")
    return numbered_df.select(
        "conv_id", (col("running") - 1).alias("turn"), "role", "text"
    )


def summarise_repairs(edits: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return fault counts and the total repair cost for each distinct id in ``conv_ids``.

    ``gaps`` counts the missing turn numbers between the first and last turn. There is a count for
    each of the ``FAULTS`` and for ``illegal`` transitions. Conversations with no rows get zeros.
    """
    turn = col("turn").try_cast("decimal(38)")
    gaps = F.max(turn) - F.min(turn) + 1 - count_distinct(turn)
    aggregations = alias_columns(
        gaps=gaps.try_cast("long"),
        **{fault: count_if(col("fault") == fault) for fault in FAULTS},
        illegal=count_if("illegal"),
        cost=F.sum("cost"),
    )
    summary = edits.groupBy("conv_id").agg(*aggregations)
    joined_df = null_safe_join(
        conv_ids.toDF("conv_id").distinct(), summary, ["conv_id"]
    )
    return joined_df.fillna(0, summary.columns[1:])


def with_audit_columns(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """Add ``audit`` (the concatenated edit codes) and ``repaired_sha256`` for each ``conv_id``.

    The digest covers the repaired turns as ``role:text`` lines. It must be computed sequentially,
    so each conversation is streamed through one task, which buffers only one letter per edit.
    Directly after ``repair_conversations``, only the texts of salted conversations are reshuffled.
    """
    audit_fields = StructType.fromDDL("audit string, repaired_sha256 string")
    schema = StructType([edits.schema["conv_id"], *audit_fields])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        audits = (
            (key, *_compute_audit(group)) for key, group in groupby(rows, itemgetter(0))
        )
        for audit_batch in batched(audits, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*audit_batch)), schema=arrow_schema)

    def build_audits(partitioned_df: DataFrame) -> DataFrame:
        line = concat("role", lit(":"), "text").cast("binary").alias("line")
        sorted_df = partitioned_df.sortWithinPartitions("conv_id", "place", "step")
        return sorted_df.select("conv_id", "edit", line).mapInArrow(
            audit_partition, schema
        )

    # Spark skips the first shuffle if the rows are already partitioned by these keys.
    unsalted_df = edits.where("lane IS NULL").repartition("conv_id", "lane")
    salted_df = edits.where("lane IS NOT NULL").repartition("conv_id")
    audited_df = null_safe_join(
        conversations,
        build_audits(unsalted_df).union(build_audits(salted_df)),
        ["conv_id"],
    )
    return audited_df.fillna(dict(zip(audit_fields.names, _compute_audit(iter(())))))


def _detect_faults(tied_df: DataFrame, unique_df: DataFrame) -> DataFrame:
    """Compute ``place`` (global row number), ``fault``, ``illegal`` and ``ends``, dropping the text."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    df = union_by_name(
        [
            tied_df.withColumn("last", last_char),
            unique_df.withColumn("last", last_char).drop("text"),
        ]
    )
    numbered_df = with_row_number(df, [*_TURN_KEY_COLUMNS, "text"], "place")

    first_rows = numbered_df.groupBy("content").agg(
        *alias_columns(place=F.min("place"), is_first=lit(True))
    )
    next_rows = numbered_df.selectExpr(
        "place - 1 AS place", "conv_id AS next_id", "role AS next_role"
    )
    has_next = expr("next_role IS NOT NULL AND next_id <=> conv_id")
    transition = expr("left(role, 1) || left(next_role, 1)")
    fault = (
        when(col("last") == "", "blank")
        .when(isnull("is_first"), "duplicate")
        .when(~col("last").isin(*_SENTENCE_ENDS), "truncated")
    )
    check_cols = alias_columns(
        fault=fault,
        illegal=has_next & ~transition.isin(*_VALID_ROLE_TRANSITIONS),
        ends=~has_next,
    )
    joined_df = numbered_df.join(first_rows.drop("content"), "place", "left").join(
        next_rows, "place", "left"
    )
    return joined_df.select("place", *_TURN_KEY_COLUMNS, "tie", *check_cols)


def _compute_salt_counts(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the salt count (``n_lanes``) for conversations that exceed one task's share of rows.

    There are fewer such conversations than shuffle partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(df.count() // n_partitions, chunk_rows)
    skewed_df = df.groupBy("conv_id").count().where(col("count") > skew_threshold)
    return staged(
        skewed_df.select("conv_id", ceil(col("count") / chunk_rows).alias("n_lanes"))
    )


def _attach_repaired_turns(
    edits: DataFrame, texts: DataFrame, salt_counts: DataFrame
) -> DataFrame:
    """Attach the repaired turn to each edit, in a single shuffle by conversation and salt.

    Uses a window because a join would shuffle on its full key and scatter each conversation.
    """
    key_cols = [*_TURN_KEY_COLUMNS, "tie"]
    edit = col("edit")
    df = null_safe_join(
        union_by_name([edits, texts]), broadcast(salt_counts), ["conv_id"]
    )
    # Deletes and inserts need no text, so salt them by row number too, to spread out hot keys.
    salt_hash = xxhash64(*key_cols, when(edit.isin("D", "I"), col("place")))
    df = df.withColumn("lane", pmod(salt_hash, "n_lanes")).repartition(
        "conv_id", "lane"
    )
    original_text = first("text", ignorenulls=True).over(
        Window.partitionBy("lane", *key_cols)
    )
    repaired_cols = alias_columns(
        role=when(edit != "D", coalesce("new_role", "role")),
        text=when(edit == "I", "").when(edit != "D", original_text),
        **{name: when(edit != "I", col(name)) for name in ("turn", "fault", "illegal")},
    )
    repaired_df = df.select(
        "conv_id", "place", "step", "edit", "cost", *repaired_cols, "lane"
    )
    return repaired_df.where(edit.isNotNull())


def _compute_audit(
    edits: Iterator[tuple[object, str, bytes | None]],
) -> tuple[str, str]:
    edit_codes = bytearray()
    digest = sha256()
    separator = b""
    for _, edit, line in edits:
        edit_codes += edit.encode()
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return edit_codes.decode(), digest.hexdigest()

"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

A mix is a sequence of equal-sized blocks. Each block is assigned in turn to the source with the
highest quotient ``target / (2 * blocks assigned + 1)``, and the sequence is split into shards. Each
shard therefore has a whole number of blocks from each source, and training can stop after any shard
with the source proportions preserved. The seed only selects which blocks fill each quota.

Sources stay in a DataFrame, so their number is unbounded, and no task holds an entire source.
"""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from cohortgauge.llm.rows import with_row_number
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.operators.ranking import with_running_totals
from cohortgauge.sources.scratch import staged

_CLAIMS_PER_ROW = 2**15
# A prime larger than any block count, so striding modulo that count visits each block once.
_STRIDE = 618_033_988_749_894_923


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a mix, from coarsest to finest granularity.

    * ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    * ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    * ``spans``: the token ranges to read. The block at ``position`` in the mix, in ``shard``, holds
      ``length`` tokens of ``doc_id`` beginning at token ``start``, at ``offset`` within the block.
    * ``documents``: each input row's ``doc_id``, ``source`` and ``size``, the ``source_size`` and
      ``target`` of its source, and the number of tokens ``taken`` from it, including repeats.
    """

    sources: DataFrame
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace in the full text, returning 0 for null."""
    word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(word_count, lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> MixPlan:
    """Plan a mix of ``budget`` tokens (by default, the corpus total) from document sizes.

    ``weights`` has two columns, source and weight. The budget is divided by weight, with each
    target capped at ``max_epochs`` times its source's size and the excess redistributed among the
    other sources. A source receives no more blocks once it reaches its target, and ties are broken
    by source in code point order. A block is partial only if its source is exhausted or has a
    target below one block. Such a source still gets that amount, at the end of the mix, even if
    apportionment assigns it no block. A source is read in full before any of its tokens repeat.
    The plan is deterministic for the same rows and ``seed``, regardless of physical layout.

    Null is a valid source and sorts last. Duplicate weights are summed, null and NaN weights count
    as missing, and an infinite weight raises ``ValueError``. Sources without a positive weight
    contribute nothing. Null and negative sizes are treated as 0. Every row is a separate document,
    including duplicates and rows with null ids, and long documents span multiple blocks. Other
    columns are ignored. Empty input returns empty DataFrames.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1:
        raise ValueError("epochs, blocks and shards must be positive")
    if not 0 <= (budget or 0) < inf:
        raise ValueError(f"the budget must be finite and not negative: {budget}")
    rows = docs.select(
        *alias_columns(
            row=monotonically_increasing_id(),
            doc_id=col(doc_id),
            source=col(source),
            key=_key(col(source)),
            size=greatest(col(size).cast("long"), lit(0)),
        )
    )
    rows = staged(rows)
    sources = staged(
        _with_targets(_join_source_weights(rows, weights), budget, max_epochs)
    )
    allocations = staged(
        _apportion_blocks(sources, max_epochs, block_tokens, shard_blocks)
    )
    doc_offsets = staged(_with_token_offsets(rows, sources, seed))
    spans = (
        _split_into_blocks(doc_offsets, max_epochs, block_tokens)
        .join(_choose_blocks(allocations, block_tokens, seed), ["key", "block"])
        .filter("offset < tokens")
        .withColumn("length", expr("least(size - start, tokens - offset)"))
    )

    quotas = allocations.groupBy("key", "shard").agg(count("*").alias("blocks"))
    tokens_taken = spans.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = doc_offsets.join(tokens_taken, "row", "left").fillna(0, ["taken"])
    return MixPlan(
        sources.drop("key"),
        lookup_join(quotas, sources, ["key"], skewed_like=allocations).select(
            "shard", "source", "blocks"
        ),
        spans.select(
            "shard", "position", "offset", "source", "doc_id", "start", "length"
        ),
        documents.select("doc_id", "size", "source_size", "target", "taken", "source"),
    )


def assign_cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights round-robin to one column's distinct values in code point order, null last."""
    distinct_sources = (
        sources.toDF("source").distinct().withColumn("key", _key(col("source")))
    )
    cycle_idx = (col("number") % len(cycle)).cast("int")
    weight = get(lit(list(cycle)), cycle_idx).alias("weight")
    return with_row_number(distinct_sources, ["key"], "number").select("source", weight)


def _key(source: Column) -> Column:
    """Build a non-null join key that sorts sources by code point, with the null source last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _join_source_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.toDF("source", "weight").groupBy(
        _key(col("source")).alias("key")
    )
    weight = F.sum(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    source_weights = source_weights.agg(weight).filter("weight > 0")
    source_sizes = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    return staged(
        source_sizes.join(source_weights, "key", "left").fillna(0, ["weight"])
    )


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add targets by water-filling: raise tokens per unit weight until no new source is capped."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    if total_weight == inf:
        raise ValueError("the weights must be finite")
    if budget is None:
        budget = total_size or 0
    rate = 0.0
    while True:
        is_capped = rate * weight > cap
        totals = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        )
        capped_tokens, uncapped_weight = totals.first()
        next_rate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(rate * weight, cap))
        rate = next_rate


def _apportion_blocks(
    sources: DataFrame, max_epochs: int, block_tokens: int, shard_blocks: int
) -> DataFrame:
    """Return one row per block, with its ``position``, ``shard``, ``tokens`` and ``claim``.

    A claim is the index of a candidate block within its source. Sorting all claims by quotient is
    equivalent to assigning the blocks one at a time.
    """
    budget = round(sources.agg(F.sum("target")).first()[0] or 0)
    n_blocks = (2 * budget + block_tokens) // (2 * block_tokens)
    n_claims = ceil(col("target") / block_tokens)
    batch_start = col("first")
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Generate claims in batches to distribute a large source across many tasks.
    batches = (
        sources.filter("target > 0")
        .withColumn(
            "first", explode(sequence(lit(0), n_claims - 1, lit(_CLAIMS_PER_ROW)))
        )
        .repartition(n_partitions, "key", batch_start)
    )
    claim = explode(
        sequence(batch_start, least(batch_start + _CLAIMS_PER_ROW, n_claims) - 1)
    )
    available_tokens = (
        f"if(target < {block_tokens}, ceil(target), {max_epochs} * source_size)"
    )
    claims = batches.withColumn("claim", claim).selectExpr(
        "key",
        "source_size",
        "claim",
        f"least({available_tokens} - claim * {block_tokens}, {block_tokens}) AS tokens",
        "-target / (2 * claim + 1) AS falling_quotient",
    )
    ranked = with_row_number(claims, ["falling_quotient", "key"], "position").drop(
        "falling_quotient"
    )
    allocations = ranked.filter(f"position < {n_blocks} OR claim = 0")
    return allocations.withColumn("shard", expr(f"position DIV {shard_blocks}"))


def _choose_blocks(allocations: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Map each allocated claim to a ``block`` of its source.

    A source's epochs are concatenated, and a block belongs to the epoch in which it ends. Claims
    consume the epochs in order. Each epoch's first block completes the previous epoch, so it is
    read first; the rest are permuted using a fixed stride from a seeded offset.
    """
    epoch = f"(((claim + 1) * {block_tokens} - 1) DIV source_size)"
    first_block = f"({epoch} * source_size DIV {block_tokens})"
    n_remaining = (
        f"(({epoch} + 1) * source_size DIV {block_tokens} - {first_block} - 1)"
    )
    stride_offset = (
        f"CAST(claim AS DECIMAL(18)) * {_STRIDE}BD + xxhash64({seed}, key, {epoch})"
    )
    permuted_block = (
        f"{first_block} + 1 + CAST(pmod({stride_offset}, {n_remaining}) AS BIGINT)"
    )
    block = f"if(claim = {first_block}, claim, {permuted_block}) AS block"
    return allocations.selectExpr("key", block, "tokens", "shard", "position")


def _with_token_offsets(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents by a seeded hash and add their token offsets as ``before``."""
    hashed = rows.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    cumulative = with_running_totals(hashed, ["key"], ["draw", "size", "row"], "size")
    doc_offsets = cumulative.select(
        *rows.columns, (col("running") - col("size")).alias("before")
    )
    return lookup_join(
        doc_offsets,
        sources.select("key", "source_size", "target"),
        ["key"],
        skewed_like=rows,
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Explode each document into one row per ``block``, across all epochs its source may reach."""
    n_epochs = f"least({max_epochs}, ceil((target + {block_tokens}) / source_size))"
    blocks = (
        f"sequence(begin DIV {block_tokens}, (begin + size - 1) DIV {block_tokens})"
    )
    return (
        doc_offsets.filter("size > 0 AND target > 0")
        .withColumn("epoch", expr(f"explode(sequence(0, {n_epochs} - 1))"))
        .withColumn("begin", expr("epoch * source_size + before"))
        .withColumn("block", expr(f"explode({blocks})"))
        .withColumn("start", expr(f"greatest(block * {block_tokens} - begin, 0)"))
        .withColumn("offset", expr(f"greatest(begin - block * {block_tokens}, 0)"))
    )

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into ``d + 2`` blocks, two that differ in at most ``d`` bits match on at
least two whole blocks. Joining on each pair of blocks therefore finds every pair within that
distance (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).

A large cluster of near duplicates skews a few buckets. Instead of being joined, oversized buckets
are split recursively in the same way, on the bits not yet in the bucket key. Fingerprints are
already deduplicated, so buckets shrink as their free bits run out, and no pair is missed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from cohortgauge.llm.rows import document_key, deduplicate_by_group
from cohortgauge.llm.tasks import apply_text_udf, split_passages
from cohortgauge.operators.components import connected_components
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

_SEED = 42
_ALL_BITS = -1
_BUCKET_COLUMNS = ["key", "layout"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text: the bits set in over half its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. Each shingle of ``shingle_words``
    words is hashed with XXH64, including duplicates. A text with fewer words is a single shingle,
    and a text that is null or has no words gets the fingerprint 0.
    """
    return apply_text_udf(
        lambda content: _compute_fingerprint(content, shingle_words), text, "long"
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return each pair within Hamming distance ``max_distance`` once, as ``low`` and ``high``.

    ``fingerprints`` is a single column of distinct longs. Buckets larger than ``bucket_size`` are
    split before the join, which affects performance but not the result.
    """
    members = fingerprints.toDF("fingerprint").withColumn("layout", lit(0))
    layouts, to_split = [_Layout(tuple(range(64)))], [0]
    pair_dfs = []
    while to_split:
        bucketed, layouts = _split_buckets(
            members, {n: layouts[n].split(max_distance) for n in to_split}
        )
        splittable = [
            n for n, layout in enumerate(layouts) if len(layout.free) > max_distance + 1
        ]
        sizes = (
            bucketed.filter(col("layout").isin(splittable))
            .groupBy(*_BUCKET_COLUMNS)
            .count()
        )
        oversized = staged(
            sizes.filter(col("count") > bucket_size).select(*_BUCKET_COLUMNS)
        )
        # Safe to collect: the layout count depends on ``max_distance`` and depth, not data size.
        to_split = sorted(n for (n,) in oversized.select("layout").distinct().collect())
        if to_split:
            members = staged(lookup_join(bucketed, oversized, _BUCKET_COLUMNS, "semi"))
            bucketed = lookup_join(bucketed, oversized, _BUCKET_COLUMNS, "anti")
        pair_dfs.append(_verify_candidate_pairs(bucketed, layouts, max_distance))
    return union_by_name(pair_dfs)


def find_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``component_size``, ``identity`` and
    ``group``. The last two identify the document and component even with null or duplicate ids.

    Fingerprints within ``max_distance`` bits are connected. ``component_id`` is the smallest id in
    the component and is null only if all its ids are null. Null, empty and blank texts have the
    fingerprint 0 and are matched like any other. Duplicate rows are each counted and get the same
    result. Other columns are ignored, and empty input gives empty output.
    """
    fingerprinted = staged(
        docs.select(
            *alias_columns(
                doc_id=col(doc_id),
                identity=document_key(doc_id, text),
                fingerprint=simhash(text, shingle_words),
            )
        )
    )
    distinct_fingerprints = staged(
        fingerprinted.groupBy("fingerprint").agg(
            *alias_columns(first_id=F.min("doc_id"), copies=count("*"))
        )
    )
    edges = find_hamming_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    membership = connected_components(edges).toDF("fingerprint", "group")
    grouped = staged(
        distinct_fingerprints.join(membership, "fingerprint", "left")
        .filter(isnotnull("group") | (col("copies") > 1))
        .withColumn("group", coalesce("group", "fingerprint"))
    )
    components = grouped.groupBy("group").agg(
        *alias_columns(component_id=F.min("first_id"), component_size=F.sum("copies"))
    )
    labels = lookup_join(
        grouped.select("fingerprint", "group"), components, ["group"], "inner"
    )
    return lookup_join(fingerprinted, staged(labels), ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        *alias_columns(
            component_id=coalesce("component_id", "doc_id"),
            component_size=coalesce("component_size", lit(1)),
            identity=col("identity"),
            group=coalesce("group", "fingerprint"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one unmodified row with the smallest id per ``find_near_duplicates`` component."""
    components = find_near_duplicates(
        docs,
        doc_id=doc_id,
        text=text,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    members = components.filter("component_size > 1").select("identity", "group")
    return deduplicate_by_group(docs, document_key(doc_id, text), members)


@dataclass(frozen=True)
class _Layout:
    """A bucketing scheme that keys fingerprints on all bits except the ``free`` ones.

    A pair may share a bucket in several layouts. To avoid duplicates, it is assigned to the layout
    keyed on its first matching blocks, so it must differ in every skipped block. ``differing``
    holds the masks of those blocks.
    """

    free: tuple[int, ...]
    differing: tuple[int, ...] = (_ALL_BITS,)

    @property
    def mask(self) -> int:
        return ~_build_bitmask(self.free)

    def split(self, max_distance: int) -> list["_Layout"]:
        n_blocks = max_distance + 2
        blocks = [self.free[start::n_blocks] for start in range(n_blocks)]
        layouts = []
        for first, second in combinations(range(n_blocks), 2):
            free_blocks = [n for n in range(n_blocks) if n not in (first, second)]
            free_bits = tuple(bit for n in free_blocks for bit in blocks[n])
            skipped_masks = tuple(
                _build_bitmask(blocks[n]) for n in free_blocks if n < second
            )
            layouts.append(_Layout(free_bits, self.differing + skipped_masks))
        return layouts


def _build_bitmask(bits: tuple[int, ...]) -> int:
    """Return a signed long with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _split_buckets(
    members: DataFrame, child_layouts: Mapping[int, list[_Layout]]
) -> tuple[DataFrame, list[_Layout]]:
    """Explode each member into one row per child layout; return the rows and the layouts by id."""
    layouts: list[_Layout] = []
    entries = []
    for parent, children in child_layouts.items():
        numbered = enumerate(children, start=len(layouts))
        structs = (
            f"struct({n} AS layout, {child.mask}L AS mask)" for n, child in numbered
        )
        entries.append(f"{parent}, array({', '.join(structs)})")
        layouts += children
    exploded = members.selectExpr(
        "fingerprint", f"inline(map({', '.join(entries)})[layout])"
    )
    return (
        exploded.selectExpr("fingerprint & mask AS key", "layout", "fingerprint"),
        layouts,
    )


def _verify_candidate_pairs(
    bucketed: DataFrame, layouts: list[_Layout], max_distance: int
) -> DataFrame:
    low_df, high_df = (
        bucketed.withColumnRenamed("fingerprint", side) for side in ("low", "high")
    )
    layout_masks = (
        ", ".join(f"{mask}L" for mask in layout.differing) for layout in layouts
    )
    differing_sql = (
        f"array({', '.join(f'array({masks})' for masks in layout_masks)})[layout]"
    )
    return (
        low_df.join(high_df, _BUCKET_COLUMNS)
        .filter(f"low < high AND bit_count(low ^ high) <= {max_distance}")
        .filter(f"forall({differing_sql}, block -> (low ^ high) & block != 0)")
        .select("low", "high")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    words: list[bytes] = []
    for passage in split_passages(text):
        words += passage.lower().split()
        shingles = zip(*(islice(words, start, None) for start in range(shingle_words)))
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
        del words[: len(bits)]
    if n_shingles:
        digest = np.packbits(2 * bit_counts > n_shingles).tobytes()
    else:
        digest = xxhash.xxh64_digest(b" ".join(words), _SEED) if words else b""
    return int.from_bytes(digest, signed=True)

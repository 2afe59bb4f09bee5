"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration draws a new random ranking, relabels every node with its lowest-ranked reachable node
(its leader), and drops the resulting self-loops. This removes a constant fraction of the nodes, so
even a long chain takes a logarithmic number of iterations. Reachability is evaluated within each
edge partition, which resolves small components immediately.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cohortgauge.operators import skew
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged


def connected_components(edges: DataFrame, task_bytes: int = 2**22) -> DataFrame:
    """Return each ``node`` and its ``component`` from a two-column edge list, ignoring self-loops.

    ``component`` is an arbitrary but deterministic node of the component. Edges are coalesced to at
    least about ``task_bytes`` per task, since larger partitions contract more nodes per iteration.
    """
    edges = staged(edges.toDF("node", "other").filter("node != other").distinct())
    leader_mappings = []
    for iteration in count():
        n_partitions = skew.estimate_size_bytes(edges) // task_bytes + 1
        leader_mappings.append(staged(_choose_leaders(edges, iteration, n_partitions)))
        edges = staged(_collapse(edges, leader_mappings[-1]).coalesce(n_partitions))
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = lookup_join(mapping, labels.toDF("leader", "final"), ["leader"])
        labels = staged(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int, n_partitions: int) -> DataFrame:
    node, other = col("node"), col("other")
    symmetric_edges = edges.select(
        explode_rows({"node": node, "other": other}, {"node": other, "other": node})
    )
    # Co-locate each node's edges, except for hot keys. Rebalancing also bounds partition size.
    salted = skew.add_salt(
        symmetric_edges, "node", skew.find_hot_keys(symmetric_edges, "node")
    )
    rebalanced = salted.hint("rebalance", "node", skew.SALT).coalesce(n_partitions)
    ranked = rebalanced.withColumns(
        {
            "node_rank": xxhash64(lit(seed), node),
            "other_rank": xxhash64(lit(seed), other),
        }
    )
    local_leaders = ranked.mapInArrow(
        _find_partition_leaders, edges.toDF("node", "leader").schema
    )
    rank = struct(xxhash64(lit(seed), "leader"), "leader")
    return (
        local_leaders.groupBy("node")
        .agg(min_by("leader", rank).alias("leader"))
        .coalesce(n_partitions)
    )


def _collapse(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, leaders.toDF("node", "left"), ["node"], "inner")
    relabelled = lookup_join(
        relabelled,
        leaders.toDF("other", "right"),
        ["other"],
        "inner",
        skewed_like=edges,
    )
    endpoints = alias_columns(
        node=least("left", "right"), other=greatest("left", "right")
    )
    return relabelled.select(*endpoints).filter("node != other").distinct()


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each source node to the lowest-ranked node reachable within the partition."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    nodes = endpoints.dictionary
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["other_rank"]])
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        roots = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, roots[1], roots[0])
        while (parent[parent] != parent).any():
            parent = parent[parent]

    unique_src = np.unique(src)
    ranked_nodes = nodes.take(rank_order)
    yield pa.record_batch(
        {
            "node": ranked_nodes.take(unique_src),
            "leader": ranked_nodes.take(parent[unique_src]),
        }
    )

"""Tests for connected components when the edges do not fit in one partition."""

import random
from collections import defaultdict
from itertools import pairwise

from cohortgauge.operators import components
from cohortgauge.operators.frames import create_literal_df
from tests.comparison import to_sorted_rows


def test_finds_chain_star_and_pair_components(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    nodes = [f"N{node_id}" for node_id in random.Random(0).sample(range(10**6), 4100)]
    chain = nodes[:3000]
    star = nodes[3000:4000]
    pair_nodes = nodes[4000:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [*pairwise(chain), *((star[0], node) for node in star), *pairs, *pairs]
    edges += [("alone", "alone"), ("untied", None)]

    collapse_calls = []
    original_collapse = components._collapse
    monkeypatch.setattr(
        components,
        "_collapse",
        lambda *args: collapse_calls.append(1) or original_collapse(*args),
    )
    edges_df = create_literal_df(spark, edges, "a string, b string")
    labels_df = components.connected_components(edges_df, task_bytes=1)
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_rows(labels_df):
        nodes_by_component[component].append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert 1 < len(collapse_calls) < 12


def test_empty_edges_return_no_components(spark):
    assert components.connected_components(
        create_literal_df(spark, [], "a int, b int")
    ).isEmpty()

"""Test distributed and local connected components against a set-merging reference implementation."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.components import connected_components, local_connected_components
from reelrank.session import configured
from reelrank.sources.scratch import ScratchWorkspace
from tests.llm.support import find_connected_components
from tests.support import LARGE_SCALE_CONF, collect_sorted_rows, table


def test_paths_stars_and_duplicate_edges_resolve_to_min_node_id(spark):
    shuffled_path = random.Random(1).sample(range(100, 120), 20)
    max_id_hub_edges = [(999, spoke) for spoke in range(200, 260)]
    edges = [
        *pairwise(range(-10, 20)),
        *pairwise(shuffled_path),
        *max_id_hub_edges,
        (50, 50),
        *[(60, 61)] * 9,
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with configured(spark, LARGE_SCALE_CONF), ScratchWorkspace(
        spark, "test"
    ) as workspace:
        actual = collect_sorted_rows(
            connected_components(
                table(spark, "a bigint, b bigint", edges), workspace
            ).frame
        )
    assert actual == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.permutations(range(12)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14),
)
def test_local_components_return_min_reachable_node(nodes, edges):
    components = find_connected_components(range(12), edges)
    actual = local_connected_components(
        np.array(nodes), *np.array(edges, int).reshape(-1, 2).T
    )
    assert actual.tolist() == [
        min(nodes[member] for member in components[i]) for i in range(12)
    ]

"""Test connected components against a pure-Python set-merging reference implementation."""

import random

import pytest

from snapmart.operators.components import find_component_roots
from tests.comparison import collect_rows

RNG = random.Random(7)
SHUFFLED_NODES = RNG.sample(range(300), 300)
GRAPHS = {
    "none": [],
    "self-links, repeats and a cycle": [
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
        (4, 5),
        (5, 6),
        (6, 4),
    ],
    "a long chain in order": [(node, node + 1) for node in range(300)],
    "a long chain out of order": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "a star around its greatest node": [(node, 999) for node in range(500)],
    "random": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(300)],
}


def expected_roots(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_root_is_smallest_node_in_component(spark, graph):
    edges = [(f"L{src:03d}", f"L{dst:03d}") for src, dst in GRAPHS[graph]]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one string, other string")
    )
    assert sorted(collect_rows(roots_df)) == expected_roots(edges)

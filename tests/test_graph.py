"""Tests for longest-path and nearest-seed distances in copy dependency graphs."""

import random

import pytest

from sliceload.operators import graph
from tests import brute_force
from tests.support import to_multiset, frame

CHAIN_EDGES = [(i, i + 1) for i in range(300)]
RNG = random.Random(2)
GRAPHS = {
    "chain with side sources": CHAIN_EDGES + [(-i - 1, i) for i in range(300)],
    "chain into a long cycle": [*CHAIN_EDGES, (200, 101), (400, 400), (400, 401)],
    "tangle": [(RNG.randrange(150), RNG.randrange(150)) for _ in range(170)],
}


@pytest.fixture
def passes(monkeypatch):
    states = []
    next_pass = graph._next_pass
    monkeypatch.setattr(
        graph, "_next_pass", lambda state: states.append(state) or next_pass(state)
    )
    return states


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_longest_paths_converges_in_few_passes(spark, tiny_lanes, passes, edges):
    result_df = graph.longest_paths(frame(spark, edges * 2, "source int, target int"))
    assert to_multiset(result_df) == to_multiset(
        brute_force.compute_node_depths(edges).items()
    )
    assert len(passes) <= 12


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_nearest_seeds_converges_in_few_passes(spark, passes, edges):
    seeds = [0, 7, 20, -21, 999]
    result_df = graph.nearest_seeds(
        frame(spark, edges, "source int, target int"),
        frame(spark, zip(seeds), "node int"),
    )
    expected = brute_force.find_nearest_seeds(edges, seeds)
    assert to_multiset(result_df) == to_multiset(
        (node, *label) for node, label in expected.items()
    )
    assert len(passes) <= 12


def test_converged_nodes_are_pruned_from_later_passes(spark, passes):
    edges = CHAIN_EDGES[:40] + [(-2 * i - 1, -2 * i - 2) for i in range(500)]
    result_df = graph.longest_paths(frame(spark, edges, "source int, target int"))
    assert to_multiset(result_df) == to_multiset(
        brute_force.compute_node_depths(edges).items()
    )
    assert passes[-1].where("target < 0").isEmpty()

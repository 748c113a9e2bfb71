"""Connected components of an undirected graph with 64-bit integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sliceload.llm.batches import Columns, map_batches
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

# Contraction stops at this many edges, which a single task can resolve quickly.
MAX_LOCAL_EDGES = 100_000


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative node as ``component``.

    Each pass merges every node into its lowest-ranked neighbour. Passes alternate between ranking
    by node ID, which collapses stars and cliques immediately, and by hash, which shrinks any graph
    by a constant factor in expectation. High-degree nodes are pre-aggregated and salted to avoid
    skew.
    """
    edges = materialize(edges.toDF("a", "b").distinct())
    parent_maps: list[DataFrame] = []
    while not parent_maps or edges.count() > max_local_edges:
        parent_maps.append(materialize(_find_min_neighbours(edges, len(parent_maps))))
        edges = materialize(_contract_edges(edges, parent_maps[-1]))
    labels = map_batches(
        edges.coalesce(1), _resolve_components_locally, "node long, component long"
    )
    for parent_map in reversed(parent_maps):
        labels = salted_join(
            parent_map, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = labels.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"xxhash64({node_col}, {pass_no})" if pass_no % 2 else node_col

    candidate_expr = f"IF({rank_expr('a')} < {rank_expr('b')}, a, b) AS offered"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", candidate_expr)
        .groupBy("node")
        .agg(expr(f"min_by(offered, {rank_expr('offered')}) AS parent"))
    )


def _contract_edges(edges: DataFrame, parent_map: DataFrame) -> DataFrame:
    edges = edges.where("a <> b")
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges, parent_map.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    endpoint_exprs = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.selectExpr(*endpoint_exprs).where("a <> b").distinct()


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, roots = find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield {"node": nodes, "component": roots}

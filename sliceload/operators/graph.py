"""Compute longest and shortest paths in a directed graph of ``(source, target)`` edges.

Propagating distances one edge per Spark job would take as many jobs as the longest path has edges.
Each pass therefore also applies pointer jumping: an edge from a node with in-degree 1 is merged
with that node's incoming edge, and an edge from a node with in-degree 0 is removed. Chains and
trees converge in O(log depth) passes, and the graph never grows.

The state is a single table of ``(source, target, length, origin)``. A row with a null source is a
*label*: the best known distance to its target, and the node where that path starts. A node with no
remaining edges has converged, and its label is not written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

# Edge lengths on a cycle double with every pass, so clamp them to a value no real path reaches.
_ENDLESS = 2**60


def longest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the ``depth`` of each ``node``: the length of the longest path ending there.

    Edges have length 1 unless an integer ``length`` column is present. The depth is null for nodes
    on or downstream of a cycle, which still have incoming edges once no more can be removed.
    Lengths are negated so that minimizing them finds the longest path.
    """
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node")
    length = "length" if "length" in edges_df.columns else "1"
    state_df = _relax_until_converged(
        edges_df, f"-{length}", nodes_df, going_on="used_up"
    )
    depth = expr("IF(count(source) = 0, -min(length), NULL) AS depth")
    return state_df.groupBy(col("target").alias("node")).agg(depth)


def nearest_seeds(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the nearest seed (``origin``) and its distance (``hops``) for each reachable ``node``.

    The seeds themselves are included. Ties are broken by the smallest ``origin``.
    """
    state_df = _relax_until_converged(
        edges_df.where("source <> target"), "1", seeds_df, going_on="improved"
    )
    labels_df = state_df.where("isnull(source)")
    return labels_df.selectExpr("target AS node", "INT(length) AS hops", "origin")


def _relax_until_converged(
    edges_df: DataFrame, length: str, start_nodes_df: DataFrame, going_on: str
) -> DataFrame:
    """Set the start nodes to distance 0 and relax edges until no row has the ``going_on`` flag."""
    labels_df = start_nodes_df.selectExpr(
        "node AS target", "0L AS length", "node AS origin"
    )
    weighted_edges_df = edges_df.selectExpr(
        "source", "target", f"BIGINT({length}) AS length"
    )
    states = [
        materialize(
            weighted_edges_df.unionByName(
                labels_df, allowMissingColumns=True
            ).distinct()
        )
    ]
    while len(states) == 1 or not states[-1].where(going_on).isEmpty():
        states.append(materialize(_next_pass(states[-1])))
    states = [
        state_df.select("source", "target", "length", "origin") for state_df in states
    ]
    labels_df = reduce(DataFrame.union, states).where("isnull(source)")
    best_labels_df = labels_df.groupBy("source", "target").agg(
        expr("min(struct(length, origin)) AS best")
    )
    return best_labels_df.select("source", "target", "best.*").union(
        states[-1].where("isnotnull(source)")
    )


def _next_pass(state_df: DataFrame) -> DataFrame:
    """Run one relaxation pass, flagging labels that ``improved`` or removed an edge (``used_up``).

    Every candidate label is flagged as improved, so an equal existing label sorts first and wins
    the tie.
    """

    def add_length_clamped(length: str) -> str:
        return f"greatest(least(length + {length}, {_ENDLESS}), -{_ENDLESS})"

    nodes_df = (
        state_df.groupBy("target")
        .agg(
            expr("count(source) AS n_incoming"),
            expr("min(IF(isnull(source), struct(length, origin), NULL)) AS label"),
            expr("min(IF(isnull(source), NULL, struct(source, length))) AS incoming"),
        )
        .withColumnRenamed("target", "source")
    )
    candidate_label_sql = f"""
        CASE WHEN isnotnull(label) THEN
            struct(NULL AS source, {add_length_clamped("label.length")} AS length, label.origin) END"""
    remaining_edge_sql = f"""
        CASE WHEN n_incoming > 1 THEN struct(source, length, NULL AS origin)
             WHEN n_incoming = 1 THEN
                struct(incoming.source, {add_length_clamped("incoming.length")} AS length, NULL AS origin)
        END"""
    relaxed_df = (
        salted_join(state_df.where("isnotnull(source)"), nodes_df, ["source"])
        .withColumn(
            "new", expr(f"explode(array({candidate_label_sql}, {remaining_edge_sql}))")
        )
        .where("isnotnull(new)")
        .selectExpr("target", "new.*", "n_incoming = 0 AS used_up")
        .withColumn("improved", isnull("source"))
    )
    endpoints_df = state_df.where("isnotnull(source)").selectExpr(
        "explode(array(source, target)) AS target"
    )
    active_labels_df = state_df.where("isnull(source)").join(
        endpoints_df.distinct(), "target", "left_semi"
    )
    labels_df = active_labels_df.selectExpr(
        "target", "source", "length", "origin", "false AS improved", "false AS used_up"
    )
    return (
        relaxed_df.unionByName(labels_df)
        .groupBy("source", "target")
        .agg(
            expr("min(struct(length, origin, improved)) AS best"),
            expr("bool_or(used_up) AS used_up"),
        )
        .select("source", "target", "best.*", "used_up")
    )

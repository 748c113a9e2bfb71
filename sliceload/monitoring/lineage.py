"""Table lineage across copies, where the target of one copy is the source of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from sliceload.functions.times import MICROS_PER_SECOND, micros_between
from sliceload.monitoring.runs import (
    get_successful_runs,
    get_latest_runs,
    normalize_run_names,
)
from sliceload.operators.graph import longest_paths, nearest_seeds


def routes(runs: DataFrame) -> DataFrame:
    """Return one lineage edge from ``source`` to ``target`` per run where both are non-null."""
    edges = normalize_run_names(runs).selectExpr(
        "source_table AS source", "target_table AS target"
    )
    return edges.dropna()


def compute_refresh_waves(runs: DataFrame) -> DataFrame:
    """Assign each table a refresh wave (topological level) later than those of all its sources.

    A table in or downstream of a dependency cycle is marked ``blocked`` and has a null wave.
    """
    edges = routes(runs)
    in_degrees = edges.groupBy("target").agg(count_distinct("source")).toDF("node", "n")
    return (
        longest_paths(edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS table_name",
            "INT(depth) AS wave",
            "isnull(depth) AS blocked",
            "coalesce(n, 0) AS n_sources",
        )
    )


def estimate_refresh_times(
    runs: DataFrame, slices: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate the seconds until each table is ready, if copies start once their source is ready.

    Each edge is weighted by the duration of its latest successful run, or zero if there is none.
    The maximum is the critical path length: the minimum time needed to refresh all tables. Blocked
    tables get null.
    """
    duration_seconds = f"greatest(micros, 0) div {MICROS_PER_SECOND}"
    successful_run_order = "IF(isnull(micros), NULL, struct(started_at, run_id))"
    edges = (
        normalize_run_names(runs)
        .join(get_successful_runs(slices, events), "run_id", "left")
        .withColumn("micros", micros_between("started_at", "loaded_at"))
        .groupBy(expr("source_table AS source"), expr("target_table AS target"))
        .agg(
            expr(
                f"coalesce(max_by({duration_seconds}, {successful_run_order}), 0) AS length"
            )
        )
        .dropna()
    )
    return longest_paths(edges).toDF("table_name", "ready_after_seconds")


def trace_failure_impact(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return targets whose latest run failed and all downstream tables, with the nearest failure."""
    failed_runs = events.where("status = 'ERROR'").select("run_id").distinct()
    failed_targets = get_latest_runs(runs, ["target_table"]).join(
        failed_runs, "run_id", "left_semi"
    )
    impacted = nearest_seeds(
        routes(runs), failed_targets.selectExpr("target_table AS node")
    )
    return impacted.selectExpr("node AS table_name", "hops", "origin AS nearest_broken")

"""Validate copy requests and their source-target routes against the table and column catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sliceload.functions.names import (
    METADATA_COLUMNS,
    STANDARD_PARTITIONS,
    qualified_name,
)
from sliceload.functions.sql import sql_string_literal
from sliceload.monitoring.runs import normalize_run_names
from sliceload.operators.shaping import ordered_listagg
from sliceload.operators.skew import two_sided_salted_join, measure_skew, salted_join
from sliceload.storage import materialize

ROUTE_KEY = ("source_table", "target_table")

# Metadata columns are uppercase in the catalog; any other casing is treated as a regular column.
_EXCLUDED_COLUMNS = [name.upper() for name in METADATA_COLUMNS]


def list_copied_columns(columns: DataFrame) -> DataFrame:
    """Return, for each table, the sorted list of columns that a copy into it would load."""
    column_lists = ordered_listagg(
        columns, ["owner", "table_name"], "column_name", exclude=_EXCLUDED_COLUMNS
    )
    return column_lists.withColumnsRenamed(
        {"joined": "column_list", "n_values": "n_columns"}
    )


def _normalize_catalog_columns(columns: DataFrame) -> DataFrame:
    return columns.select(
        qualified_name("owner", "table_name").alias("table"),
        "column_name",
        "data_type",
        (~col("column_name").isin(_EXCLUDED_COLUMNS)).alias("copied"),
    )


def _routes_with_metadata(runs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the distinct routes, with each table's ``facts`` joined as ``source`` and ``target``."""
    routes = enriched_routes = materialize(
        normalize_run_names(runs).select(*ROUTE_KEY).dropna().distinct()
    )
    for side in ("source", "target"):
        join_keys = [f"{side}_table"]
        metadata = tables.select("table", "facts").toDF(*join_keys, side)
        enriched_routes = salted_join(
            enriched_routes,
            metadata,
            join_keys,
            "left",
            measure_skew(routes, join_keys),
        )
    return materialize(enriched_routes)


def detect_schema_drift(runs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the columns that differ between source and target, where both are in the catalog.

    A MISSING column exists only in the target and fails the copy. A DROPPED column exists only in
    the source and is silently skipped. A RETYPED column is cast to the target type.
    """
    columns = _normalize_catalog_columns(columns)
    unpivot_expr = (
        "stack(2, source_table, true, target_table, false) AS (table, is_source)"
    )
    route_tables = (
        _routes_with_metadata(
            runs, columns.selectExpr("table", "true AS facts").distinct()
        )
        .where("source AND target")
        .selectExpr(*ROUTE_KEY, unpivot_expr)
    )
    drift_expr = """
        CASE WHEN NOT in_source THEN 'MISSING' WHEN NOT in_target THEN 'DROPPED'
             WHEN NOT source_type <=> target_type THEN 'RETYPED' END AS drift"""
    return (
        two_sided_salted_join(route_tables, columns.where("copied"), ["table"])
        .groupBy(*ROUTE_KEY, "column_name")
        .agg(
            expr("bool_or(is_source) AS in_source"),
            expr("bool_or(NOT is_source) AS in_target"),
            expr("max(IF(is_source, data_type, NULL)) AS source_type"),
            expr("max(IF(is_source, NULL, data_type)) AS target_type"),
        )
        .selectExpr(*ROUTE_KEY, "column_name", drift_expr, "source_type", "target_type")
        .where("isnotnull(drift)")
    )


def validate_requests(
    runs: DataFrame, objects: DataFrame, columns: DataFrame
) -> DataFrame:
    """Return the first reason each request would fail or needlessly truncate its target, or OK.

    Catalog checks run once per distinct route, regardless of how many requests share it.
    """
    copied_columns = (
        _normalize_catalog_columns(columns)
        .where("copied")
        .select("table", "column_name")
    )
    tables = (
        objects.where("object_type = 'TABLE'")
        .select(qualified_name("owner", "object_name").alias("table"), "object_id")
        .unionByName(copied_columns, allowMissingColumns=True)
        .groupBy("table")
        .agg(
            expr(
                "struct(count(object_id) > 0 AS known, count(column_name) AS width) AS facts"
            )
        )
    )
    routes = _routes_with_metadata(runs, tables)
    route_checks = routes.join(
        _find_routes_missing_columns(routes, copied_columns), list(ROUTE_KEY), "left"
    )

    name_pattern = sql_string_literal(r"\A[^.]+\.[^.]+\z")
    has_valid_names = " AND ".join(f"{name} RLIKE {name_pattern}" for name in ROUTE_KEY)
    verdict_expr = f"""
        CASE WHEN ({has_valid_names}) IS NOT TRUE THEN 'BAD_NAME'
             WHEN source.known IS NOT TRUE THEN 'NO_SOURCE'
             WHEN target.known IS NOT TRUE THEN 'NO_TARGET'
             WHEN source_table = target_table THEN 'SAME_TABLE'
             WHEN (max_slices >= 1) IS NOT TRUE THEN 'BAD_SLICES'
             WHEN target.width = 0 THEN 'NO_COLUMNS'
             WHEN target.width > source.width OR unfillable THEN 'MISSING_COLUMN'
             WHEN max_slices > {STANDARD_PARTITIONS} THEN 'NEEDS_PARTITIONS'
             ELSE 'OK' END AS verdict"""
    requests = normalize_run_names(runs).select("run_id", *ROUTE_KEY, "max_slices")
    return salted_join(requests, route_checks, ROUTE_KEY, "left").selectExpr(
        "run_id", verdict_expr
    )


def _find_routes_missing_columns(
    routes: DataFrame, copied_columns: DataFrame
) -> DataFrame:
    """Return routes whose source lacks a target column despite having at least as many columns.

    A wider target is already known to fail, so the work per route is bounded by its narrower table.
    """
    candidate_routes = routes.where("target.width <= source.width").select(*ROUTE_KEY)
    required_columns = two_sided_salted_join(
        candidate_routes,
        copied_columns.toDF("target_table", "column_name"),
        ["target_table"],
    )
    source_columns = copied_columns.toDF("source_table", "column_name")
    missing_columns = required_columns.join(
        source_columns, source_columns.columns, "left_anti"
    )
    return missing_columns.selectExpr(*ROUTE_KEY, "true AS unfillable").distinct()

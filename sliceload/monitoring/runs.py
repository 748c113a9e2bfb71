"""Report the status of runs and their target tables.

``runs`` has one row per started copy, ``slices`` has one row per range assigned by a run, and
``events`` is their event log, which may contain duplicates. Slices and events are aggregated to one
row per run or slice before any join, so a very large run does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, struct, upper

from sliceload.functions.names import PART_NUM, link_name, qualified_name
from sliceload.functions.numbers import integer_sql
from sliceload.operators.extents import BOUND_COLUMNS, TABLE, filter_table_extents
from sliceload.operators.intervals import compute_extent_coverage
from sliceload.operators.merges import lookup_keys
from sliceload.operators.ordered import max_before, prepare_ordered_rows, running_sum
from sliceload.operators.skew import measure_skew, salted_join
from sliceload.storage import materialize

RUN_ORDER = ("started_at", "run_id")
SLICE_KEY = ("run_id", PART_NUM)


def normalize_run_names(runs: DataFrame) -> DataFrame:
    """Normalize table and link names for comparison. Names are uppercased but not trimmed."""
    normalizers = {"source_table": upper, "target_table": upper, "db_link": link_name}
    columns = [name for name in runs.columns if name in normalizers]
    return runs.withColumns({name: normalizers[name](name) for name in columns})


def get_latest_runs(
    runs: DataFrame, group_by: Sequence[str], *columns: str
) -> DataFrame:
    """Return the ``run_id`` and ``columns`` of the latest run per non-null ``group_by`` key."""
    latest = F.max(struct(*RUN_ORDER, *columns)).alias("latest")
    latest_runs = (
        normalize_run_names(runs)
        .dropna(subset=list(group_by))
        .groupBy(*group_by)
        .agg(latest)
    )
    return latest_runs.select(
        *group_by, *(f"latest.{name}" for name in ("run_id", *columns))
    )


def get_latest_ranges(runs: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the slices of the latest run per ``source_table``, ignoring runs without slices."""
    runs_with_slices = runs.join(
        slices.select("run_id").distinct(), "run_id", "left_semi"
    )
    return salted_join(
        slices, get_latest_runs(runs_with_slices, ["source_table"]), ["run_id"]
    )


def counter_names(runs: DataFrame) -> DataFrame:
    """Return one row per ``counter`` for each run with a source, with its store key as ``name``."""
    return (
        normalize_run_names(runs)
        .where("isnotnull(source_table)")
        .selectExpr("*", "explode(array('COMPLETED', 'ERROR')) AS counter")
        .withColumn("name", expr("concat(source_table, '@', db_link, ':', counter)"))
    )


def _count_expected_slices(slices: DataFrame) -> DataFrame:
    return slices.groupBy("run_id").agg(count("*").alias("expected"))


def run_status(runs: DataFrame, slices: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's expected, completed and failed slice counts, row count and status.

    Any error marks a run as FAILED, even if a retry succeeded. Otherwise it is RUNNING until it has
    as many successes as slices, and then COMPLETED.
    """
    is_slice_event = "isnotnull(part_num)"
    event_counts = (
        events.where("status IN ('SUCCESS', 'ERROR')")
        .select("event_id", *SLICE_KEY, "status", "n_rows")
        .distinct()
        .groupBy("run_id")
        .agg(
            expr(f"count_if({is_slice_event} AND status = 'SUCCESS') AS completed"),
            expr(f"count_if({is_slice_event} AND status = 'ERROR') AS failed"),
            expr(
                f"sum(IF({is_slice_event} AND status = 'SUCCESS', n_rows, 0)) AS n_rows"
            ),
            expr("count_if(status = 'ERROR') AS errors"),
        )
    )
    status = """
        CASE WHEN errors > 0 THEN 'FAILED' WHEN completed >= expected THEN 'COMPLETED'
             ELSE 'RUNNING' END AS status"""
    return (
        runs.select("run_id")
        .join(_count_expected_slices(slices), "run_id", "left")
        .join(event_counts, "run_id", "left")
        .fillna(0, ["expected", "completed", "failed", "n_rows"])
        .selectExpr("run_id", "expected", "completed", "failed", "n_rows", status)
    )


def counter_status(runs: DataFrame, slices: DataFrame, store: DataFrame) -> DataFrame:
    """Derive the status of the latest run per source and link from its stored counters."""
    run_columns = ["source_table", "db_link", "run_id"]
    latest_runs = materialize(
        get_latest_runs(runs, run_columns[:2]).join(
            _count_expected_slices(slices), "run_id", "left"
        )
    )
    completed_count = integer_sql("completed_text")
    status = f"""
        CASE WHEN error_text <> '0' THEN 'FAILED' WHEN isnull(completed_text) THEN 'RUNNING'
             WHEN isnull({completed_count}) THEN 'UNREADABLE'
             WHEN {completed_count} >= expected THEN 'COMPLETED' ELSE 'RUNNING' END"""
    return (
        lookup_keys(counter_names(latest_runs), store)
        .groupBy(*run_columns, expr("coalesce(expected, 0) AS expected"))
        .agg(
            expr("max(IF(counter = 'COMPLETED', value, NULL)) AS completed_text"),
            expr("max(IF(counter = 'ERROR', value, NULL)) AS error_text"),
        )
        .withColumn("status", expr(status))
    )


def find_slices_to_reload(
    runs: DataFrame, slices: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the slices to reload to repair each target's latest run, with reason and bounds.

    Slices that were inserted twice are included. Slices loaded twice by partition exchange are not.
    """
    latest_runs = get_latest_runs(runs, ["target_table"], "use_exchange")
    success_event_id = "IF(status = 'SUCCESS', event_id, NULL)"
    slice_history = events.groupBy(*SLICE_KEY).agg(
        expr(f"min({success_event_id}) <> max({success_event_id}) AS succeeded_twice"),
        expr("max_by(status, struct(logged_at, event_id)) AS last_status"),
    )
    reason = """
        CASE WHEN isnull(last_status) THEN 'NOT_STARTED'
             WHEN isnull(succeeded_twice) THEN IF(last_status = 'ERROR', 'FAILED', 'UNFINISHED')
             WHEN succeeded_twice AND use_exchange IS NOT TRUE THEN 'DOUBLED' END AS reason"""
    return (
        salted_join(slices, latest_runs, ["run_id"])
        .join(slice_history, list(SLICE_KEY), "left")
        .selectExpr(*SLICE_KEY, "target_table", reason, *BOUND_COLUMNS)
        .where("isnotnull(reason)")
    )


def get_successful_runs(slices: DataFrame, events: DataFrame) -> DataFrame:
    """Return error-free runs that have slices, all of which succeeded, with ``loaded_at``."""
    terminal_events = events.where("status IN ('SUCCESS', 'ERROR')").select(
        *SLICE_KEY, "status", "logged_at"
    )
    return (
        slices.selectExpr(*SLICE_KEY, "'PLANNED' AS status")
        .unionByName(terminal_events, allowMissingColumns=True)
        .groupBy(*SLICE_KEY)
        .agg(
            expr("bool_or(status = 'PLANNED') AS planned"),
            expr("bool_or(status = 'ERROR') AS failed"),
            expr("max(IF(status = 'SUCCESS', logged_at, NULL)) AS succeeded_at"),
        )
        .groupBy("run_id")
        .agg(
            expr("bool_or(planned) AS planned"),
            expr("bool_or(failed OR (planned AND isnull(succeeded_at))) AS flawed"),
            expr("max(succeeded_at) AS loaded_at"),
        )
        .where("planned AND NOT flawed")
        .select("run_id", "loaded_at")
    )


def target_freshness(
    runs: DataFrame, slices: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the latest run and the latest successful run for each target.

    Every run truncates its target first, so a target is usable only if its latest run succeeded.
    """
    runs_with_target = normalize_run_names(runs).where("isnotnull(target_table)")
    ordered_runs = prepare_ordered_rows(
        runs_with_target.select("target_table", *RUN_ORDER), RUN_ORDER, ["target_table"]
    )
    success_position = "IF(isnotnull(loaded_at), position, NULL)"
    return (
        ordered_runs.add(position=running_sum("1"))
        .rows.join(get_successful_runs(slices, events), "run_id", "left")
        .groupBy("target_table")
        .agg(
            expr("max_by(run_id, position) AS last_run"),
            expr(f"max(position) <=> max({success_position}) AS usable"),
            expr(f"max_by(run_id, {success_position}) AS last_good_run"),
            expr(f"max_by(loaded_at, {success_position}) AS loaded_at"),
            expr(f"max(position) - coalesce(max({success_position}), 0) AS runs_since"),
        )
    )


def row_count_drift(runs: DataFrame, slices: DataFrame, events: DataFrame) -> DataFrame:
    """Compare row counts of consecutive successful runs with the same source, target and filter."""
    group_keys = ["source_table", "target_table", "filter_text"]
    row_counts = (
        events.where("status = 'SUCCESS'")
        .select("event_id", "run_id", "n_rows")
        .distinct()
        .groupBy("run_id")
        .agg(expr("coalesce(sum(n_rows), 0) AS n_rows"))
    )
    normalized_runs = normalize_run_names(runs).select(*group_keys, *RUN_ORDER)
    successful_runs = normalized_runs.join(
        get_successful_runs(slices, events), "run_id"
    ).join(row_counts, "run_id")
    drift = """
        CASE WHEN isnull(previous) THEN 'FIRST'
             WHEN 2BD * n_rows < previous.n_rows THEN 'SHRANK'
             WHEN n_rows > 2BD * previous.n_rows THEN 'GREW' ELSE 'STEADY' END AS drift"""
    return (
        prepare_ordered_rows(
            successful_runs, RUN_ORDER, group_keys, sample_from=normalized_runs
        )
        .add(previous=max_before("struct(started_at, run_id, n_rows)"))
        .rows.selectExpr("run_id", "n_rows", "previous.n_rows AS previous_rows", drift)
    )


def find_concurrent_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return runs that started while another run with the same source and link was active.

    Such runs share their counters. A sweep line over start and end times counts the active runs
    without a self-join.
    """
    group_keys = ["source_table", "db_link"]
    last_events = events.groupBy("run_id").agg(F.max("logged_at").alias("last_event"))
    unpivot_endpoints = "stack(2, started_at, false, ended_at, true) AS (moment, ends)"
    endpoints = materialize(
        normalize_run_names(runs)
        .where("isnotnull(source_table)")
        .join(last_events, "run_id", "left")
        .withColumn("ended_at", greatest("started_at", "last_event"))
        .selectExpr(*group_keys, "run_id", "ended_at", unpivot_endpoints)
    )
    return (
        prepare_ordered_rows(endpoints, ["moment", "ends", "run_id"], group_keys)
        .add(n_open=running_sum("IF(ends, -1, 1)"), busy_until=max_before("ended_at"))
        .rows.where("NOT ends AND n_open > 1")
        .selectExpr("run_id", "n_open - 1 AS n_active", "busy_until")
    )


def plan_coverage(runs: DataFrame, slices: DataFrame, extents: DataFrame) -> DataFrame:
    """Count the current extents that each source's latest run ranges miss or cover twice."""
    ranges = materialize(get_latest_ranges(runs, slices))
    sources = ranges.select("source_table", "run_id").distinct()
    source_extents = filter_table_extents(extents).withColumn(
        "source_table", qualified_name(*TABLE)
    )
    coverage_counts = (
        compute_extent_coverage(source_extents, ranges, ["source_table"])
        .groupBy("source_table")
        .agg(
            expr("count(*) AS n_extents"),
            expr("count_if(missed) AS missed_extents"),
            expr("sum(IF(missed, blocks, 0)) AS missed_blocks"),
            expr("count_if(doubled) AS doubled_extents"),
        )
    )
    return sources.join(coverage_counts, "source_table", "left").fillna(
        0, coverage_counts.columns[1:]
    )


def with_db_link(
    df: DataFrame, runs: DataFrame, events: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each run's ``db_link`` to ``df``, measuring skew on the ``events`` it derives from."""
    links = normalize_run_names(runs).select("run_id", "db_link")
    return salted_join(df, links, ["run_id"], how, measure_skew(events, ["run_id"]))

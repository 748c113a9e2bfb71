"""Convert the library's audit log to the input schemas of the monitoring reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from sliceload.functions.names import DEFAULT_PARTITION
from sliceload.sinks.audit import REQUEST_NOTE, AuditLog

_REQUEST_SCHEMA = """
    source string, target string, predicate string, mode string, planned map<string, bigint>,
    restartable boolean, plan struct<cuts: array<array<string>>, has_default: boolean>"""


class RunHistory(NamedTuple):
    runs: DataFrame
    slices: DataFrame
    events: DataFrame


def history_from_audit(audit: AuditLog, include_superseded: bool = False) -> RunHistory:
    """Build the run history of the full-table copies in an audit log.

    Typical usage is ``run_status(*history_from_audit(audit))``.

    By default only the latest outcome of each slice is kept, so a reloaded slice counts once and a
    repaired run is complete. Set ``include_superseded`` to keep earlier outcomes when analyzing
    errors and retries.

    A slice covers the range from ``first_key`` up to ``next_key``. Both hold text values and are
    null when unbounded. If the key is a pair of integers, the slice also has inclusive address
    range bounds. All slices of a copy load in a single Spark job, so there are no STARTED events
    from which to compute slice durations.
    """
    requests = (
        audit.notes()
        .where(f"note = '{REQUEST_NOTE}'")
        .selectExpr(
            "run_id", "logged_at", f"from_json(content, '{_REQUEST_SCHEMA}') AS request"
        )
    )
    runs = requests.selectExpr(
        "run_id",
        "logged_at AS started_at",
        "request.source AS source_table",
        "request.target AS target_table",
        "STRING(NULL) AS db_link",
        "request.mode = 'exchange' AS use_exchange",
        "request.predicate AS filter_text",
    )
    events = audit.slices().selectExpr("xxhash64(*) AS event_id", "*")
    slices = _explode_planned_slices(requests).unionByName(
        _default_partition_slices(requests, events), allowMissingColumns=True
    )
    return RunHistory(
        runs, slices, events if include_superseded else _filter_current_events(events)
    )


def _explode_planned_slices(requests: DataFrame) -> DataFrame:
    def key_part_sql(key: str, index: int) -> str:
        return f"IF(size({key}) = 2, try_cast(get({key}, {index}) AS BIGINT), NULL)"

    planned = requests.selectExpr(
        "run_id", "request.plan.cuts", "explode(request.planned)"
    )
    return planned.selectExpr(
        "run_id",
        "INT(key) AS part_num",
        "value AS planned_blocks",
        "get(cuts, INT(key) - 2) AS first_key",
        "get(cuts, INT(key) - 1) AS next_key",
    ).selectExpr(
        "*",
        f"{key_part_sql('first_key', 0)} AS lo_file",
        f"{key_part_sql('first_key', 1)} AS lo_block",
        f"{key_part_sql('next_key', 0)} AS hi_file",
        f"try_subtract({key_part_sql('next_key', 1)}, 1) AS hi_block",
    )


def _default_partition_slices(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return a default-partition slice for each run that must load it as a step or has logged it."""
    required = requests.where(
        "request.restartable AND request.plan.has_default IS NOT FALSE"
    )
    loaded = events.where(f"part_num = {DEFAULT_PARTITION}")
    run_ids = required.select("run_id").union(loaded.select("run_id")).distinct()
    return run_ids.withColumn("part_num", lit(DEFAULT_PARTITION))


def _filter_current_events(events: DataFrame) -> DataFrame:
    """Keep the latest event per slice, plus a run-level error if it is the run's latest event."""
    latest_event = max_by(
        struct(*events.columns), struct("logged_at", "event_id")
    ).alias("last")
    slice_events = (
        events.where("isnotnull(part_num)")
        .groupBy("run_id", "part_num")
        .agg(latest_event)
    )
    run_events = (
        events.groupBy("run_id").agg(latest_event).where("isnull(last.part_num)")
    )
    return slice_events.select("last.*").union(run_events.select("last.*"))

"""Checkpoint stages in the audit log so an interrupted run can resume from its staged data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sliceload.errors import StageMismatch
from sliceload.sinks.audit import RunAuditLog
from sliceload.sinks.target import Stage, Target


def get_or_create_stage(
    run_log: RunAuditLog,
    target: Target,
    build_df: Callable[[], DataFrame],
    *extra_columns: str,
) -> Stage:
    """Return the run's stage, writing it first unless a previous attempt completed it."""
    if (checkpoint := run_log.recall("stage")) is None:
        stage = target.stage(build_df(), *extra_columns)
        schema_ddl = stage.rows.schema.toDDL()
        run_log.note(
            "stage", root=stage.root, schema=schema_ddl, part_nums=list(stage.folders)
        )
        return stage
    if len(target.stages.files.names(checkpoint["root"])) < len(
        checkpoint.get("part_nums", ())
    ):
        raise StageMismatch(
            f"the stage of run {run_log.run_id} was cleaned up; start a new run"
        )
    return target.open_stage(checkpoint["root"], checkpoint["schema"])

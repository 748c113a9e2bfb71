"""Maintenance jobs that update the existing readings target table without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sliceload.jobs.readings import (
    BILLABLE,
    ROW_ADDRESS,
    open_readings_source,
    init_existing_target,
)
from sliceload.plans import maintenance
from sliceload.plans.splits import by_blocks
from sliceload.sinks.target import Stage, build_partition_filter
from sliceload.storage import create_small_dataframe
from sliceload.workspace import Workspace

_PHASES = """
    phase string, stage_rows bigint, partition_rows bigint, target_rows bigint,
    target_charge decimal(22,2)"""


def target_reslice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the target into 8 slices by ``reading_id`` and return all its rows."""
    workspace = Workspace.fresh(spark, "upkeep")
    target = init_existing_target(workspace, data_dir)
    maintenance.reslice(target, 8, by_blocks("reading_id"), audit=workspace.audit)
    return target.read()


def window_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the target's last ten days into partition 32 and return all target rows."""
    workspace = Workspace.fresh(spark, "upkeep")
    target = init_existing_target(workspace, data_dir)
    maintenance.reload_window(
        open_readings_source(spark, data_dir),
        target,
        "read_at",
        lookback_days=10,
        part_num=32,
        audit=workspace.audit,
        predicate=BILLABLE,
    )
    return target.read()


def target_sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the billable readings into the target by ID and return each row with its outcome."""
    workspace = Workspace.fresh(spark, "upkeep")
    source = open_readings_source(spark, data_dir)
    target = init_existing_target(workspace, data_dir)
    merged = maintenance.sync_by_key(
        source,
        target,
        "reading_id",
        ROW_ADDRESS,
        audit=workspace.audit,
        predicate=BILLABLE,
    )
    return merged.select(*target.schema.names, "outcome")


def exchange_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap in a deduplicated partition 11, roll it back, and return metrics for each phase."""
    part_num = 11
    target = init_existing_target(Workspace.fresh(spark, "upkeep"), data_dir)

    def collect_metrics(phase: str, stage: Stage) -> dict:
        totals = target.read().selectExpr(
            f"count_if(part_num = {part_num}) AS partition_rows",
            "count(*) AS target_rows",
            "sum(charge) AS target_charge",
        )
        return {
            "phase": phase,
            "stage_rows": stage.rows.count(),
            **totals.first().asDict(),
        }

    stage = target.stage(
        target.read().where(build_partition_filter([part_num])).distinct()
    )
    phase_metrics = [collect_metrics("STAGED", stage)]
    for phase in ("SWAPPED", "RESTORED"):
        stage = target.exchange(stage, part_num)
        phase_metrics.append(collect_metrics(phase, stage))
    return create_small_dataframe(spark, phase_metrics, _PHASES)

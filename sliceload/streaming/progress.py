"""Track the progress of each run in a continuously updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sliceload.monitoring.runs import SLICE_KEY
from sliceload.monitoring.timings import EVENT_ORDER
from sliceload.sinks.layered import latest
from sliceload.streaming.base import LayeredStreamJob, build_run_id_filter
from sliceload.workspace import Workspace

_SLICE_STATE_SCHEMA = """
    run_id bigint, part_num int, logged_at timestamp_ntz, event_id bigint, status string,
    n_rows bigint"""
_PROGRESS_SCHEMA = """
    run_id bigint, n_waiting bigint, n_loading bigint, n_loaded bigint, n_failed bigint,
    n_rows bigint, batch_id int"""


class RunProgressJob(LayeredStreamJob):
    """Counts each run's waiting, loading, loaded and failed slices from its audit events.

    A slice's latest event determines its state, so only that event is kept, and duplicate or late
    events need no special handling.
    """

    def __init__(self, workspace: Workspace, slices: DataFrame):
        super().__init__(workspace)
        self.planned = slices.select(*SLICE_KEY)
        self.states = self._layered(
            "slice_states", _SLICE_STATE_SCHEMA, latest(SLICE_KEY, EVENT_ORDER)
        )
        self.progress = self._layered(
            "run_progress", _PROGRESS_SCHEMA, latest(["run_id"], ["batch_id"])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("isnotnull(part_num)").select(
            *SLICE_KEY, *EVENT_ORDER, "status", "n_rows"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.add(batch_df, batch_id)
        run_filter = build_run_id_filter(batch_df)
        progress_df = (
            self.states.read(run_filter)
            .join(run_filter.pick(self.planned), list(SLICE_KEY), "full")
            .groupBy("run_id")
            .agg(
                expr("count_if(isnull(status)) AS n_waiting"),
                expr("count_if(status = 'STARTED') AS n_loading"),
                expr("count_if(status = 'SUCCESS') AS n_loaded"),
                expr("count_if(status = 'ERROR') AS n_failed"),
                expr("coalesce(sum(IF(status = 'SUCCESS', n_rows, 0)), 0) AS n_rows"),
            )
        )
        self.progress.add(progress_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.progress.read().drop("batch_id")

"""Streaming counts of slice events, for each source's latest run and for each link and hour.

An event can be redelivered at any time, so deduplication must retain every event ID. The IDs are
stored in a table rather than in streaming state, which would grow without bound on the executors.
Duplicates of an event share the same run and hour, so each batch re-aggregates only the runs or
hours it contains. This also makes batch replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sliceload.functions.times import hour_start
from sliceload.monitoring.runs import RUN_ORDER, counter_names, with_db_link
from sliceload.sinks.layered import BatchKeyFilter, latest
from sliceload.streaming.base import LayeredStreamJob, build_run_id_filter
from sliceload.workspace import Workspace

_EVENT_SCHEMA = "run_id bigint, event_id bigint, status string"


class SourceCountersJob(LayeredStreamJob):
    """Maintains the COMPLETED and ERROR counters for the latest run of each source and link."""

    def __init__(self, workspace: Workspace, runs_df: DataFrame):
        super().__init__(workspace)
        self.runs = runs_df
        self.events = self._layered("counted_events", _EVENT_SCHEMA)
        self.counters = self._layered(
            "counters",
            "name string, started_at timestamp_ntz, run_id bigint, n_events bigint",
            latest(["name"], [*RUN_ORDER, "n_events"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("isnotnull(part_num)").select(
            "event_id", "run_id", "status"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.add(batch_df, batch_id)
        run_filter = build_run_id_filter(batch_df)
        run_counts_df = (
            self.events.read(run_filter)
            .groupBy("run_id")
            .agg(
                expr("count_if(status = 'SUCCESS') AS n_loaded"),
                expr("count_if(status = 'ERROR') AS n_failed"),
            )
        )
        counters_df = counter_names(
            run_counts_df.join(run_filter.pick(self.runs), "run_id")
        ).selectExpr(
            "name", *RUN_ORDER, "IF(counter = 'ERROR', n_failed, n_loaded) AS n_events"
        )
        self.counters.add(counters_df, batch_id)

    def read(self) -> DataFrame:
        return self.counters.read().selectExpr(
            "name", "STRING(n_events) AS value", "run_id"
        )


class LinkThroughputJob(LayeredStreamJob):
    """Keeps the slices loaded and failed and the rows loaded per link and clock hour."""

    def __init__(self, workspace: Workspace, runs_df: DataFrame):
        super().__init__(workspace)
        self.runs = runs_df
        self.events = self._layered(
            "endings", f"hour_start timestamp_ntz, {_EVENT_SCHEMA}, n_rows bigint"
        )
        self.hours = self._layered(
            "link_hours",
            """db_link string, hour_start timestamp_ntz, n_loaded bigint, n_failed bigint,
               n_rows bigint, batch_id int""",
            latest(["db_link", "hour_start"], ["batch_id"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            "isnotnull(part_num) AND status IN ('SUCCESS', 'ERROR')"
        ).select(
            "event_id",
            "run_id",
            "status",
            "n_rows",
            hour_start("logged_at").alias("hour_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.add(batch_df, batch_id)
        hour_filter = BatchKeyFilter(batch_df, "hour_start", "DATE(hour_start)")
        raw_events_df = hour_filter.pick(self.events.table.read())
        hourly_df = (
            with_db_link(
                self.events.read(hour_filter), self.runs, raw_events_df, "left"
            )
            .groupBy("db_link", "hour_start")
            .agg(
                expr("count_if(status = 'SUCCESS') AS n_loaded"),
                expr("count_if(status = 'ERROR') AS n_failed"),
                expr("coalesce(sum(IF(status = 'SUCCESS', n_rows, 0)), 0) AS n_rows"),
            )
        )
        self.hours.add(hourly_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read().drop("batch_id")

"""Alerts for slices that start but do not finish within a timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sliceload.functions.numbers import floor_div
from sliceload.functions.times import MICROS_PER_SECOND, epoch_micros
from sliceload.monitoring.runs import SLICE_KEY
from sliceload.operators.skew import salted_join
from sliceload.sinks.layered import latest
from sliceload.streaming.base import LayeredStreamJob, build_run_id_filter
from sliceload.workspace import Workspace

_SLICE_TIME_SCHEMA = "run_id bigint, part_num int, logged_at timestamp_ntz"
_START_EVENT_COLUMNS = ("event_id", *SLICE_KEY, "logged_at")


class StalledSlicesJob(LayeredStreamJob):
    """Tracks STARTED events whose slice logs no terminal event (SUCCESS or ERROR) by the deadline.

    Only event time is used. A start is overdue once the maximum event time passes its deadline.
    Its alert is retracted if a late-arriving terminal event was logged within the deadline.
    """

    def __init__(self, workspace: Workspace, minutes: int = 30):
        super().__init__(workspace)
        self.minutes = minutes
        self.clock = self._layered(
            "event_clock", "logged_at timestamp_ntz", _get_max_event_time
        )
        self.answers = self._layered("answers", _SLICE_TIME_SCHEMA)
        self.waiting = self._layered(
            "waiting_starts",
            f"{_SLICE_TIME_SCHEMA}, event_id bigint, deadline timestamp_ntz, answered boolean",
            latest(["run_id", "event_id"], ["answered"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_START_EVENT_COLUMNS, "status")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record new unmatched starts, and pending starts that now match a terminal event."""
        self.clock.add(batch_df, batch_id)
        events_df = batch_df.where("isnotnull(part_num)")
        self.answers.add(events_df.where("status IN ('SUCCESS', 'ERROR')"), batch_id)
        run_filter = build_run_id_filter(events_df)
        pending_df = self.waiting.read(run_filter).where("NOT answered")
        starts_df = (
            pending_df.selectExpr(*_START_EVENT_COLUMNS, "true AS was_waiting")
            .union(
                events_df.where("status = 'STARTED'").selectExpr(
                    *_START_EVENT_COLUMNS, "false"
                )
            )
            .withColumn(
                "deadline", expr(f"logged_at + INTERVAL {self.minutes} MINUTES")
            )
        )
        flagged_df = self._with_answered(starts_df, self.answers.read(run_filter))
        self.waiting.add(flagged_df.where("answered = was_waiting"), batch_id)

    def read(self) -> DataFrame:
        is_overdue = ~col("answered") & (col("deadline") < self.clock.read().scalar())
        return (
            self.waiting.read()
            .where(is_overdue)
            .select("event_id", *SLICE_KEY, "deadline")
        )

    def _with_answered(
        self, starts_df: DataFrame, terminal_events_df: DataFrame
    ) -> DataFrame:
        """Add ``answered``: whether a terminal event falls between the start and its deadline.

        Event time is bucketed into periods as long as the timeout. A start has a match if and only
        if the last terminal event of its period or the first of the next period is in that range.
        Each start therefore joins to at most one row, however often its slice was retried.
        """

        def with_period(df: DataFrame) -> DataFrame:
            period = floor_div("micros", self.minutes * 60 * MICROS_PER_SECOND)
            return df.withColumn("micros", epoch_micros("logged_at")).withColumn(
                "period", period
            )

        stack_periods_sql = "stack(2, period, true, period - 1, false) AS (period, own)"
        period_bounds_df = (
            with_period(terminal_events_df)
            .selectExpr(*SLICE_KEY, "logged_at", stack_periods_sql)
            .groupBy(*SLICE_KEY, "period")
            .agg(
                expr("max(IF(own, logged_at, NULL)) AS last_own"),
                expr("min(IF(own, NULL, logged_at)) AS first_next"),
            )
        )
        joined_df = salted_join(
            with_period(starts_df), period_bounds_df, [*SLICE_KEY, "period"], "left"
        )
        is_within_deadline = expr(
            "(last_own >= logged_at OR first_next <= deadline) IS TRUE"
        )
        return joined_df.withColumn("answered", is_within_deadline)


def _get_max_event_time(events_df: DataFrame) -> DataFrame:
    return events_df.agg(F.max("logged_at").alias("logged_at"))

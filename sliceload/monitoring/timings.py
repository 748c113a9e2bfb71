"""Duration and concurrency metrics for slice loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sliceload.functions.times import MICROS_PER_SECOND, micros_between
from sliceload.monitoring.runs import SLICE_KEY, with_db_link
from sliceload.operators.ordered import (
    group_sum,
    max_before,
    prepare_ordered_rows,
    running_sum,
)
from sliceload.operators.profiling import approximate_quantiles
from sliceload.operators.skew import measure_skew, salted_join
from sliceload.storage import materialize

EVENT_ORDER = ("logged_at", "event_id")


def extract_attempts(events: DataFrame) -> DataFrame:
    """Return one row per SUCCESS or ERROR event that directly follows its slice's STARTED event.

    Each row has the terminal event's ID and status, ``began_at``, ``ended_at`` and the duration in
    ``micros``.
    """
    slice_events = events.where("isnotnull(part_num)").select(
        *SLICE_KEY, *EVENT_ORDER, "status"
    )
    return (
        prepare_ordered_rows(
            slice_events.distinct(), EVENT_ORDER, SLICE_KEY, sample_from=slice_events
        )
        .add(previous=max_before("struct(logged_at, event_id, status)"))
        .rows.where("status IN ('SUCCESS', 'ERROR') AND previous.status = 'STARTED'")
        .select(*SLICE_KEY, "event_id", "status", "previous.logged_at", "logged_at")
        .toDF(*SLICE_KEY, "event_id", "status", "began_at", "ended_at")
        .withColumn("micros", micros_between("began_at", "ended_at"))
    )


def get_successful_attempts(events: DataFrame) -> DataFrame:
    """Return the successful attempts with their duration in ``micros`` and ``seconds``."""
    return (
        extract_attempts(events)
        .where("status = 'SUCCESS'")
        .selectExpr(
            "event_id", *SLICE_KEY, "micros", f"micros / {MICROS_PER_SECOND} AS seconds"
        )
    )


def find_stragglers(events: DataFrame, slices: DataFrame, factor: int = 3) -> DataFrame:
    """Return successful attempts that took more than ``factor`` times their run's exact median.

    The median is selected by rank so that it scales to very large runs, and compared in integer
    microseconds to avoid floating-point error.
    """
    attempts = materialize(get_successful_attempts(events))
    median_weight = "INT(rank = (n + 1) div 2) + INT(rank = n div 2 + 1)"
    stragglers = (
        prepare_ordered_rows(attempts, ["micros", "event_id"], ["run_id"])
        .add(rank=running_sum("1"), n=group_sum("1"))
        .add(twice_median=group_sum(f"micros * ({median_weight})"))
        .rows.where(f"2 * micros > {factor} * twice_median")
    )
    slice_sizes = slices.select(*SLICE_KEY, "planned_blocks")
    return salted_join(
        stragglers, slice_sizes, SLICE_KEY, "left", measure_skew(attempts, SLICE_KEY)
    ).selectExpr(
        "event_id",
        *SLICE_KEY,
        "seconds",
        f"twice_median / {2 * MICROS_PER_SECOND} AS median_seconds",
        "planned_blocks",
    )


def parallel_efficiency(events: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the measured and planned parallel speedup for each run with timed slices.

    A run takes as long as its slowest slice, so the speedup is the sum of slice durations divided
    by the maximum. A gap from the planned speedup means block counts were a poor proxy for the work.
    """
    attempts_by_run = get_successful_attempts(events).groupBy("run_id")
    measured = attempts_by_run.agg(
        expr("count(*) AS n_attempts"),
        expr("max(seconds) AS longest_seconds"),
        expr("try_divide(sum(micros), max(micros)) AS speed_up"),
    )
    planned = slices.groupBy("run_id").agg(
        expr("try_divide(sum(planned_blocks), max(planned_blocks)) AS planned_speed_up")
    )
    return measured.join(planned, "run_id", "left")


def duration_quantiles(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 slice load durations per link."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    attempts = with_db_link(get_successful_attempts(events), runs, events)
    return approximate_quantiles(
        attempts, "micros", list(probabilities.values()), ["db_link"]
    ).selectExpr(
        "db_link",
        "n_rows AS n_attempts",
        *(
            f"quantiles[{i}] / {MICROS_PER_SECOND} AS {name}"
            for i, name in enumerate(probabilities)
        ),
    )


def peak_sessions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return peak concurrent attempts per link and day, and the first start time at that peak."""
    session_deltas = materialize(
        with_db_link(extract_attempts(events).where("micros > 0"), runs, events)
        .selectExpr(
            "db_link", "stack(2, began_at, 1, ended_at, -1) AS (moment, change)"
        )
        .groupBy("db_link", "moment")
        .agg(expr("count_if(change > 0) AS starts"), F.sum("change").alias("change"))
    )
    return (
        prepare_ordered_rows(session_deltas, ["moment"], ["db_link"])
        .add(sessions=running_sum("change"))
        .rows.where("starts > 0")
        .groupBy("db_link", expr("DATE(moment) AS load_day"))
        .agg(
            expr("sum(starts) AS n_attempts"),
            expr("max(sessions) AS peak_sessions"),
            expr("min_by(moment, struct(-sessions, moment)) AS peak_at"),
        )
    )

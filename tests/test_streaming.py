"""Tests for streaming jobs with late, duplicate and out-of-order input and a crash in the last batch."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from sliceload import Workspace
from sliceload.operators.slicing import RangePlan
from sliceload.sinks import layered
from sliceload.sources.tables import SCHEMAS
from sliceload.storage import materialize
from sliceload.streaming.base import read_file_stream, build_run_id_filter
from sliceload.streaming.changes import ChangeApplyJob
from sliceload.streaming.copy import ContinuousCopyJob
from sliceload.streaming.counters import LinkThroughputJob, SourceCountersJob
from sliceload.streaming.params import ParamMergeJob
from sliceload.streaming.progress import RunProgressJob
from sliceload.streaming.stalls import StalledSlicesJob
from tests.support import to_multiset, frame, get_plan_text

EVENTS_SCHEMA = SCHEMAS["load_audit"]


def at(minutes):
    return datetime(2025, 1, 31, 23) + timedelta(minutes=minutes)


def make_event(event_id, run_id, part_num, status, minutes, n_rows=None):
    return event_id, run_id, part_num, status, at(minutes), n_rows, None


def run_two_batches_with_replay(
    workspace, create_job, schema, first_batch, second_batch
):
    """Return the job's output after each of two batches. The second crashes before commit and is replayed."""
    spark = workspace.spark
    input_path = workspace.path("inbox")
    frame(spark, first_batch, schema).write.parquet(input_path)
    create_job().catch_up(read_file_stream(spark, input_path, schema))
    after_first = to_multiset(create_job().read())

    frame(spark, second_batch, schema).write.parquet(input_path, mode="append")
    crashing_job = create_job()
    original_apply = crashing_job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("made to fail")

    crashing_job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made to fail"):
        crashing_job.catch_up(read_file_stream(spark, input_path, schema))
    create_job().catch_up(read_file_stream(spark, input_path, schema))
    return after_first, to_multiset(create_job().read())


@pytest.fixture
def runs(spark):
    rows = [
        (1, at(0), "a.b", None),
        (5000, at(5), "A.B", "mainline"),
        (3, at(0), None, "far"),
    ]
    schema = (
        "run_id bigint, started_at timestamp_ntz, source_table string, db_link string"
    )
    return frame(spark, rows, schema)


def test_workspace_cannot_be_reused_by_another_job_type(workspace, runs):
    SourceCountersJob(workspace, runs)
    with pytest.raises(ValueError, match="belongs to a SourceCounters"):
        LinkThroughputJob(workspace, runs)


@pytest.mark.parametrize(
    "kind", [RunProgressJob, SourceCountersJob, LinkThroughputJob, StalledSlicesJob]
)
def test_batch_without_slice_events_is_noop(spark, workspace, runs, kind):
    static_dfs = (
        [] if kind is StalledSlicesJob else [runs.selectExpr("*", "1 AS part_num")]
    )
    job = kind(workspace, *static_dfs)
    job.apply(
        job.prepare(frame(spark, [make_event(1, 1, None, "ERROR", 0)], EVENTS_SCHEMA)),
        0,
    )
    assert job.read().isEmpty()


def test_layers_are_compacted_periodically_and_superseded_layers_can_be_removed(
    spark, workspace
):
    job = ParamMergeJob(workspace, frame(spark, [], SCHEMAS["param_store"]))
    for batch_id in (0, 1, 8, 9, 16, 16, 64):
        calls = [
            (batch_id, at(batch_id), "SET", name, str(batch_id)) for name in ("a", "A")
        ]
        job.apply(job.prepare(frame(spark, calls, SCHEMAS["param_calls"])), batch_id)
    layered_table = job.latest.table
    assert layered_table.partitions() == {16, 64}
    assert to_multiset(job.remove_superseded().values()) == {"LIVE": 2, "REMOVED": 7}
    assert (layered_table.unused_folders(), len(layered_table.stages.all())) == ([], 2)
    assert layered_table.read().count() == 2
    assert to_multiset(job.read()) == to_multiset([("A", "64", None)])


@pytest.mark.parametrize(
    "kind",
    [
        RunProgressJob,
        SourceCountersJob,
        LinkThroughputJob,
        StalledSlicesJob,
        ParamMergeJob,
    ],
)
def test_rows_written_per_batch_do_not_grow_with_history(spark, kind):
    def count_rows_written(n_runs):
        history_df = spark.range(n_runs, numPartitions=1).selectExpr(
            *(
                "id AS run_id",
                "id AS event_id",
                "id AS call_id",
                "1 AS part_num",
                "5L AS n_rows",
            ),
            "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01') AS logged_at",
            *(
                "logged_at AS started_at",
                "logged_at AS called_at",
                "'SET' AS call_type",
            ),
            *(
                "STRING(id) AS source_table",
                "'x' AS db_link",
                "STRING(id) AS name",
                "'' AS value",
            ),
            "IF(id % 2 = 0, 'STARTED', 'SUCCESS') AS status",
        )
        static_dfs = {
            StalledSlicesJob: [],
            ParamMergeJob: [history_df.select("name", "value")],
        }.get(kind, [history_df])
        job = kind(Workspace.fresh(spark, "test"), *static_dfs)
        job.apply(job.prepare(history_df), 0)
        existing_files = [
            path for sink in job.tables for path in sink.table.read().inputFiles()
        ]
        late_df = history_df.where(f"run_id IN (0, 1, {n_runs - 1})").withColumn(
            "status", lit("ERROR")
        )
        job.apply(
            job.prepare(late_df.withColumn("event_id", col("event_id") + n_runs)), 1
        )
        is_new_file = ~col("_metadata.file_name").isin(
            [path.rpartition("/")[2] for path in existing_files]
        )
        return sum(sink.table.read().where(is_new_file).count() for sink in job.tables)

    assert 3 <= count_rows_written(1000) == count_rows_written(10_000) <= 9


def test_run_id_filter_prunes_range_between_late_and_current_keys(spark, monkeypatch):
    stored_df = materialize(spark.range(100_000).toDF("run_id"))
    batch_df = frame(spark, zip([3, 7, 99_000]), "run_id bigint")
    filtered_df = build_run_id_filter(batch_df).pick(stored_df)
    assert "LessThanOrEqual(run_id,7)" in get_plan_text(filtered_df)
    assert to_multiset(filtered_df) == to_multiset(batch_df)
    monkeypatch.setattr(layered, "MAX_BROADCAST_KEYS", 0)
    assert to_multiset(build_run_id_filter(batch_df).pick(stored_df)) == to_multiset(
        batch_df
    )


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(spark, workspace):
    initial_df = frame(spark, [(1, "a"), (2, "a"), (3, "a")], "id int, v string")
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: ChangeApplyJob(workspace, initial_df, ["id"]),
        "change_id bigint, commit_no bigint, change_type string, id int, v string",
        [
            (1, 5, "UPDATE", 1, None),
            (2, 5, "DELETE", 2, None),
            (3, None, "DELETE", 3, None),
        ],
        [
            (7, 4, "UPDATE", 1, "old"),
            (8, 4, "INSERT", 2, "old"),
            (9, 4, "UPDATE", 4, "new"),
        ],
    )
    assert after_first == to_multiset([(1, None, 5), (3, "a", None)])
    assert after_second == to_multiset([(1, None, 5), (3, "a", None), (4, "new", 4)])


def test_rows_are_copied_and_audited_exactly_once(workspace):
    def create_job():
        plan = RangePlan(("id",), (("5",),), (1, 1))
        return ContinuousCopyJob(
            workspace, "S.T", workspace.target("id bigint"), plan, "id <> 0"
        )

    after_first, after_second = run_two_batches_with_replay(
        workspace, create_job, "id bigint", zip([0, 1, 7]), zip([1, 1, 2])
    )
    assert after_first == to_multiset([(1, 1), (7, 2)])
    assert after_second == to_multiset([(1, 1), (1, 1), (1, 1), (2, 1), (7, 2)])
    audit_df = workspace.audit.slices().select("batch_id", "part_num", "n_rows")
    assert to_multiset(audit_df) == to_multiset(
        [(0, 1, 1), (0, 2, 1), (1, 1, 3), (1, 2, 0)]
    )


def test_slice_status_reflects_latest_event(spark, workspace):
    slices_df = frame(
        spark, [(1, 1), (1, 2), (1, 3), (2, 1)], "run_id bigint, part_num int"
    )
    success_event = make_event(4, 1, 1, "SUCCESS", 9, 70)
    retry_event = make_event(7, 1, 2, "STARTED", 3)
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: RunProgressJob(workspace, slices_df),
        EVENTS_SCHEMA,
        [
            success_event,
            make_event(5, 1, 2, "ERROR", 3),
            make_event(6, 9000, 1, "ERROR", 3),
        ],
        [
            success_event,
            make_event(1, 1, 1, "ERROR", 2),
            retry_event,
            make_event(8, 2, None, "ERROR", 3),
        ],
    )
    assert after_first == to_multiset([(1, 1, 0, 1, 1, 70), (9000, 0, 0, 0, 1, 0)])
    assert after_second == to_multiset([(1, 1, 1, 1, 0, 70), (9000, 0, 0, 0, 1, 0)])


def test_counters_reset_on_new_run_and_ignore_older_runs(workspace, runs):
    old_run_event = make_event(1, 1, 1, "SUCCESS", 1)
    new_run_event = make_event(3, 5000, 1, "ERROR", 6)
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: SourceCountersJob(workspace, runs),
        EVENTS_SCHEMA,
        [
            old_run_event,
            old_run_event,
            make_event(2, 3, 1, "SUCCESS", 1),
            make_event(5, 5000, None, "ERROR", 6),
        ],
        [new_run_event, new_run_event, make_event(4, 1, 2, "SUCCESS", 9)],
    )
    assert after_first == to_multiset(
        [("A.B@MAINLINE:COMPLETED", "1", 1), ("A.B@MAINLINE:ERROR", "0", 1)]
    )
    assert after_second == to_multiset(
        [("A.B@MAINLINE:COMPLETED", "0", 5000), ("A.B@MAINLINE:ERROR", "1", 5000)]
    )


def test_late_events_update_their_hourly_window(workspace, runs):
    early_event = make_event(1, 1, 1, "SUCCESS", 0, 10)
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: LinkThroughputJob(workspace, runs),
        EVENTS_SCHEMA,
        [early_event, make_event(2, 77, 1, "ERROR", 60_000, 5)],
        [
            early_event,
            make_event(3, 5000, 1, "SUCCESS", 59, 1),
            make_event(4, 1, 2, "ERROR", 60),
        ],
    )
    unknown_link_row = (None, at(60_000), 0, 1, 0)
    assert after_first == to_multiset([("MAINLINE", at(0), 1, 0, 10), unknown_link_row])
    assert after_second == to_multiset(
        [("MAINLINE", at(0), 2, 0, 11), ("MAINLINE", at(60), 0, 1, 0), unknown_link_row]
    )


def test_stale_set_call_does_not_overwrite_newer_value_or_undo_reset(spark, workspace):
    initial_rows = [("a", "0", "x"), ("b", "0", "x"), ("c", "0", "x"), (None, "0", "x")]
    initial_df = frame(spark, initial_rows, SCHEMAS["param_store"])
    earlier, later = at(1), at(5)
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: ParamMergeJob(workspace, initial_df),
        SCHEMAS["param_calls"],
        [
            (4, later, "SET", "A", "new"),
            (5, later, "RESET", "B", None),
            (6, later, "SET", "c", None),
        ],
        [
            (1, earlier, "SET", "a", "old"),
            (2, later, "SET", "b", "old"),
            (3, earlier, "RESET", "c", None),
        ],
    )
    assert after_first == to_multiset(
        [("a", "new", "x"), ("c", None, "x"), initial_rows[3]]
    )
    assert after_second == to_multiset(
        [("a", "new", "x"), ("C", None, None), initial_rows[3]]
    )


def test_stall_alerts_use_event_time_and_are_retracted_by_late_events(workspace):
    start_events = [
        make_event(n, 1, n, "STARTED", minutes)
        for n, minutes in ((1, 5), (2, 5), (3, 10))
    ]
    after_first, after_second = run_two_batches_with_replay(
        workspace,
        lambda: StalledSlicesJob(workspace),
        EVENTS_SCHEMA,
        [*start_events, make_event(9, 1, 4, "SUCCESS", 40)],
        [
            make_event(4, 1, 4, "STARTED", 10),
            make_event(7, 1, 1, "ERROR", 35),
            make_event(8, 1, 2, "SUCCESS", 41),
        ],
    )
    assert after_first == to_multiset([(1, 1, 1, at(35)), (2, 1, 2, at(35))])
    assert after_second == to_multiset([(2, 1, 2, at(35)), (3, 1, 3, at(40))])

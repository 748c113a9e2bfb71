"""Tests for repairs, window reloads, merges and compaction of a loaded target table."""

from datetime import datetime

import pytest

from sliceload import Source, Target, splits
from sliceload.errors import StageMismatch
from sliceload.plans import maintenance
from sliceload.storage import materialize
from tests.support import to_multiset, inject_read_failure, frame

SCHEMA = "id bigint, at timestamp_ntz"
JAN, FEB, MAR, APR = (datetime(2025, month, 20) for month in (1, 2, 3, 4))


def loaded(workspace, rows):
    return workspace.target_holding(
        frame(workspace.spark, rows, f"{SCHEMA}, part_num int")
    )


def files(target):
    return {
        (row.part_num, row.file)
        for row in maintenance.count_rows_per_file(target.read()).collect()
    }


class TableFailingAfterOneSwap(Target):
    def swap_in(self, stage, parts):
        super().swap_in(stage, [max(part for part in parts if part is not None)])
        raise OSError("made to fail")


def test_repair_reloads_only_mismatched_slices(spark, workspace):
    source = Source(
        "S.T", frame(spark, [(1, JAN), (2, FEB), (3, FEB), (4, MAR)], SCHEMA)
    )
    target = loaded(
        workspace, [(1, JAN, 1), (2, FEB, 2), (2, FEB, 2), (9, APR, 4), (9, APR, None)]
    )
    untouched_files = {entry for entry in files(target) if entry[0] == 1}

    def repair():
        plan = splits.build_month_plan("at")
        return maintenance.repair_slices(source, target, plan, audit=workspace.audit)

    reloaded_df = repair().where("outcome = 'RELOADED'").select("part_num", "old_rows")
    assert to_multiset(reloaded_df) == to_multiset([(2, 2), (3, 0), (4, 1), (None, 1)])
    assert to_multiset(target.read()) == to_multiset(
        [(1, JAN, 1), (2, FEB, 2), (3, FEB, 2), (4, MAR, 3)]
    )
    assert untouched_files < files(target)
    assert {row.outcome for row in repair().collect()} == {"KEPT"}
    audit_df = workspace.audit.slices().select("part_num", "n_rows")
    assert to_multiset(audit_df) == to_multiset([(2, 2), (3, 1), (4, 0), (None, 0)])


def test_restarted_window_reload_reuses_cutoff_and_is_idempotent(spark, workspace):
    cutoff = datetime(2025, 2, 10)
    source = Source(
        "S.T", frame(spark, [(1, JAN), (2, cutoff), (3, FEB), (4, APR)], SCHEMA)
    )
    target = loaded(
        workspace, [(0, JAN, 1), (3, FEB, None), (5, None, None), (6, JAN, 32)]
    )
    untouched_files = {entry for entry in files(target) if entry[0] == 1}

    def reload(table):
        run_options = {"audit": workspace.audit, "run_id": "daily"}
        maintenance.reload_window(source, table, "at", 10, 32, **run_options)

    with pytest.raises(OSError, match="made to fail"):
        reload(TableFailingAfterOneSwap(spark, target.name))
    for _ in range(2):
        reload(target)
        unchanged = [(0, JAN, 1), (5, None, None), (6, JAN, 32)]
        assert to_multiset(target.read()) == to_multiset(
            [*unchanged, (2, cutoff, 32), (3, FEB, 32), (4, APR, 32)]
        )
    assert untouched_files < files(target)
    assert workspace.audit.recall("daily", "window")["cutoff"] == "2025-02-10"


def test_window_reload_backfills_target_with_only_null_timestamps(spark, workspace):
    source = Source("S.T", frame(spark, [(1, JAN), (2, None)], SCHEMA))
    target = loaded(workspace, [(3, None, 1)])
    maintenance.reload_window(source, target, "at", 10, 32, audit=workspace.audit)
    assert to_multiset(target.read()) == to_multiset([(3, None, 1), (1, JAN, 32)])


def test_reslice_interrupted_between_swaps_resumes_from_staged_data(spark, workspace):
    target = loaded(workspace, [(1, JAN, 2), (2, JAN, 7), (3, JAN, None), (4, JAN, 1)])

    def reslice(table, run_id):
        split = splits.by_blocks("id", 1)
        maintenance.reslice(table, 2, split, audit=workspace.audit, run_id=run_id)

    with pytest.raises(OSError, match="made to fail"):
        reslice(TableFailingAfterOneSwap(spark, target.name), "first")
    for run_id in ("first", "again"):
        reslice(target, run_id)
        assert to_multiset(target.read()) == to_multiset(
            [(1, JAN, 1), (2, JAN, 1), (3, JAN, 2), (4, JAN, 2)]
        )
        assert target.partitions() == {1, 2}


def test_merge_records_change_counts_and_preserves_target_on_failure(spark, workspace):
    existing = [(1, JAN, 1), (2, JAN, 1), (2, JAN, 2), (3, JAN, 3), (None, JAN, 3)]
    versions = [(1, JAN, 1), (2, MAR, 1), (2, None, 2), (4, FEB, 1), (None, FEB, 1)]
    source_df = materialize(frame(spark, versions, f"{SCHEMA}, v int"))
    target = loaded(workspace, existing)

    def sync(df):
        source = Source("S.T", df)
        maintenance.sync_by_key(
            source, target, "id", ["v"], audit=workspace.audit, run_id="r"
        )

    with pytest.raises(Exception, match="made to fail"):
        sync(inject_read_failure(source_df, "at", "id = 4"))
    assert to_multiset(target.read()) == to_multiset(existing)
    sync(source_df)
    assert to_multiset(target.read()) == to_multiset(
        [existing[0], (2, None, 1), (2, None, 2), existing[4], (4, FEB, 0)]
    )
    assert workspace.audit.recall("r", "changes") == {
        "inserted": 1,
        "updated": 2,
        "deleted": 1,
    }


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, workspace):
    existing = [(1, JAN, 1), (2, FEB, 1), (2, JAN, None), (3, JAN, 3), (None, JAN, 4)]
    source = Source("S.T", frame(spark, [(1, JAN), (2, FEB)], SCHEMA))
    target = loaded(workspace, existing)
    old_locations = target.locations()
    merged_df = maintenance.sync_by_key(
        source, target, "id", ["at"], audit=workspace.audit
    )
    unchanged = [(*row, "KEPT") for row in (existing[0], existing[1], existing[4])]
    assert to_multiset(merged_df) == to_multiset(
        [*unchanged, (2, FEB, None, "UPDATED")]
    )
    new_locations = target.locations()
    assert {
        part for part in old_locations if old_locations[part] != new_locations[part]
    } == {None, 3}
    rerun_df = maintenance.sync_by_key(
        source, target, "id", ["at"], audit=workspace.audit
    )
    assert to_multiset(rerun_df) == to_multiset([*unchanged, (2, FEB, None, "KEPT")])
    assert target.locations() == new_locations


@pytest.fixture
def fragmented(spark, workspace):
    df = spark.range(120, numPartitions=6)
    part_num_expr = (
        "CASE WHEN id % 12 = 0 THEN 1 WHEN id % 12 > 1 THEN 2 END AS part_num"
    )
    target = workspace.target_holding(df.selectExpr("id", part_num_expr))
    target.append(
        spark.range(37, numPartitions=1).selectExpr(
            "id", "IF(id < 5, 3, 4) AS part_num"
        )
    )
    return target


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_compaction_minimizes_file_count(
    workspace, fragmented, monkeypatch, max_broadcast
):
    monkeypatch.setattr(maintenance, "MAX_BROADCAST_FILES", max_broadcast)
    original_rows = to_multiset(fragmented.read())
    untouched_files = {entry for entry in files(fragmented) if entry[0] == 3}
    maintenance.compact(fragmented, 30, audit=workspace.audit)
    assert to_multiset(fragmented.read()) == original_rows
    assert untouched_files < files(fragmented)
    assert to_multiset(
        maintenance.count_rows_per_file(fragmented.read()).drop("file")
    ) == to_multiset(
        [
            (None, 10),
            (1, 10),
            (2, 30),
            (2, 30),
            (2, 30),
            (2, 10),
            (3, 5),
            (4, 30),
            (4, 2),
        ]
    )


def test_compaction_aborts_when_staged_data_is_missing_rows(
    spark, workspace, fragmented
):
    class RowDroppingTarget(Target):
        def stage(self, rows, **options):
            return super().stage(rows.where("id <> 50"), **options)

    original_files = files(fragmented)
    with pytest.raises(StageMismatch):
        maintenance.compact(
            RowDroppingTarget(spark, fragmented.name), 30, audit=workspace.audit
        )
    assert files(fragmented) == original_files

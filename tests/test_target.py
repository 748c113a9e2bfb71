"""Tests for staging, swapping and appending partitions."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sliceload import Target, clean_up
from sliceload.errors import BadColumns, BadTarget
from sliceload.storage import HadoopFileSystem
from tests.support import to_multiset, configured, inject_read_failure, frame

SCHEMA = "id bigint, part_num int"
EXISTING_ROWS = [(1, 1), (2, 2), (3, None), (4, -1)]


@pytest.fixture
def target(spark, workspace):
    return workspace.target_holding(frame(spark, EXISTING_ROWS, SCHEMA))


def test_staged_data_is_compressed_and_not_visible_until_swapped_in(spark, target):
    stage = target.stage(frame(spark, [(10, 1), (11, None), (12, 5), (13, -1)], SCHEMA))
    assert all(
        ".zstd." in path
        for path in stage.rows.inputFiles() + target.read().inputFiles()
    )
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)

    target.swap_in(stage, [1, 2, None, 5])
    assert to_multiset(target.read()) == to_multiset(
        [(10, 1), (11, None), (12, 5), (4, -1)]
    )


@pytest.mark.parametrize("part_num", [1, None, 9])
def test_partition_exchange_is_reversible(spark, target, part_num):
    replaced = target.exchange(
        target.stage(frame(spark, [(10, part_num)], SCHEMA)), part_num
    )
    assert to_multiset(replaced.rows) == to_multiset(
        row for row in EXISTING_ROWS if row[1] == part_num
    )
    assert to_multiset(target.exchange(replaced, part_num).rows) == to_multiset(
        [(10, part_num)]
    )
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


def test_dropped_rows_do_not_reappear_after_insert(spark, target):
    target.replace_all(target.stage(frame(spark, [(10, 1)], SCHEMA)))
    assert target.partitions() == {1}
    spark.sql(f"INSERT INTO {target.name} VALUES (11, 1), (12, 2)")
    assert to_multiset(target.read()) == to_multiset([(10, 1), (11, 1), (12, 2)])


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_full_refresh_drops_all_old_partitions(spark, target, overwrite_mode):
    target.swap_in(target.stage(frame(spark, [(10, 1), (11, 2)], SCHEMA)), [1, 2])
    with configured(
        spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    ):
        target.full_refresh(frame(spark, [(20, 1)], SCHEMA))
    target.append(frame(spark, [(21, 2)], SCHEMA))
    assert to_multiset(target.read()) == to_multiset([(20, 1), (21, 2)])
    assert target.partitions() == {1, 2}


def test_replaced_folders_are_listed_but_not_deleted(spark, target):
    for new_id in (10, 11):
        target = Target(spark, target.name)
        target.replace_all(target.stage(frame(spark, [(new_id, 1)], SCHEMA)))
    unused_folders = target.unused_folders()
    assert all(Path(urlparse(folder).path).is_dir() for folder in unused_folders)
    assert to_multiset(spark.read.parquet(*unused_folders)) == to_multiset(
        zip([1, 2, 3, 4, 10])
    )


def test_append_once_is_idempotent_after_failure_between_file_moves(
    spark, workspace, target, monkeypatch
):
    df = frame(spark, [(10, 1), (11, 7)], SCHEMA)
    receipt_path = workspace.path("receipt.json")
    original_move = HadoopFileSystem.move

    def fail_on_last_move(fs, source, destination):
        if "part_num=7" in destination:
            raise OSError("made to fail")
        original_move(fs, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(HadoopFileSystem, "move", fail_on_last_move)
        target.append_once(df, receipt_path)
    for _ in range(2):
        assert target.append_once(df, receipt_path) == {1: 1, 7: 1}
        assert to_multiset(target.read()) == to_multiset(
            [*EXISTING_ROWS, (10, 1), (11, 7)]
        )


def test_table_is_readable_after_failed_overwrite(spark, target):
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)
    df = spark.range(3).selectExpr("id", "1 AS part_num")
    with pytest.raises(Exception, match="made to fail"):
        target.full_refresh(inject_read_failure(df, "id", "id = 2"))
    assert set(to_multiset(target.read())) <= set(EXISTING_ROWS)


def test_managed_table_is_rejected_and_left_unchanged(spark, workspace):
    frame(spark, EXISTING_ROWS, SCHEMA).write.saveAsTable(
        workspace.prefix, partitionBy="part_num"
    )
    with pytest.raises(BadTarget, match="managed"):
        Target(spark, workspace.prefix)
    assert to_multiset(spark.table(workspace.prefix)) == to_multiset(EXISTING_ROWS)


def test_cleanup_retains_live_replaced_pending_and_unowned_data(
    spark, workspace, target
):
    def stage_row(new_id):
        return target.stage(frame(spark, [(new_id, 1)], SCHEMA))

    initial_location = target.locations()[1]
    old, replaced, live, abandoned, pending = map(stage_row, range(10, 15))
    for stage in (old, replaced, live):
        target.swap_in(stage, [1])
    target.stages.abandon(abandoned.root)
    unowned_folder = target.stages.folder + "of_another_process"
    frame(spark, [(15, 1)], SCHEMA).write.parquet(
        unowned_folder, partitionBy="part_num"
    )
    target.stages.abandon(unowned_folder)
    other_target = workspace.target_holding(
        frame(spark, EXISTING_ROWS, SCHEMA), "target2"
    )

    states = clean_up(Target(spark, target.name))
    folders = [stage.folders[1] for stage in (old, replaced, live, abandoned, pending)]
    folders += [initial_location, f"{unowned_folder}/part_num=1"]
    expected = [
        "REMOVED",
        "KEPT",
        "LIVE",
        "REMOVED",
        "PENDING",
        "REMOVABLE",
        "REMOVABLE",
    ]
    assert [states[folder] for folder in folders] == expected
    assert [Path(urlparse(f).path).exists() for f in folders] == [
        s != "REMOVED" for s in expected
    ]
    assert "REMOVED" not in clean_up(target).values()
    assert (
        clean_up(target, abandoned_after=timedelta(0))[pending.folders[1]] == "REMOVED"
    )
    assert to_multiset(target.read()) == to_multiset([(12, 1), *EXISTING_ROWS[1:]])
    assert to_multiset(other_target.read()) == to_multiset(EXISTING_ROWS)


def test_stage_rejects_schema_mismatch_before_writing(spark, target):
    with pytest.raises(BadColumns):
        target.stage(frame(spark, [("1", 1)], "id string, part_num int"))


@pytest.mark.parametrize(
    "definition",
    [
        f"({SCHEMA}) USING parquet",
        f"({SCHEMA}) USING orc PARTITIONED BY (part_num)",
        f"(x int, {SCHEMA}) USING parquet PARTITIONED BY (id, part_num)",
        "(id bigint, part_num string) USING parquet PARTITIONED BY (part_num)",
    ],
)
def test_target_requires_parquet_table_partitioned_by_part_num(
    spark, workspace, definition
):
    spark.sql(f"CREATE TABLE {workspace.prefix} {definition}")
    for table_name in (workspace.prefix, "no_such_table", "default."):
        with pytest.raises(BadTarget):
            Target(spark, table_name)


def test_table_creation_rejects_location_with_orphaned_data(spark, workspace, target):
    spark.sql(f"DROP TABLE {target.name}")
    with pytest.raises(BadTarget, match="is in use"):
        workspace.target(SCHEMA)


def test_target_accepts_any_compatible_external_table(spark, workspace):
    spark.sql(
        f"CREATE TABLE {workspace.prefix} (ID bigint, PART_NUM int) USING parquet "
        f"PARTITIONED BY (PART_NUM) LOCATION '{workspace.folder}/with space%20and é'"
    )
    target = Target(spark, f"default.{workspace.prefix}")
    target.append(frame(spark, EXISTING_ROWS, SCHEMA))
    replaced = target.exchange(target.stage(frame(spark, [(10, 1)], SCHEMA)), 1)
    target.append_once(frame(spark, [(11, 2)], SCHEMA), workspace.path("receipt.json"))
    assert to_multiset(target.read()) == to_multiset(
        [(10, 1), (11, 2), *EXISTING_ROWS[1:]]
    )
    assert to_multiset(replaced.rows) == to_multiset(EXISTING_ROWS[:1])
    assert len(target.unused_folders()) == 2

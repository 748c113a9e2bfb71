"""Tests for resuming interrupted copies, including when the source changes mid-run."""

import pytest
from pyspark.sql.functions import lit

from sliceload import (
    AuditLog,
    CatalogLink,
    DeliveryLink,
    RestartableCopy,
    Source,
    load_slice,
    splits,
)
from sliceload.errors import BadSource, UnknownRun
from sliceload.monitoring.own_history import history_from_audit
from sliceload.monitoring.runs import find_slices_to_reload, run_status
from sliceload.storage import HadoopFileSystem
from tests.support import to_multiset, with_read_counter, frame

SPLIT_BY_ID = splits.by_blocks("id", 10)


def get_file_paths(target, condition="true"):
    return set(target.read().where(condition).select("_metadata.file_path").collect())


def test_restart_loads_only_slices_not_recorded_as_finished(spark, workspace):
    spark.range(41).selectExpr("nullif(id, 40) AS id").createOrReplaceTempView(
        workspace.prefix
    )
    link = CatalogLink(spark)
    target = workspace.target("id bigint")
    target.append(frame(spark, [(99, 9)], "id bigint, part_num int"))
    options = {
        "audit": workspace.audit,
        "predicate": "id IS DISTINCT FROM 5",
        "run_id": "nightly",
    }
    first_attempt = RestartableCopy.start(
        link.open(workspace.prefix), target, 4, SPLIT_BY_ID, **options
    )
    first_attempt.load([1, 3])
    first_attempt.write([2])
    finished_files = get_file_paths(target, "part_num IN (1, 3)")

    def restart():
        audit = AuditLog(spark, workspace.audit.folder)
        RestartableCopy.resume(link, audit, "nightly").finish(slices_per_step=2)

    restart()
    assert to_multiset(target.read()) == to_multiset(
        [(None, 0), *((i, i // 10 + 1) for i in range(40) if i != 5)]
    )
    assert get_file_paths(target, "part_num IN (1, 3)") == finished_files

    all_files = get_file_paths(target)
    restart()
    assert get_file_paths(target) == all_files
    attempts_df = workspace.audit.slices("nightly").select("part_num", "attempt")
    assert to_multiset(attempts_df) == to_multiset(
        [(0, 2), (1, 1), (2, 2), (3, 1), (4, 2)]
    )

    with pytest.raises(ValueError, match="already started"):
        RestartableCopy.start(
            link.open(workspace.prefix), target, 4, SPLIT_BY_ID, **options
        )
    with pytest.raises(UnknownRun):
        RestartableCopy.resume(link, workspace.audit, "unknown")


def test_interrupted_run_stays_running_until_last_slice_is_loaded_manually(
    spark, workspace
):
    source_df = spark.range(1600).selectExpr(
        "id div 200 AS file_no", "id % 200 AS block_no"
    )
    source = Source("S.T", source_df)
    target = workspace.target(source_df.schema)
    audit = workspace.audit
    copy = RestartableCopy.start(
        source, target, 16, splits.split_by_values(*source_df.columns), audit=audit
    )
    copy.load(copy.unfinished()[:16])
    assert run_status(*history_from_audit(audit)).first()[1:] == (
        17,
        16,
        0,
        1500,
        "RUNNING",
    )
    (missing_slice,) = find_slices_to_reload(*history_from_audit(audit)).collect()
    assert (missing_slice.part_num, *missing_slice[-5:]) == (
        16,
        "NOT_STARTED",
        7,
        100,
        None,
        None,
    )

    load_slice(source, target, 16, audit=audit, run_id=missing_slice.run_id)
    assert run_status(*history_from_audit(audit)).first()[1:] == (
        17,
        17,
        0,
        1600,
        "COMPLETED",
    )
    assert copy.unfinished() == []
    assert to_multiset(target.read().drop("part_num")) == to_multiset(source_df)


def test_restartable_hash_copy_scans_source_once(spark, workspace):
    source_df, read_counter = with_read_counter(spark.range(300))
    source = Source("S.T", source_df)
    target = workspace.target("id bigint")
    copy = RestartableCopy.start(
        source, target, 6, splits.split_by_hash(), audit=workspace.audit
    )
    copy.finish(slices_per_step=2)
    assert read_counter.value == 300
    assert to_multiset(target.read().select("id")) == to_multiset(zip(range(300)))


def test_all_slices_read_same_snapshot_of_changing_source(spark, workspace):
    def write_commit(commit_id, changes):
        changes_df = frame(spark, changes, "id bigint, balance int, is_deleted boolean")
        changes_df.write.parquet(workspace.path(f"source/{commit_id}"))

    spark.range(20).withColumn("balance", lit(5)).write.parquet(
        workspace.path("source/01")
    )
    write_commit("02", [(1, 9, False), (2, 0, True), (3, 0, True), (20, 6, False)])
    write_commit("03", [(1, 7, False), (3, 7, False)])
    link = DeliveryLink(spark, workspace.path("source"), "BANK.ACCOUNTS", ("id",))
    target = workspace.target("id bigint, balance int")
    source = link.open("bank.accounts")
    copy = RestartableCopy.start(source, target, 2, SPLIT_BY_ID, audit=workspace.audit)
    copy.load([1])

    write_commit("04", [(0, 0, True), (19, 10, False)])
    RestartableCopy.resume(link, workspace.audit, copy.run.run_id).finish()
    expected = {i: 5 for i in range(20) if i != 2} | {1: 7, 3: 7, 20: 6}
    assert to_multiset(target.read().drop("part_num")) == to_multiset(expected.items())

    HadoopFileSystem(spark, workspace.folder).make_folder(workspace.path("source/05"))
    write_commit("06", [(5, 0, True)])
    assert link.open("BANK.ACCOUNTS").name == "BANK.ACCOUNTS@04"
    for source_name in ("BANK.ACCOUNTS@06", "BANK.OTHER"):
        with pytest.raises(BadSource):
            link.open(source_name)

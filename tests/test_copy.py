"""Tests for full table copies, single-slice loads and row count verification."""

from datetime import date, datetime
from decimal import Decimal
from threading import Barrier

import pytest

from sliceload import (
    CatalogLink,
    Mode,
    RestartableCopy,
    Source,
    TableCopy,
    Target,
    copy_table,
    copy_tables,
    load_slice,
    splits,
)
from sliceload.errors import BadColumns, BadFilter, BadSlices, BadTarget, CopyFailed
from sliceload.monitoring.own_history import history_from_audit
from sliceload.monitoring.runs import run_status
from sliceload.plans.configured import ConfiguredCopyRunner
from sliceload.plans.copy import Transfer
from sliceload.sources.tables import SCHEMAS
from sliceload.storage import materialize
from tests.support import to_multiset, inject_read_failure, frame, get_plan_text

SOURCE_ROWS = [
    *((1, "A", 5), (2, "B", 50), (3, None, 7), (4, "O'K", 60)),
    *((5, "A", 70), (5, "A", 70), (None, "A", 1), (8, "", 2)),
]
OR_PREDICATE = "tag = 'A' OR qty > 55"
EXISTING_ROWS = [(0, "r", 99, 1), (0, "r", 99, 9)]
SPLIT_BY_ID = splits.by_blocks("id", 1)


@pytest.fixture
def source(spark):
    return Source(
        "S.T", materialize(frame(spark, SOURCE_ROWS, "id bigint, tag string, qty int"))
    )


@pytest.fixture
def target(spark, workspace):
    schema = "qty int, row_id string, id bigint, part_num int"
    return workspace.target_holding(frame(spark, EXISTING_ROWS, schema))


@pytest.mark.parametrize("mode", list(Mode))
def test_copy_loads_each_matching_row_once_and_audits_every_slice(
    workspace, source, target, mode
):
    result = copy_table(
        source,
        target,
        7,
        SPLIT_BY_ID,
        audit=workspace.audit,
        mode=mode,
        predicate=OR_PREDICATE,
    )
    assert to_multiset(target.read()) == to_multiset(
        [
            (1, None, None, 0),
            (5, None, 1, 1),
            (60, None, 4, 4),
            (70, None, 5, 5),
            (70, None, 5, 5),
        ]
    )
    audit_df = result.run.slices().select("part_num", "planned_weight", "n_rows")
    assert to_multiset(audit_df) == to_multiset(
        [(0, None, 1), (1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 1, 1), (5, 2, 2), (6, 1, 0)]
    )
    assert result.run.recall("counters") == {
        "completed": 7,
        "failed": 0,
        "status": "COMPLETED",
    }


def test_copy_plan_is_pruned_scan_without_shuffle_or_join(source, target):
    plan = get_plan_text(
        Transfer(source, target, "qty > 55").target_rows(SPLIT_BY_ID(source, 4))
    )
    assert "GreaterThan(qty,55)" in plan
    assert "ReadSchema: struct<id:bigint,qty:int>" in plan
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


@pytest.mark.parametrize(("rebalance", "n_files"), [(False, 12), (True, 3)])
def test_rebalance_reduces_output_file_count(spark, workspace, rebalance, n_files):
    source = Source("S.T", spark.range(400, numPartitions=4))
    target = workspace.target("id bigint")
    assert (
        copy_table(source, target, 3, audit=workspace.audit, rebalance=rebalance).n_rows
        == 400
    )
    assert len(target.read().inputFiles()) == n_files


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"n_slices": 0}, BadSlices),
        ({"predicate": "qty > (5"}, BadFilter),
        ({"columns": ["id", "nope"]}, BadColumns),
        ({"split": splits.by_column("nope")}, BadColumns),
        ({"mode": "merge"}, ValueError),
    ],
)
def test_invalid_request_leaves_target_unchanged(
    workspace, source, target, change, error
):
    with pytest.raises(error):
        copy_table(source, target, audit=workspace.audit, **change)
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


def test_rejects_copying_table_onto_itself(spark, workspace, target):
    target_as_source = CatalogLink(spark).open(f"DEFAULT.{target.name.upper()}")
    with pytest.raises(BadTarget):
        copy_table(target_as_source, target, audit=workspace.audit)
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize(
    "view",
    [
        "SELECT id, qty FROM {name} WHERE id > 0",
        "SELECT id, 1 AS qty FROM range(100) WHERE id IN (SELECT id FROM {name})",
        "SELECT * FROM parquet.`{folder}`",
    ],
)
def test_rejects_source_that_depends_on_target(spark, workspace, target, view):
    query = view.format(name=target.name, folder=target.locations()[1])
    spark.sql(f"CREATE TEMP VIEW {workspace.prefix} AS {query}")
    source = CatalogLink(spark).open(workspace.prefix)
    with pytest.raises(BadTarget, match="depend on it"):
        RestartableCopy.start(source, target, 2, SPLIT_BY_ID, audit=workspace.audit)
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize("predicate", ["qty > 'abc'", "tag > 5", "1 / (qty - 5) > 0"])
def test_rejects_configured_filter_that_raises(
    spark, workspace, source, target, predicate
):
    source.rows.createTempView(workspace.prefix)
    job = (1, workspace.prefix, "A.B", 2, None, predicate, None)
    jobs_df = frame(spark, [job], SCHEMAS["copy_jobs"])
    runner = ConfiguredCopyRunner(
        CatalogLink(spark), lambda *_: target, SPLIT_BY_ID, ["id"], workspace.audit
    )
    assert runner.run(jobs_df).first().status == "BAD_FILTER"
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize("split", [SPLIT_BY_ID, splits.split_by_hash()])
def test_split_plans_requested_slice_count(spark, split):
    assert len(split(Source("S.T", spark.range(50_000)), 50_000).planned) == 50_000


@pytest.mark.parametrize(
    "split",
    [None, splits.by_prefix("code", 1), splits.split_by_skewed_key("account", "day")],
)
def test_unclustered_copy_file_count_depends_on_size_not_input_partitions(
    spark, workspace, split
):
    columns = (
        "STRING(id % 9) AS code",
        "id % 7 AS account",
        "date_from_unix_date(INT(id)) AS day",
    )
    df = spark.range(2000, numPartitions=40).selectExpr(*columns)
    target = workspace.target(df.schema)
    assert (
        copy_table(Source("S.T", df), target, 3, split, audit=workspace.audit).n_rows
        == 2000
    )
    assert len(target.read().inputFiles()) == 3


def test_error_fails_only_its_slice_and_manual_reload_completes_run(
    workspace, source, target
):
    failing_source = Source(
        source.name, inject_read_failure(source.rows, "qty", "id = 3")
    )
    options = {"audit": workspace.audit, "run_id": "night"}
    with pytest.raises(CopyFailed, match="1 slices failed"):
        copy_table(
            failing_source, target, 7, SPLIT_BY_ID, predicate="qty > 1", **options
        )
    assert to_multiset(target.read().select("id")) == to_multiset(
        zip([1, 2, 4, 5, 5, 8])
    )
    (failure,) = workspace.audit.slices().where("status = 'ERROR'").collect()
    assert (failure.part_num, "made to fail" in failure.error_text) == (3, True)
    assert to_multiset(run_status(*history_from_audit(workspace.audit))) == to_multiset(
        [("night", 6, 5, 1, 6, "FAILED")]
    )

    for _ in range(2):
        load_slice(source, target, 3, **options)
    assert run_status(*history_from_audit(workspace.audit)).first() == (
        "night",
        6,
        6,
        0,
        7,
        "COMPLETED",
    )
    assert target.read().count() == 7


def test_filter_and_cast_errors_fail_only_their_own_slices(spark, workspace):
    df = materialize(
        frame(spark, [(1, "5"), (2, "x"), (3, "7")], "id bigint, n string")
    )
    target = workspace.target("n int")
    options = {
        "audit": workspace.audit,
        "predicate": "1 / (id - 1) > 0",
        "raise_on_failure": False,
    }
    result = copy_table(Source("S.T", df), target, 3, SPLIT_BY_ID, **options)
    assert to_multiset(target.read()) == to_multiset([(7, 3)])
    filter_error, cast_error = (outcome.error_text for outcome in result.failed)
    assert ("DIVIDE_BY_ZERO" in filter_error, "does not fit" in cast_error) == (
        True,
        True,
    )


def test_exchange_interrupted_between_swaps_resumes_from_staging(
    spark, workspace, source, target
):
    class FailAfterFirstSwapTarget(Target):
        def swap_in(self, stage, parts):
            super().swap_in(stage, [1])
            raise OSError("made to fail")

    options = {"audit": workspace.audit, "mode": Mode.EXCHANGE, "run_id": "night"}
    with pytest.raises(OSError, match="made to fail"):
        copy_table(
            source,
            FailAfterFirstSwapTarget(spark, target.name),
            2,
            SPLIT_BY_ID,
            **options,
        )
    unreadable_source = Source(
        source.name, inject_read_failure(source.rows, "id", "true")
    )
    assert (
        copy_table(unreadable_source, target, 2, SPLIT_BY_ID, **options).status
        == "COMPLETED"
    )
    assert to_multiset(target.read().select("id", "qty")) == to_multiset(
        row[::2] for row in SOURCE_ROWS
    )
    with pytest.raises(ValueError, match="already ended"):
        copy_table(source, target, 2, SPLIT_BY_ID, **options)


def test_failed_staging_leaves_target_unchanged_and_is_audited(
    workspace, source, target
):
    failing_source = Source(
        source.name, inject_read_failure(source.rows, "qty", "id = 8")
    )
    with pytest.raises(Exception, match="made to fail"):
        copy_table(
            failing_source,
            target,
            2,
            SPLIT_BY_ID,
            audit=workspace.audit,
            mode=Mode.EXCHANGE,
        )
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)
    (entry,) = workspace.audit.slices().collect()
    assert (entry.part_num, entry.status) == (None, "ERROR")
    assert "made to fail" in entry.error_text


@pytest.mark.parametrize(
    ("mode", "rows"), [("insert", [(3, 7, 2)]), ("exchange", [(0, 0, 1)])]
)
def test_cast_error_fails_entire_slice(spark, workspace, mode, rows):
    source = Source(
        "S.T", frame(spark, [(1, "5"), (1, "x"), (3, "7")], "id bigint, n string")
    )
    target = workspace.target_holding(
        frame(spark, [(0, 0, 1)], "id bigint, n int, part_num int")
    )
    with pytest.raises(CopyFailed, match="1 of 2 rows do not fit the target, as in N"):
        copy_table(source, target, 3, SPLIT_BY_ID, audit=workspace.audit, mode=mode)
    assert to_multiset(target.read()) == to_multiset(rows)
    failed_df = workspace.audit.slices().where("status = 'ERROR'")
    assert to_multiset(
        failed_df.select("part_num", "n_rows", "refused_rows")
    ) == to_multiset([(1, 0, 2)])


@pytest.mark.parametrize("key", ["a b", "d.e", "at", "total", "ratio", None])
def test_copy_supports_any_split_key_and_preserves_all_types(spark, workspace, key):
    schema = """`a b` string, `d.e` date, at timestamp, total decimal(6,2), ratio double,
                blob binary, nested map<string, struct<`x y`: array<int>>>"""
    passthrough_values = (b"\xff", {"k": {"x y": [1, None]}, "none": None})
    data = [
        (
            f"{i}'",
            date(2025, 1, i),
            datetime(2025, i, 1),
            Decimal(i) / 4,
            i / 3,
            *passthrough_values,
        )
        for i in range(1, 7)
    ]
    df = frame(spark, [*data, (None,) * 7], schema)
    target = workspace.target(df.schema)
    split = splits.by_column(key) if key else None
    result = copy_table(Source("S.T", df), target, 3, split, audit=workspace.audit)
    assert to_multiset(target.read().drop("part_num")) == to_multiset(df)
    assert key is None or [outcome.n_rows for outcome in result.outcomes] == [
        1,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("mode", "copies", "kept"),
    [("insert", 2, EXISTING_ROWS), ("exchange", 1, EXISTING_ROWS[1:])],
)
def test_reloading_slice_appends_on_insert_and_overwrites_on_exchange(
    workspace, source, target, mode, copies, kept
):
    options = {
        "audit": workspace.audit,
        "mode": mode,
        "predicate": OR_PREDICATE,
        "columns": ["ID"],
    }
    for _ in range(2):
        assert load_slice(source, target, 1, ["id"], [1], [4], **options).n_rows == 2
    assert to_multiset(target.read()) == to_multiset(
        kept + [(None, None, 1, 1), (None, None, 4, 1)] * copies
    )
    assert len({row.run_id for row in workspace.audit.slices().collect()}) == 2


@pytest.mark.parametrize("mode", list(Mode))
def test_failed_slice_load_leaves_partition_unchanged(spark, workspace, source, mode):
    target = workspace.target_holding(frame(spark, [(0, 1)], "tag int, part_num int"))
    with pytest.raises(Exception, match="does not fit the target in TAG"):
        load_slice(
            source, target, 1, ["id"], [3], [4], audit=workspace.audit, mode=mode
        )
    assert to_multiset(target.read()) == to_multiset([(0, 1)])
    assert to_multiset(
        workspace.audit.slices().select("part_num", "status")
    ) == to_multiset([(1, "ERROR")])


def test_copy_tables_validates_all_tables_before_copying(workspace, source, target):
    invalid_copy = TableCopy(
        source, workspace.target("absent int", "other"), SPLIT_BY_ID
    )
    with pytest.raises(BadColumns):
        copy_tables(
            [TableCopy(source, target, SPLIT_BY_ID), invalid_copy],
            audit=workspace.audit,
        )
    assert to_multiset(target.read()) == to_multiset(EXISTING_ROWS)


def test_concurrent_copies_do_not_share_local_properties(spark, workspace, source):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    observed = {}

    def split(copy_source, n_slices):
        sc.setLocalProperty("copying", copy_source.name)
        barrier.wait()
        observed[copy_source.name] = sc.getLocalProperty("copying")
        return SPLIT_BY_ID(copy_source, n_slices)

    copies = [
        TableCopy(Source(name, source.rows), workspace.target("id bigint", name), split)
        for name in ("a", "b")
    ]
    assert [result.n_rows for result in copy_tables(copies, audit=workspace.audit)] == [
        8,
        8,
    ]
    assert observed == {"a": "a", "b": "b"}

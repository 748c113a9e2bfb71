"""Tests for the CLI, run in-process against the test SparkSession."""

import pytest

from sliceload.cli import main
from tests.support import to_multiset


@pytest.fixture
def target(spark, workspace):
    spark.range(256).createOrReplaceTempView(workspace.prefix)
    return workspace.target("id bigint")


@pytest.fixture
def run(workspace, target):
    def run_command(name, *options):
        tables = [workspace.prefix, target.name]
        return main([name, *tables, "--audit", workspace.audit.folder, *options])

    return run_command


def test_copy_then_reload_one_slice(run, target, capsys):
    assert run("copy", "--slices", "2", "--key", "id", "--filter", "id % 64 = 0") == 0
    assert "4 rows in 2 slices" in capsys.readouterr().out
    bounds = ["--key", "id", "--lo", "5", "--hi", "6"]
    assert run("load-slice", "--part-num", "1", "--mode", "exchange", *bounds) == 0
    assert to_multiset(target.read()) == to_multiset(
        [(5, 1), (6, 1), (128, 2), (192, 2)]
    )


def test_restartable_copy_is_idempotent(run, target, capsys):
    for n_loaded in (2, 0):
        assert run("restartable-copy", "--run-id", "night", "--slices", "2") == 0
        assert f"finished, {n_loaded} slices loaded" in capsys.readouterr().out
        assert to_multiset(target.read().select("id")) == to_multiset(zip(range(256)))


def test_status_lists_runs_from_audit_log(workspace, run, capsys):
    assert main(["status", workspace.audit.folder]) == 0
    assert "COMPLETED" not in capsys.readouterr().out
    run("copy", "--slices", "2")
    assert main(["status", workspace.audit.folder]) == 0
    assert "COMPLETED" in capsys.readouterr().out


def test_status_lists_all_runs_unless_latest_is_set(workspace, capsys):
    for _ in range(25):
        workspace.audit.run("S.T", "T.T").note("request", planned={1: 5})
    for options, expected_count in (([], 25), (["--latest", "3"], 3)):
        assert main(["status", workspace.audit.folder, *options]) == 0
        assert capsys.readouterr().out.count("RUNNING") == expected_count


def test_load_slice_reuses_bounds_and_filter_from_run(run, target, capsys):
    run_id_args = ["--run-id", "night"]
    run(
        "copy",
        *run_id_args,
        "--slices",
        "2",
        "--key",
        "id",
        "--source-filter",
        "id % 99 = 0",
    )
    target.drop([1])
    assert run("load-slice", *run_id_args, "--part-num", "1") == 0
    assert to_multiset(target.read()) == to_multiset([(0, 1), (99, 2), (198, 2)])
    assert run("load-slice", "--run-id", "other", "--part-num", "1") == 2
    assert main(["folders", target.name]) == 0
    states = [line.split()[0] for line in capsys.readouterr().out.splitlines()[-3:]]
    assert sorted(states) == ["KEPT", "LIVE", "LIVE"]


def test_verify_prints_each_trial(run, capsys):
    assert (
        run("verify", "--trials", "2", "--slices", "2", "--key", "id", "--quantiles")
        == 0
    )
    assert (
        capsys.readouterr().out.splitlines()[-1] == "Test#:02 -> Source:256 Target:256"
    )


def test_invalid_request_prints_error_message(run, capsys):
    assert run("copy", "--columns", "nope") == 2
    assert capsys.readouterr().out == "BAD_COLUMNS: the source has no column 'NOPE'\n"


def test_jobs_can_be_listed_and_run(spark, workspace, empty_dir, capsys):
    assert main(["jobs"]) == 0
    assert "reconcile_counts" in capsys.readouterr().out
    assert (
        main(["job", "reconcile_counts", empty_dir, "--output", workspace.folder]) == 0
    )
    assert to_multiset(spark.read.parquet(workspace.folder)) == to_multiset(
        [(0, 0, 0, True)]
    )

"""Tests that each job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from sliceload.cli import get_builtin_jobs
from tests.support import assert_matches_sql, get_plan_text

JOBS = get_builtin_jobs()


def _get_reference_sql(job_name):
    module = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), job_name.upper(), None)


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, _get_reference_sql(name))
    assert not any(
        operator in get_plan_text(result_df)
        for operator in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    "name",
    [
        "slice_audit",
        "schema_copy",
        "list_partition",
        "exchange_rollback",
        "window_reload",
        "assign_slices",
        "reconcile_counts",
        "refresh_order",
        "table_copy_as_of",
        "target_sync_merge",
    ],
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dir), empty_dir, _get_reference_sql(name)
    )

"""Command-line interface: ``python -m sliceload COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sliceload.errors import CopyFailed, RequestRejected, UnknownRun
from sliceload.jobs import (
    catalog,
    copying,
    forecasting,
    history,
    loading,
    params,
    planning,
    reconciling,
    upkeep,
)
from sliceload.monitoring.own_history import history_from_audit
from sliceload.monitoring.runs import run_status
from sliceload.operators.buckets import DEFAULT_SLICES
from sliceload.plans import splits
from sliceload.plans.cleanup import clean_up
from sliceload.plans.copy import CopyResult, Mode, copy_table, load_slice
from sliceload.plans.restart import RestartableCopy
from sliceload.plans.verify import verify_copy
from sliceload.session import build_session
from sliceload.sinks.audit import AuditLog
from sliceload.sinks.target import Target
from sliceload.sources.database_sql import Dialect
from sliceload.sources.jdbc import JdbcLink
from sliceload.sources.links import CatalogLink, Link

_JOB_MODULES = (
    copying,
    loading,
    upkeep,
    planning,
    params,
    catalog,
    reconciling,
    history,
    forecasting,
)

# Exit codes. argparse also exits with 2 on invalid arguments.
OK, FAILED, REFUSED = 0, 1, 2


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except RequestRejected as error:
        print(f"{error.code}: {error}")
        return REFUSED
    except UnknownRun as error:
        print(f"UNKNOWN_RUN: {error}")
        return REFUSED
    except CopyFailed as error:
        print(f"FAILED: {error}")
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument("source", help="a catalog table, or owner.table with --jdbc")
    load_args.add_argument("target", help="a catalog table partitioned by part_num")
    load_args.add_argument("--audit", required=True, help="the folder of the audit log")
    load_args.add_argument(
        "--jdbc", type=Path, help="a JSON file with 'url' and more JDBC options"
    )
    load_args.add_argument(
        "--filter", help="a Spark SQL predicate on the source's columns"
    )
    load_args.add_argument(
        "--source-filter", help="a predicate in the source's own SQL dialect"
    )
    load_args.add_argument(
        "--sessions", type=int, default=JdbcLink.sessions, help="with --jdbc"
    )
    load_args.add_argument(
        "--columns", nargs="+", help="default: the columns of the target"
    )

    full_copy_args = argparse.ArgumentParser(add_help=False, parents=[load_args])
    full_copy_args.add_argument(
        "--slices", type=int, default=DEFAULT_SLICES, help="the most slices to cut"
    )
    full_copy_args.add_argument(
        "--key", help="the column to cut on; default: a hash of each row"
    )
    full_copy_args.add_argument(
        "--quantiles", action="store_true", help="estimate the cuts in one pass"
    )

    mode_args = argparse.ArgumentParser(add_help=False)
    mode_args.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.INSERT)

    parser = argparse.ArgumentParser("sliceload")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: Any
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    copy_parser = add_command("copy", _copy, full_copy_args, mode_args)
    copy_parser.add_argument(
        "--rebalance",
        action=argparse.BooleanOptionalAction,
        help="shuffle the rows to get few, large files; default: for text and hash splits",
    )
    copy_parser.add_argument(
        "--run-id", help="name the run, or finish one that stopped between swaps"
    )
    add_command("restartable-copy", _restartable_copy, full_copy_args).add_argument(
        "--run-id", required=True
    )
    add_command("verify", _verify, full_copy_args, mode_args).add_argument(
        "--trials", type=int, default=10
    )

    slice_parser = add_command("load-slice", _load_slice, load_args, mode_args)
    slice_parser.add_argument("--part-num", type=int, required=True)
    slice_parser.add_argument(
        "--run-id", help="count the slice towards this run, and take its bounds"
    )
    slice_parser.add_argument(
        "--key", nargs="+", default=(), help="the columns of the range"
    )
    slice_parser.add_argument(
        "--lo", nargs="+", help="the first key of the range; default: open"
    )
    slice_parser.add_argument(
        "--hi", nargs="+", help="the last key of the range; default: open"
    )

    status_parser = add_command("status", _status)
    status_parser.add_argument("audit", help="the folder of the audit log")
    status_parser.add_argument(
        "--latest", type=int, help="list only so many runs; default: all"
    )

    add_command("folders", _folders).add_argument(
        "target", help="a table partitioned by part_num"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=get_builtin_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="the folder of the standard tables")
    job_parser.add_argument(
        "--output", help="a new Parquet folder for the result; default: show it"
    )

    add_command("jobs", _jobs)
    return parser


def _build_link(options: argparse.Namespace) -> Link:
    if not options.jdbc:
        return CatalogLink(build_session())
    jdbc_options = json.loads(options.jdbc.read_text())
    url = jdbc_options.pop("url")
    dialect = Dialect(**jdbc_options.pop("dialect", {}))
    return JdbcLink(build_session(), url, jdbc_options, dialect, options.sessions)


def _common_load_args(options: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments shared by all load commands."""
    spark = build_session()
    return {
        "source": _build_link(options)
        .open(options.source)
        .where(options.source_filter),
        "target": Target(spark, options.target),
        "audit": AuditLog(spark, options.audit),
        "predicate": options.filter,
        "columns": options.columns,
    }


def _slicing_args(options: argparse.Namespace) -> dict[str, Any]:
    split_factory = splits.by_quantiles if options.quantiles else splits.by_column
    split = split_factory(options.key) if options.key else splits.split_by_hash()
    return {"n_slices": options.slices, "split": split}


def _report_result(result: CopyResult) -> int:
    print(
        f"run {result.run.run_id}: {result.n_rows} rows in {len(result.outcomes)} slices"
    )
    return OK


def _copy(options: argparse.Namespace) -> int:
    """Overwrite the target with a copy of the source."""
    load_kwargs = (
        _common_load_args(options) | _slicing_args(options) | {"run_id": options.run_id}
    )
    return _report_result(
        copy_table(**load_kwargs, mode=options.mode, rebalance=options.rebalance)
    )


def _restartable_copy(options: argparse.Namespace) -> int:
    """Run a checkpointed copy, resuming it if the run id already exists."""
    load_kwargs = _common_load_args(options) | _slicing_args(options)
    try:
        copy = RestartableCopy.resume(
            _build_link(options), load_kwargs["audit"], options.run_id
        )
    except UnknownRun:
        copy = RestartableCopy.start(**load_kwargs, run_id=options.run_id)
    pending_slices = copy.unfinished()
    copy.finish()
    print(
        f"run {options.run_id}: finished, {len(pending_slices)} slices loaded by this attempt"
    )
    return OK


def _load_slice(options: argparse.Namespace) -> int:
    """Load one key range into one partition."""
    option_names = ("part_num", "key", "lo", "hi", "mode", "run_id")
    load_kwargs = _common_load_args(options) | {
        name: getattr(options, name) for name in option_names
    }
    return _report_result(load_slice(**load_kwargs))


def _verify(options: argparse.Namespace) -> int:
    """Repeat a copy and compare the row counts each time."""
    load_kwargs = _common_load_args(options) | _slicing_args(options)
    trials = verify_copy(
        **load_kwargs, trials=options.trials, mode=options.mode
    ).collect()
    for trial in trials:
        print(trial.message)
    return OK if all(trial.matches for trial in trials) else FAILED


def _status(options: argparse.Namespace) -> int:
    """List the copy runs in an audit log with their status, newest first."""
    runs, slices, events = history_from_audit(AuditLog(build_session(), options.audit))
    run_info_df = runs.select("run_id", "started_at", "source_table", "target_table")
    status_df = run_info_df.join(run_status(runs, slices, events), "run_id")
    status_df = status_df.orderBy("started_at", ascending=False)
    print(*status_df.columns, sep="\t")
    for row in (
        status_df.limit(options.latest) if options.latest else status_df
    ).toLocalIterator():
        print(*row, sep="\t")
    return OK


def _folders(options: argparse.Namespace) -> int:
    """List a target's folders as live, kept, pending or removable."""
    for folder, state in sorted(
        clean_up(Target(build_session(), options.target)).items()
    ):
        print(state, folder, sep="\t")
    return OK


def _job(options: argparse.Namespace) -> int:
    """Run a built-in job on a directory containing the standard tables."""
    result_df = get_builtin_jobs()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return OK


def _jobs(options: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    return OK

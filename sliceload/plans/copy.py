"""Copy a table, or one slice of it, into a partitioned target."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sliceload.errors import (
    BadSlices,
    BadTarget,
    CopyFailed,
    RequestRejected,
    UnknownRun,
)
from sliceload.functions.names import PART_NUM
from sliceload.operators.buckets import DEFAULT_SLICES, check_slice_count
from sliceload.operators.shaping import Projection, find_fields, filter_rows, tag_slice
from sliceload.operators.slicing import (
    SlicePlan,
    list_partitions,
    plan_from_record,
    plan_to_record,
    range_scan,
)
from sliceload.plans.splits import SplitStrategy, split_by_plan, split_by_hash
from sliceload.plans.staging import get_or_create_stage
from sliceload.sinks.audit import (
    ERROR,
    REQUEST_NOTE,
    AuditLog,
    RunAuditLog,
    SliceOutcome,
)
from sliceload.sinks.target import (
    Target,
    build_partition_filter,
    count_rows_by_partition,
)
from sliceload.sources.links import Source

logger = logging.getLogger(__name__)

_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


class Mode(StrEnum):
    """How rows are written to the target."""

    INSERT = "insert"
    """Write directly to the table. Needs no extra storage, but a failure loses the old rows."""

    EXCHANGE = "exchange"
    """Stage the rows and swap them in. Readers see the old rows until the new ones are complete."""


class Transfer:
    """A validated combination of source, target, filter and column list."""

    def __init__(
        self,
        source: Source,
        target: Target,
        predicate: str | None = None,
        columns: Sequence[str] | None = None,
        text_digits: Mapping[str, int] | None = None,
    ):
        self.wanted = filter_rows(source.rows, predicate)
        if target.is_read_by(self.wanted):
            raise BadTarget(
                f"{target.name} cannot be loaded from rows that depend on it"
            )
        self.source = source
        self.target = target
        self.predicate = predicate
        self.projection = Projection(source.rows, target.schema, columns, text_digits)
        self._text_digits = text_digits

    @classmethod
    def as_requested(
        cls, source: Source, target: Target, request: dict[str, Any]
    ) -> Transfer:
        """Rebuild a transfer from a run's stored request, checking that the tables match it."""
        table_names = {"source": source.name, "target": target.name}
        if any(
            name.upper() != request[side].upper() for side, name in table_names.items()
        ):
            raise RequestRejected(
                f"the run copies {request['source']} to {request['target']}"
            )
        for native_filter in request.get("native_filters", ()):
            if native_filter not in source.native_filters:
                source = source.where(native_filter)
        settings = (
            request.get(name) for name in ("predicate", "columns", "text_digits")
        )
        return cls(source, target, *settings)

    def sliced(
        self, plan: SlicePlan, part_nums: Collection[int] | None = None
    ) -> DataFrame:
        """Return the filtered source rows with ``part_num``, for the given slices or for all."""
        return self.source.sliced(plan, part_nums, self.predicate)

    def target_rows(
        self, plan: SlicePlan, part_nums: Collection[int] | None = None
    ) -> DataFrame:
        """Return the sliced rows projected to the target schema."""
        return self.projection.target_rows(self.sliced(plan, part_nums))

    def arranged(
        self, df: DataFrame, plan: SlicePlan, rebalance: bool | None = None
    ) -> DataFrame:
        """Rebalance the rows by slice before writing, if needed to avoid small files.

        If every task holds rows from every slice, each task writes one file per slice. Rebalancing
        shuffles by slice and splits large slices, so that the file count scales with data volume.
        """
        if rebalance is None:
            rebalance = not self.source.reads_slices_apart(plan)
        return df.hint("rebalance", PART_NUM) if rebalance else df

    def described(self, plan: SlicePlan, mode: Mode) -> dict[str, Any]:
        """Serialize the request and its plan for the audit log."""
        return {
            "source": self.source.name,
            "target": self.target.name,
            "predicate": self.predicate,
            "columns": self.projection.source_columns,
            "native_filters": self.source.native_filters,
            "text_digits": self._text_digits,
            "mode": mode,
            "plan": plan_to_record(plan),
            "planned": plan.planned,
        }

    def misfit_slices(self, sliced_df: DataFrame) -> list[SliceOutcome]:
        """Return an error outcome for each slice with rows that violate the target schema.

        This scans the converted columns, and is skipped if the types already match.
        """
        if not self.projection.can_misfit:
            return []
        violations_df = (
            sliced_df.selectExpr(PART_NUM, f"{self.projection.misfits_sql} AS misfits")
            .groupBy(PART_NUM)
            .agg(count("*"), count("misfits").alias("bad_rows"), F.min("misfits"))
            .where("bad_rows > 0")
        )
        return [
            SliceOutcome(
                part_num,
                ERROR,
                refused_rows=n_rows,
                error_text=f"{bad_rows} of {n_rows} rows do not fit the target, as in {example}",
            )
            for part_num, n_rows, bad_rows, example in violations_df.collect()
        ]


@dataclass(frozen=True)
class CopyResult:
    run: RunAuditLog
    outcomes: Sequence[SliceOutcome]

    @property
    def failed(self) -> list[SliceOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status == ERROR]

    @property
    def status(self) -> str:
        return "FAILED" if self.failed else "COMPLETED"

    @property
    def n_rows(self) -> int:
        """The number of rows loaded, as counted in the target table."""
        return sum(outcome.n_rows for outcome in self.outcomes)


def copy_table(
    source: Source,
    target: Target,
    n_slices: int = DEFAULT_SLICES,
    split: SplitStrategy | None = None,
    *,
    audit: AuditLog,
    mode: Mode | str = Mode.INSERT,
    predicate: str | None = None,
    columns: Sequence[str] | None = None,
    text_digits: Mapping[str, int] | None = None,
    rebalance: bool | None = None,
    raise_on_failure: bool = True,
    run_id: str | None = None,
) -> CopyResult:
    """Overwrite the target with the filtered source rows, in at most ``n_slices`` slices.

    The request is validated and planned before the target is modified. ``columns`` defaults to the
    target's columns, and ``split`` defaults to hash partitioning.

    All slices are written by one Spark job, which shuffles only if the plan is scattered over the
    source. Set ``rebalance`` to force or disable the shuffle.

    In insert mode, a slice that fails for any reason loads nothing and is audited under its own
    number, while the others commit. In exchange mode any failure leaves the target unchanged, and
    a run interrupted between swaps resumes from its stage when called with the same ``run_id``.
    """
    mode = Mode(mode)
    check_slice_count(n_slices)
    run = audit.run(source.name, target.name, run_id)
    request = run.recall(REQUEST_NOTE)
    if request is None:
        transfer = Transfer(source, target, predicate, columns, text_digits)
        plan = (split or split_by_hash(*transfer.projection.source_columns))(
            source, n_slices
        )
    elif run.recall("counters") or request.get("restartable"):
        raise RequestRejected(
            f"run {run.run_id} has already ended, or is a restartable copy"
        )
    else:
        transfer = Transfer.as_requested(source, target, request)
        plan = plan_from_record(request["plan"])
        mode = Mode(request["mode"])
    loader = _SliceLoader(transfer, plan, transfer.sliced(plan), rebalance)
    if request is None:
        run.note(REQUEST_NOTE, **transfer.described(plan, mode))

    with run.recording_errors():
        failed, loaded = (
            loader.insert() if mode is Mode.INSERT else loader.exchange(run)
        ), []
        if mode is Mode.INSERT or not failed:
            counts = count_rows_by_partition(target.read())
            loaded_parts = {*plan.planned, *counts} - {
                outcome.part_num for outcome in failed
            }
            loaded = build_success_outcomes(plan, loaded_parts, counts)

    result = CopyResult(
        run, sorted(loaded + failed, key=lambda outcome: outcome.part_num)
    )
    run.record(result.outcomes)
    run.note(
        "counters", completed=len(loaded), failed=len(failed), status=result.status
    )
    if failed and raise_on_failure:
        raise CopyFailed(
            f"run {run.run_id}: {len(failed)} slices failed: {failed[0].error_text}"
        )
    return result


@dataclass(frozen=True)
class _SliceLoader:
    """Writes all slices in insert or exchange mode. Both methods return the failed slices."""

    transfer: Transfer
    plan: SlicePlan
    sliced: DataFrame
    rebalance: bool | None

    def exchange(self, run: RunAuditLog) -> list[SliceOutcome]:
        target = self.transfer.target
        invalid_slices = (
            [] if run.recall("stage") else self.transfer.misfit_slices(self.sliced)
        )
        if not invalid_slices:
            target.replace_all(
                get_or_create_stage(run, target, lambda: self._rows(self.sliced))
            )
        return invalid_slices

    def insert(self) -> list[SliceOutcome]:
        invalid_slices, rejected = [], set()
        try:
            invalid_slices = self.transfer.misfit_slices(self.sliced)
            rejected = {outcome.part_num for outcome in invalid_slices}
            valid_df = self.sliced.where(~build_partition_filter(rejected))
            self.transfer.target.full_refresh(self._rows(valid_df))
        except _SPARK_EXCEPTIONS as error:
            _raise_if_cancelled(error)
            logger.warning(
                "the slices failed together, and are loaded in smaller groups"
            )
            self.transfer.target.clear()
            return [
                *invalid_slices,
                *self._apart(sorted({*list_partitions(self.plan)} - rejected)),
            ]
        return invalid_slices

    def _apart(self, part_nums: list[int]) -> Iterator[SliceOutcome]:
        """Retry a failed batch of slices by recursive bisection, yielding the slices that fail.

        This takes a few jobs per bad slice, however many good ones there are. Each attempt has its
        own stage, so a zombie task from a failed job cannot add rows to the table.
        """
        target = self.transfer.target
        middle = len(part_nums) // 2
        for half in filter(None, (part_nums[:middle], part_nums[middle:])):
            try:
                stage = target.stage(self._rows(self.transfer.sliced(self.plan, half)))
            except _SPARK_EXCEPTIONS as error:
                _raise_if_cancelled(error)
                failure = SliceOutcome(half[0], ERROR, error_text=str(error))
                yield from self._apart(half) if len(half) > 1 else [failure]
            else:
                target.swap_in(stage, stage.folders)

    def _rows(self, sliced_df: DataFrame) -> DataFrame:
        projected_df = self.transfer.projection.target_rows(sliced_df)
        return self.transfer.arranged(projected_df, self.plan, self.rebalance)


def _raise_if_cancelled(error: Exception) -> None:
    if "SPARK_JOB_CANCELLED" in str(error):
        raise error


def build_success_outcomes(
    plan: SlicePlan, part_nums: Collection[int], counts: dict
) -> list[SliceOutcome]:
    """Build the audit entries for successful slices, including empty ones."""
    planned_weights = plan.planned
    return [
        SliceOutcome(n, n_rows=counts.get(n, 0), planned_weight=planned_weights.get(n))
        for n in sorted(part_nums)
    ]


def load_slice(
    source: Source,
    target: Target,
    part_num: int,
    key: Sequence[str] = (),
    lo: Sequence | None = None,
    hi: Sequence | None = None,
    *,
    audit: AuditLog,
    inclusive: bool = True,
    mode: Mode | str = Mode.INSERT,
    predicate: str | None = None,
    columns: Sequence[str] | None = None,
    run_id: str | None = None,
) -> CopyResult:
    """Atomically load the filtered rows of one ``range_scan`` into one partition.

    Insert mode appends, so a second call duplicates the rows. Exchange mode replaces the partition
    and is idempotent. Other partitions are neither read nor written.

    Given the ``run_id`` of a copy, the load is recorded under that run. It then uses the run's
    filter and columns, and its bounds unless a key is given, and always replaces the partition.
    """
    run = audit.run(source.name, target.name, run_id)
    if run_id is None:
        transfer = Transfer(source, target, predicate, columns)
        plan = None
        mode = Mode(mode)
    elif request := run.recall(REQUEST_NOTE):
        transfer = Transfer.as_requested(source, target, request)
        plan = plan_from_record(request["plan"])
        mode = Mode.EXCHANGE
        if part_num not in list_partitions(plan):
            raise BadSlices(f"run {run_id} has no slice {part_num}")
    else:
        raise UnknownRun(f"the audit log knows no run {run_id}")

    if key:
        find_fields(source.rows.schema, key, "source")
        sliced_df = tag_slice(
            range_scan(transfer.wanted, key, lo, hi, inclusive), part_num
        )
    elif plan:
        sliced_df = transfer.sliced(plan, [part_num])
    else:
        raise BadSlices(
            "a slice needs a key range, or the id of the run that planned it"
        )
    projected_df = transfer.projection.target_rows(sliced_df)

    def count_partition_rows() -> int:
        return target.read().where(build_partition_filter([part_num])).count()

    with run.recording_errors(part_num):
        if mode is Mode.INSERT:
            n_existing = count_partition_rows()
            target.append(projected_df)
        else:
            n_existing = 0
            target.swap_in(target.stage(projected_df), [part_num])
        result = CopyResult(
            run, [SliceOutcome(part_num, n_rows=count_partition_rows() - n_existing)]
        )
    run.record(result.outcomes)
    return result


@dataclass(frozen=True)
class TableCopy:
    """The source, target and split strategy for one table in a multi-table copy."""

    source: Source
    target: Target
    split: SplitStrategy


def copy_tables(
    copies: Sequence[TableCopy],
    n_slices: int = DEFAULT_SLICES,
    *,
    audit: AuditLog,
    mode: Mode | str = Mode.INSERT,
    max_workers: int = 6,
) -> list[CopyResult]:
    """Copy several tables, validating and planning all of them before any is written.

    Copies run concurrently, so that small tables use the cores that large ones leave idle.
    """
    check_slice_count(n_slices)

    def validate_and_plan(copy: TableCopy) -> SlicePlan:
        Transfer(copy.source, copy.target)
        return copy.split(copy.source, n_slices)

    def run_copy(copy: TableCopy, plan: SlicePlan) -> CopyResult:
        split = split_by_plan(plan)
        return copy_table(
            copy.source, copy.target, n_slices, split, audit=audit, mode=mode
        )

    def parallel_map(func: Callable, *sequences: Sequence) -> list:
        with ThreadPoolExecutor(max_workers) as pool:
            # Wrap once per call: the wrapper copies the caller's job group, and each needs its own.
            futures = [
                pool.submit(inheritable_thread_target(audit.spark)(func), *args)
                for args in zip(*sequences, strict=True)
            ]
        return [future.result() for future in futures]

    return parallel_map(run_copy, copies, parallel_map(validate_and_plan, copies))

"""A checkpointed copy that can be interrupted at any point and resumed by any process."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from sliceload.errors import RequestRejected, UnknownRun
from sliceload.functions.names import PART_NUM
from sliceload.operators.buckets import check_slice_count
from sliceload.operators.slicing import SlicePlan, list_partitions, plan_from_record
from sliceload.plans.copy import Mode, Transfer, build_success_outcomes
from sliceload.plans.splits import SplitStrategy
from sliceload.plans.staging import get_or_create_stage
from sliceload.sinks.audit import (
    REQUEST_NOTE,
    SUCCESS,
    AuditLog,
    RunAuditLog,
    SliceOutcome,
)
from sliceload.sinks.target import (
    Stage,
    Target,
    build_partition_filter,
    count_rows_by_partition,
)
from sliceload.sources.links import Link, Source


class RestartableCopy:
    """One attempt at a run whose plan and completed slices are checkpointed in the audit log.

    A slice is swapped in before it is recorded. If an attempt crashes in between, the next one
    reloads the slice and the swap overwrites the partition, so no rows are lost or duplicated.
    """

    def __init__(self, run: RunAuditLog, transfer: Transfer, plan: SlicePlan):
        self.run = run
        self.transfer = transfer
        self.plan = plan
        self.attempt = 1
        while run.recall(f"attempt-{self.attempt}") is not None:
            self.attempt += 1

    @classmethod
    def start(
        cls,
        source: Source,
        target: Target,
        n_slices: int,
        split: SplitStrategy,
        *,
        audit: AuditLog,
        predicate: str | None = None,
        columns: Sequence[str] | None = None,
        run_id: str | None = None,
    ) -> RestartableCopy:
        """Validate the request, truncate the target and persist the plan. Nothing is loaded yet."""
        run = audit.run(source.name, target.name, run_id)
        if run.recall(REQUEST_NOTE) is not None:
            raise RequestRejected(f"run {run.run_id} was already started")
        transfer = Transfer(source, target, predicate, columns)
        plan = split(source, check_slice_count(n_slices))
        # Build the scan to fail fast if the source does not support this plan.
        transfer.sliced(plan)
        target.clear()
        run.note(
            REQUEST_NOTE, **transfer.described(plan, Mode.EXCHANGE), restartable=True
        )
        return cls(run, transfer, plan)

    @classmethod
    def resume(cls, link: Link, audit: AuditLog, run_id: str) -> RestartableCopy:
        """Restore a run using only the state in the audit log."""
        request = audit.recall(run_id, REQUEST_NOTE) or {}
        if not request.get("restartable"):
            raise UnknownRun(f"the audit log knows no restartable run {run_id}")
        source = link.open(request["source"])
        target = Target(audit.spark, request["target"])
        transfer = Transfer.as_requested(source, target, request)
        run = audit.run(source.name, target.name, run_id)
        return cls(run, transfer, plan_from_record(request["plan"]))

    def unfinished(self) -> list[int]:
        """Return the slices, including any default partition, not yet recorded as successful."""
        completed = (
            self.run.slices().where(f"status = '{SUCCESS}'").select(PART_NUM).collect()
        )
        return sorted(
            {*list_partitions(self.plan)} - {row.part_num for row in completed}
        )

    def write(
        self, part_nums: Collection[int], stage: Stage | None = None
    ) -> list[SliceOutcome]:
        """Swap in the given slices, staging them in one source scan if no ``stage`` is provided."""
        target = self.transfer.target
        stage = stage or target.stage(self._rows(part_nums))
        target.swap_in(stage, part_nums)
        counts = count_rows_by_partition(
            stage.rows.where(build_partition_filter(part_nums))
        )
        return build_success_outcomes(self.plan, part_nums, counts)

    def load(self, part_nums: Collection[int], stage: Stage | None = None) -> None:
        """Write the given slices and record them as completed."""
        if self.run.recall(f"attempt-{self.attempt}") is None:
            self.run.note(f"attempt-{self.attempt}")
        with self.run.recording_errors(attempt=self.attempt):
            outcomes = self.write(part_nums, stage)
        self.run.record(outcomes, self.attempt)

    def finish(self, slices_per_step: int = 16) -> None:
        """Load all pending slices in batches. A failure loses at most one batch of work.

        Slices that cannot be read independently would cost a full scan per batch. They are staged
        together up front, so all later batches and attempts only swap partitions.
        """
        pending, stage = self.unfinished(), None
        if pending and not self.transfer.source.reads_slices_apart(self.plan):
            with self.run.recording_errors(attempt=self.attempt):
                stage = get_or_create_stage(
                    self.run, self.transfer.target, lambda: self._rows(pending)
                )
        for offset in range(0, len(pending), slices_per_step):
            self.load(pending[offset : offset + slices_per_step], stage)

    def _rows(self, part_nums: Collection[int]) -> DataFrame:
        return self.transfer.arranged(
            self.transfer.target_rows(self.plan, part_nums), self.plan
        )

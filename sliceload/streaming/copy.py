"""Copy source rows into a partitioned target as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sliceload.operators.slicing import SlicePlan
from sliceload.plans.copy import Transfer, build_success_outcomes
from sliceload.sinks.target import Target
from sliceload.sources.links import Source
from sliceload.streaming.base import StreamJob
from sliceload.workspace import Workspace


class ContinuousCopyJob(StreamJob):
    """Appends each matching row to its slice exactly once, and audits every batch and slice.

    The job keeps no per-row state and requires no shuffle.
    """

    def __init__(
        self,
        workspace: Workspace,
        source_name: str,
        target: Target,
        plan: SlicePlan,
        predicate: str | None = None,
    ):
        super().__init__(workspace)
        self.target = target
        self.plan = plan
        self.predicate = predicate
        self.run = workspace.audit.run(source_name, target.name, run_id="continuous")
        self._last_audited: int | None = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        transfer = Transfer(
            Source(self.run.source, stream_df), self.target, self.predicate
        )
        return transfer.target_rows(self.plan)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_marker_path = self.workspace.path(f"checkpoint/receipts/{batch_id}.json")
        row_counts = self.target.append_once(batch_df, commit_marker_path)
        if not self._audited(batch_id):
            outcomes = build_success_outcomes(
                self.plan, {*self.plan.planned, *row_counts}, row_counts
            )
            self.run.record(outcomes, batch_id=batch_id)
        self._last_audited = batch_id

    def read(self) -> DataFrame:
        return self.target.read()

    def _audited(self, batch_id: int) -> bool:
        """Return whether the batch is already recorded in the audit log.

        Only the first batch after startup can be a replay, so the log is read only for that batch.
        """
        if self._last_audited is not None:
            return batch_id <= self._last_audited
        return not self.run.slices().where(f"batch_id = {batch_id}").isEmpty()

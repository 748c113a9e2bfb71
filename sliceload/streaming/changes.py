"""Keep a replicated table in sync with its source's change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sliceload.sinks.layered import latest
from sliceload.sinks.table import PublishedTable
from sliceload.sources.changes import (
    CHANGE_ORDER,
    get_committed_changes,
    apply_changes_to_snapshot,
)
from sliceload.streaming.base import LayeredStreamJob
from sliceload.workspace import Workspace


class ChangeApplyJob(LayeredStreamJob):
    """Applies CDC records in effective commit order, tolerating late and duplicate records.

    Each record has a ``change_type`` and the full after-image of the row identified by ``key``.
    Records without a ``commit_no`` were rolled back. The table is the initial snapshot, written
    once, merged on read with the latest change per key. A DELETE is kept as a tombstone so that an
    older change cannot restore the row. A batch reads no stored data and writes only its own keys.
    """

    def __init__(self, workspace: Workspace, initial: DataFrame, key: Sequence[str]):
        super().__init__(workspace)
        self.key = list(key)
        schema = initial.schema.toNullable()
        self.loaded = workspace.table(PublishedTable, "first_load", schema)
        self.loaded.publish_once(initial)
        self.changes = self._layered(
            "changes",
            f"{schema.toDDL()}, commit_no bigint, change_id bigint, is_deleted boolean",
            latest(key, CHANGE_ORDER),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_committed_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``commit_no`` of its latest change, if any."""
        return apply_changes_to_snapshot(
            self.loaded.read(), self.changes.read(), self.key
        )

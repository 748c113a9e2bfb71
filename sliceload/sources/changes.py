"""Reconstruct a table as of a given commit from a base snapshot and its change log (CDC)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sliceload.errors import BadSource
from sliceload.sinks.layered import latest
from sliceload.sources.links import Source

CHANGE_ORDER = ("commit_no", "change_id")

_SNAPSHOT = "SNAPSHOT"


def get_committed_changes(changes_df: DataFrame) -> DataFrame:
    """Filter out rolled-back changes and add an ``is_deleted`` flag for deletes."""
    is_deleted = col("change_type").eqNullSafe("DELETE")
    return changes_df.where("isnotnull(commit_no)").withColumn("is_deleted", is_deleted)


def apply_changes_to_snapshot(
    snapshot_df: DataFrame, latest_changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to a snapshot, adding ``commit_no`` (null for unchanged rows).

    ``latest_changes_df`` must hold at most one change per key from ``get_committed_changes``.
    """
    unchanged_df = snapshot_df.join(
        latest_changes_df, list(key_columns), "left_anti"
    ).select(*snapshot_df.columns)
    upserts_df = latest_changes_df.where("NOT is_deleted").select(
        *snapshot_df.columns, "commit_no"
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


@dataclass(frozen=True)
class ChangeLogLink:
    """Opens ``table`` as of the log's latest commit, or ``table@number`` as of a specific commit.

    The source name includes the commit, so all slices and restarts read the same version.
    """

    table: str
    snapshot: DataFrame
    changes: DataFrame
    key: tuple[str, ...]

    def name_at(self, as_of_timestamp: str | None = None) -> str:
        """Return the source name pinned to the latest commit at or before ``as_of_timestamp``."""
        changes_df = (
            self.changes.where(col("committed_at") <= as_of_timestamp)
            if as_of_timestamp
            else self.changes
        )
        (commit_no,) = changes_df.agg(F.max("commit_no")).first()
        return f"{self.table.upper()}@{_SNAPSHOT if commit_no is None else commit_no}"

    def open(self, table: str | None) -> Source:
        table_name, _, commit = (table or "").upper().partition("@")
        if table_name == self.table.upper() and not commit:
            return self.open(self.name_at())
        is_commit_number = commit.isascii() and commit.removeprefix("-").isdigit()
        if table_name != self.table.upper() or not (
            is_commit_number or commit == _SNAPSHOT
        ):
            raise BadSource(f"unknown source {table!r}")
        if commit == _SNAPSHOT:
            return Source(table.upper(), self.snapshot)
        changes_df = get_committed_changes(self.changes).where(
            col("commit_no") <= int(commit)
        )
        merged_df = apply_changes_to_snapshot(
            self.snapshot, latest(self.key, CHANGE_ORDER)(changes_df), self.key
        )
        return Source(table.upper(), merged_df.drop("commit_no"))

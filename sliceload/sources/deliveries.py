"""Snapshot reads of a file source that receives new commits while it is being copied.

The producer writes each commit to its own subdirectory, and the names sort in commit order. The
first commit is a full snapshot. Each later one is a delta with at most one new version per key and
``is_deleted`` set to true for deleted rows. Spark's ``_SUCCESS`` file marks a completed commit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from sliceload.errors import BadSource
from sliceload.functions.sql import quoted
from sliceload.sources.links import Source
from sliceload.storage import HadoopFileSystem

IS_DELETED = "is_deleted"


@dataclass(frozen=True)
class DeliveryLink:
    """Opens ``table`` as of its latest completed commit, or ``table@commit`` as of a specific one.

    The source name always includes the commit, so a run that stores the name reads the same
    version in every slice and after every restart. ``key`` is the table's primary key.
    """

    spark: SparkSession
    folder: str
    table: str
    key: tuple[str, ...]

    def commits(self) -> list[str]:
        """List completed commits in order, stopping at the first incomplete one."""
        fs = HadoopFileSystem(self.spark, self.folder)

        def is_complete(commit: str) -> bool:
            return fs.exists(f"{self.folder}/{commit}/_SUCCESS")

        return list(takewhile(is_complete, fs.names(self.folder)))

    def open(self, table: str | None) -> Source:
        table_name, _, pinned_commit = (table or "").partition("@")
        commits = self.commits()
        if (
            table_name.upper() != self.table.upper()
            or not commits
            or (pinned_commit and pinned_commit not in commits)
        ):
            raise BadSource(f"unknown source {table!r}")
        if pinned_commit:
            commits = commits[: commits.index(pinned_commit) + 1]
        return Source(f"{self.table.upper()}@{commits[-1]}", self._rows_after(commits))

    def _rows_after(self, commits: list[str]) -> DataFrame:
        snapshot_path, *delta_paths = (f"{self.folder}/{commit}" for commit in commits)
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        key_struct = struct(*map(quoted, self.key))
        record_struct = struct(*map(quoted, snapshot_df.columns), IS_DELETED)
        latest_changes_df = (
            self.spark.read.schema(
                f"{snapshot_df.schema.toNullable().toDDL()}, {IS_DELETED} boolean"
            )
            .parquet(*delta_paths)
            .groupBy(key_struct.alias("_changed_key"))
            .agg(max_by(record_struct, "_metadata.file_path").alias("_version"))
        )
        unchanged_df = snapshot_df.join(
            latest_changes_df, key_struct == col("_changed_key"), "left_anti"
        )
        upserts_df = (
            latest_changes_df.select("_version.*")
            .where(f"{IS_DELETED} IS NOT TRUE")
            .drop(IS_DELETED)
        )
        return unchanged_df.unionByName(upserts_df)

"""Target tables with one partition per slice, loaded by insert or by staged partition exchange."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from sliceload.functions.names import PART_NUM
from sliceload.functions.sql import sql_string_literal
from sliceload.sinks.table import COMPRESSION, ExternalTable, scala_seq_to_list
from sliceload.storage import HadoopFileSystem

PartitionValue = int | None

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Stage:
    """Staged data in the target's format, invisible to readers, with one directory per partition."""

    rows: DataFrame
    root: str
    folders: Mapping[PartitionValue, str]


def build_partition_filter(
    partitions: Collection[PartitionValue], column: str = PART_NUM
) -> Column:
    """Build a partition pruning predicate for the given values, which may include None."""
    in_list = ", ".join(
        str(partition) for partition in partitions if partition is not None
    )
    predicates = [f"{column} IN ({in_list})"] if in_list else []
    predicates += [f"{column} IS NULL"] if None in partitions else []
    return expr(" OR ".join(predicates) or "false")


def count_rows_by_partition(
    rows: DataFrame, column: str = PART_NUM
) -> dict[PartitionValue, int]:
    """Count the rows in each non-empty partition of a target or stage. Reads no column data."""
    return dict(rows.groupBy(column).count().collect())


class Target(ExternalTable):
    """A table partitioned by one integer column. Concurrent writers are not supported.

    No method shuffles the rows: each task writes its own input, so a slice of any size is
    written with the same parallelism as it is read.
    """

    partitioning = f"{PART_NUM} int"

    @property
    def partition_column(self) -> str:
        return self.partitioning.split()[0]

    def partitions(self) -> set[PartitionValue]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        return {_parse_partition_folder(name) for (name,) in partition_rows}

    def locations(self) -> dict[PartitionValue, str]:
        """Return the location of every partition using a single catalog call."""
        session_state = self.spark._jsparkSession.sessionState()
        table_identifier = session_state.sqlParser().parseTableIdentifier(
            self._sql_name
        )
        catalog_partitions = session_state.catalog().listPartitions(
            table_identifier, self.spark._jvm.scala.Option.empty()
        )
        return {
            _parse_partition_value(entry.spec().head()._2()): self._files.qualified(
                entry.location()
            )
            for entry in scala_seq_to_list(catalog_partitions)
        }

    def full_refresh(self, rows: DataFrame) -> None:
        """Overwrite the entire table. Existing data may be lost if the insert fails."""
        _, details = self._describe()
        overwrite_mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        if "dynamic" in f"{overwrite_mode} {details.get('Storage Properties')}".lower():
            # Dynamic partition overwrite would retain partitions that receive no new rows.
            self.replace_all(self.stage(rows))
        else:
            self._insert(rows, overwrite=True)

    def stage(
        self, rows: DataFrame, *extra_columns: str, rows_per_file: int | None = None
    ) -> Stage:
        """Write rows to a new stage. ``extra_columns`` are readable only from the stage."""
        stage_root = self.stages.new()
        column = self.partition_column
        aligned_df = self._aligned(rows, *extra_columns).withColumnRenamed(
            self.schema.names[-1], column
        )
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        aligned_df.write.options(**write_options).parquet(
            stage_root, partitionBy=column, compression=COMPRESSION
        )
        return self.open_stage(stage_root, aligned_df.schema)

    def stage_partition(self, rows: DataFrame, partition: int) -> Stage:
        """Stage rows that have no partition column as a single partition, preserving row order."""
        stage_root = self.stages.new()
        column = self.partition_column
        aligned_df = self._aligned(rows.withColumn(column, lit(partition)))
        aligned_df.drop(column).write.parquet(
            f"{stage_root}/{column}={partition}", compression=COMPRESSION
        )
        self._files.write_text(f"{stage_root}/_SUCCESS", "")
        return self.open_stage(stage_root, aligned_df.schema)

    def open_stage(self, stage_root: str, schema: StructType | str) -> Stage:
        """Open a previously written stage."""
        locations = {
            _parse_partition_folder(name): f"{stage_root}/{name}"
            for name in self._files.names(stage_root)
        }
        return Stage(
            self.spark.read.schema(schema).parquet(stage_root), stage_root, locations
        )

    def swap_in(self, stage: Stage, partitions: Collection[PartitionValue]) -> None:
        """Replace the given partitions with staged data, emptying those absent from the stage.

        The swap is atomic per partition.
        """
        locations = {
            p: stage.folders.get(p) or self._empty_folder(stage, p) for p in partitions
        }
        for partition in self._retire(locations):
            self._alter(
                f"{self._spec(partition)} SET LOCATION {sql_string_literal(locations.pop(partition))}"
            )
        if locations:
            add_clauses = (
                f"{self._spec(partition)} LOCATION {sql_string_literal(path)}"
                for partition, path in locations.items()
            )
            self._alter(f"ADD {' '.join(add_clauses)}")

    def exchange(self, stage: Stage, partition: PartitionValue) -> Stage:
        """Swap in one partition and return its previous data as a stage for rollback."""
        stage_root = self.stages.new()
        if partition in self.partitions():
            previous_location = self.location(self._spec(partition))
            rows = self.spark.read.schema(self.schema[:-1]).parquet(previous_location)
            rows = rows.withColumn(self.partition_column, lit(partition).cast("int"))
            rollback_stage = Stage(rows, stage_root, {partition: previous_location})
        else:
            rollback_stage = Stage(self.read().where("false"), stage_root, {})
        self.swap_in(stage, [partition])
        return rollback_stage

    def replace_all(self, stage: Stage) -> None:
        """Swap in every partition of the stage and drop all others.

        The table location is also set to the stage root. Otherwise, a later insert into a dropped
        partition would reuse its old directory and make the stale files visible again.
        """
        self.swap_in(stage, stage.folders)
        self.drop(self.partitions() - stage.folders.keys())
        self._alter(f"SET LOCATION {sql_string_literal(stage.root)}")

    def drop(self, partitions: Collection[PartitionValue]) -> None:
        """Drop the given partitions from the catalog without deleting their files."""
        if partitions and (existing_partitions := self._retire(partitions)):
            self._alter(f"DROP {', '.join(map(self._spec, existing_partitions))}")

    def clear(self) -> None:
        """Drop all partitions."""
        stage_root = self.stages.new()
        self._files.make_folder(stage_root)
        self.replace_all(Stage(self.read().where("false"), stage_root, {}))

    def append_once(
        self, rows: DataFrame, manifest_path: str
    ) -> dict[PartitionValue, int]:
        """Append rows exactly once, using ``manifest_path`` as the idempotency key.

        The rows are staged, the stage is recorded in the manifest, and its files are then moved
        into the partitions. A retry reads the manifest and moves only the remaining files.
        Returns the number of rows appended to each partition.
        """
        manifest_fs = HadoopFileSystem(self.spark, manifest_path)
        if not manifest_fs.exists(manifest_path):
            stage = self.stage(rows)
            row_counts = count_rows_by_partition(stage.rows, self.partition_column)
            entries = [
                [partition, stage.folders[partition], row_count]
                for partition, row_count in row_counts.items()
            ]
            manifest_fs.write_text(manifest_path, json.dumps(entries))
        manifest = json.loads(manifest_fs.read_text(manifest_path))
        if manifest:
            self._alter(
                f"ADD IF NOT EXISTS {' '.join(self._spec(partition) for partition, _, _ in manifest)}"
            )
        for partition, staged_dir, _ in manifest:
            partition_dir = self.location(self._spec(partition))
            for name in self._files.names(staged_dir):
                self._files.move(f"{staged_dir}/{name}", f"{partition_dir}/{name}")
        self.spark.catalog.refreshTable(self._sql_name)
        return {partition: row_count for partition, _, row_count in manifest}

    def unused_folders(self) -> list[str]:
        """List unreferenced partition directories, which hold replaced data or unused stages.

        Loads never delete them, since running queries and rollbacks may still need them.
        """
        active_locations = set(self.locations().values())
        roots = [self._home, *self.stages.all()]
        partition_dirs = (
            f"{root}/{name}" for root in roots for name in self._files.names(root)
        )
        return [path for path in partition_dirs if path not in active_locations]

    def _retire(self, partitions: Collection[PartitionValue]) -> list[PartitionValue]:
        """Journal the partitions' locations before a swap or drop; return the partitions that exist."""
        previous_locations = {
            partition: path
            for partition, path in self.locations().items()
            if partition in partitions
        }
        self.stages.record_replaced(previous_locations)
        return list(previous_locations)

    def _spec(self, partition: PartitionValue) -> str:
        return f"PARTITION ({self.partition_column} = {'NULL' if partition is None else int(partition)})"

    def _empty_folder(self, stage: Stage, partition: PartitionValue) -> str:
        partition_dir = f"{stage.root}/{self.partition_column}={_NULL_PARTITION if partition is None else partition}"
        self._files.make_folder(partition_dir)
        return partition_dir


class ListPartitionedTable(ExternalTable):
    """A table partitioned by the ``part_name`` column produced by ``list_partition``."""

    partitioning = "part_name string"


def _parse_partition_folder(folder_name: str) -> PartitionValue:
    return _parse_partition_value(folder_name.partition("=")[2])


def _parse_partition_value(value: str | None) -> PartitionValue:
    return None if value in (None, _NULL_PARTITION) else int(value)

"""Compressed Parquet catalog tables whose data is replaced by updating their location.

New data is written to a fresh *stage* directory next to the table, invisible to readers, and goes
live when the catalog location is updated. This metadata-only step copies and deletes no data, so
it is as cheap on an object store as on HDFS and does not affect running queries.
"""

from __future__ import annotations

from functools import cached_property
from itertools import dropwhile, takewhile
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sliceload.errors import BadColumns, BadTarget
from sliceload.functions.sql import quoted, sql_string_literal
from sliceload.sinks.stages import StageFolders
from sliceload.storage import HadoopFileSystem

COMPRESSION = "zstd"

# Spark drops NOT NULL on Parquet tables, so required columns are tracked in table properties.
_REQUIRED_PROPERTY_PREFIX = "sliceload.required."

# Stages for a table at <location> are stored under <location>.stages/.
_STAGES_DIR = ".stages/"


class ExternalTable:
    """An existing external Parquet table. Always read it by name, since its locations change."""

    # Partition column DDL ("name type"), or an empty string for an unpartitioned table.
    partitioning = ""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._sql_name = _sql_name(name)
        if not spark.catalog.tableExists(self._sql_name):
            raise BadTarget(f"unknown table {name!r}")
        partitioning, details = self._describe()
        if (
            details.get("Provider", "").lower() != "parquet"
            or partitioning != self.partitioning
        ):
            expected_layout = (
                f"partitioned by {self.partitioning}"
                if self.partitioning
                else "unpartitioned"
            )
            raise BadTarget(f"{name} must be a Parquet table, {expected_layout}")
        if details.get("Type") != "EXTERNAL":
            raise BadTarget(
                f"{name} is managed, so dropping a partition would delete its files"
            )

        # Resolve the table's original location, even if it now points to a stage.
        location = details["Location"].rstrip("/")
        base_path, separator, stage_name = location.rpartition(_STAGES_DIR)
        self._home = base_path if separator and "/" not in stage_name else location
        self._files = HadoopFileSystem(spark, self._home)
        self.stages = StageFolders(self._files, self._home + _STAGES_DIR)

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType | str, location: str
    ) -> Self:
        """Open the table, first creating it as an external table if it does not exist.

        The location of a new table must be unused. Existing data belongs either to something else
        or to a table whose catalog entry was lost, so it is unsafe to treat the location as empty.
        """
        if spark.catalog.tableExists(_sql_name(name)):
            return cls(spark, name)
        fs = HadoopFileSystem(spark, location)
        location = fs.qualified(location)
        if fs.names(location) or fs.names(location + _STAGES_DIR):
            raise BadTarget(f"{location} is in use, but not by a table named {name}")

        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        required_properties = ", ".join(
            f"{sql_string_literal(_REQUIRED_PROPERTY_PREFIX + field.name)} = 'true'"
            for field in schema
            if not field.nullable
        )
        fs.make_folder(location)
        spark.sql(
            f"CREATE TABLE {_sql_name(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION {sql_string_literal(location)} "
            + (
                f"PARTITIONED BY ({cls.partitioning.split()[0]}) "
                if cls.partitioning
                else ""
            )
            + (f"TBLPROPERTIES ({required_properties})" if required_properties else "")
        )
        return cls(spark, name)

    def read(self) -> DataFrame:
        return self.spark.table(self._sql_name)

    def is_read_by(self, df: DataFrame) -> bool:
        """Return whether ``df`` reads this table by name or path, including in views or subqueries."""
        plan = df._jdf.queryExecution().analyzed()
        return any(
            f"{path}/".startswith((f"{self._home}/", self.stages.folder))
            for query in (plan, *scala_seq_to_list(plan.subqueriesAll()))
            for leaf in scala_seq_to_list(query.collectLeaves())
            for path in _get_scanned_paths(leaf)
        )

    @cached_property
    def schema(self) -> StructType:
        """The table schema, with required columns marked non-nullable."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}").collect()
        )
        return StructType(
            [
                StructField(
                    field.name,
                    field.dataType,
                    _REQUIRED_PROPERTY_PREFIX + field.name not in properties,
                    field.metadata,
                )
                for field in self.read().schema
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data. Not idempotent: a retry adds duplicates."""
        self._insert(df, overwrite=False)

    def add_columns(self, fields: list[StructField]) -> None:
        """Add any fields missing from the table schema. New columns are null in existing rows."""
        existing_names = {name.upper() for name in self.schema.names}
        if new_fields := [
            field for field in fields if field.name.upper() not in existing_names
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})")
            del self.schema

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        try:
            self._aligned(df).write.insertInto(self._sql_name, overwrite)
        finally:
            # Spark does not refresh the table after a failure or, when streaming, in the caller's session.
            self.spark.catalog.refreshTable(self._sql_name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {clause}")

    def _describe(self, partition_spec: str = "") -> tuple[str, dict[str, str]]:
        """Return the partition column DDL and the catalog details of the table or a partition."""
        rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._sql_name} {partition_spec}"
        ).collect()

        def parse_section(heading: str) -> list[tuple[str, str]]:
            remaining_rows = dropwhile(
                lambda row: not row.col_name.startswith(heading), rows
            )
            return [
                row[:2] for row in takewhile(lambda row: row.col_name, remaining_rows)
            ][1:]

        partitioning = ", ".join(
            f"{name.lower()} {data_type}"
            for name, data_type in parse_section("# col_name")
        )
        return partitioning, dict(parse_section("# Detailed"))

    def location(self, partition_spec: str = "") -> str:
        """Return the current location of the table or one of its partitions."""
        _, details = self._describe(partition_spec)
        return details["Location"]

    def _aligned(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select columns in table order and validate their types.

        Files written with mismatched types would make the table unreadable.
        """
        aligned_df = df.selectExpr(*map(quoted, (*self.schema.names, *extra_columns)))
        for field, (_, actual_type) in zip(
            self.schema, aligned_df.dtypes, strict=False
        ):
            if actual_type != field.dataType.simpleString():
                raise BadColumns(
                    f"{self.name} holds {field.simpleString()}, not {actual_type}"
                )
        return aligned_df


class PublishedTable(ExternalTable):
    """An unpartitioned table whose entire contents are replaced atomically."""

    def publish(self, df: DataFrame) -> None:
        """Replace the table's data with ``df``, which may be derived from the table itself.

        The existing data is preserved on failure.
        """
        stage_root = self.stages.new()
        self._aligned(df).write.parquet(stage_root, compression=COMPRESSION)
        self._alter(f"SET LOCATION {sql_string_literal(stage_root)}")

    def publish_once(self, df: DataFrame) -> None:
        """Publish ``df`` only if nothing has been published to the table before."""
        if self.location().rstrip("/") == self._home:
            self.publish(df)

    def unused_folders(self) -> list[str]:
        """List directories from previous versions and failed writes. The library never deletes them."""
        current_location = self.location()
        return [path for path in self.stages.all() if path != current_location]


def scala_seq_to_list(scala_seq: Any) -> list[Any]:
    indexed_seq = scala_seq.toIndexedSeq()
    return [indexed_seq.apply(i) for i in range(indexed_seq.size())]


def _get_scanned_paths(leaf: Any) -> list[str]:
    """Return the root paths of an analysed plan's leaf node, or [] if it is not a file scan."""
    if leaf.nodeName() != "LogicalRelation":
        return []
    if leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
        return []
    return [
        path.toString()
        for path in scala_seq_to_list(leaf.relation().location().rootPaths())
    ]


def _sql_name(name: str) -> str:
    if "" in name.split("."):
        raise BadTarget(f"{name!r} is not a table name")
    return ".".join(map(quoted, name.split(".")))

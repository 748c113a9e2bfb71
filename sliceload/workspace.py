"""The storage folder and catalog name prefix for a job's tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from sliceload.functions.names import PART_NUM
from sliceload.sinks.audit import AuditLog
from sliceload.sinks.table import ExternalTable
from sliceload.sinks.target import Target
from sliceload.storage import get_shared_root, generate_unique_token

logger = logging.getLogger(__name__)

Table = TypeVar("Table", bound=ExternalTable)


@dataclass(frozen=True)
class Workspace:
    """A namespace of tables named ``<prefix>_<name>`` and stored in ``<folder>/<name>``.

    Creating a workspace with the same folder and prefix reopens the same tables.
    """

    spark: SparkSession
    folder: str
    prefix: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace under the shared root folder."""
        prefix = f"{label}_{generate_unique_token()}"
        folder = f"{get_shared_root(spark)}/sliceload/{prefix}"
        logger.info("tables %s_* and their audit log are in %s", prefix, folder)
        return cls(spark, folder, prefix)

    @cached_property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, self.path("audit"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, table_cls: type[Table], name: str, schema: StructType | str
    ) -> Table:
        return table_cls.create(
            self.spark, f"{self.prefix}_{name}", schema, self.path(name)
        )

    def target(self, schema: StructType | str, name: str = "target") -> Target:
        """Create a target table with the given schema, adding ``part_num`` if it is missing."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if PART_NUM not in map(str.lower, schema.names):
            schema = StructType([*schema, StructField(PART_NUM, IntegerType())])
        return self.table(Target, name, schema)

    def target_holding(self, df: DataFrame, name: str = "target") -> Target:
        """Copy a loaded table into a target that a job can modify without changing the original."""
        target = self.target(df.schema.toNullable(), name)
        target.append(df)
        return target

"""Source links resolve a qualified table name to a source, or reject it before any write."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import Protocol, Self

from pyspark import errors
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from sliceload.errors import BadFilter, BadSource
from sliceload.functions.hashing import content_hash_sql
from sliceload.functions.sql import quoted
from sliceload.operators.shaping import find_fields, filter_rows
from sliceload.operators.slicing import ComputedPlan, SlicePlan
from sliceload.sources.tables import read_table

UNIT_WEIGHT = "_weight"

_EVALUATION_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)
_QUALIFIED_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+\.[A-Za-z0-9_]+")


def is_qualified_name(name: str | None) -> bool:
    """Return whether the name is ``owner.table`` in ASCII letters, digits and underscores."""
    return name is not None and _QUALIFIED_NAME_PATTERN.fullmatch(name) is not None


@dataclass(frozen=True)
class Source:
    """A named source table and the filters applied to it through ``where``."""

    name: str
    rows: DataFrame
    _: KW_ONLY
    native_filters: tuple[str, ...] = ()

    def units(self, column: str, unit_start_sql: str) -> DataFrame:
        """Count the rows in each unit (value bucket) of a column, reading only that column.

        ``unit_start_sql`` computes the lower bound of a row's unit, with ``{0}`` for the column.
        """
        (field,) = find_fields(self.rows.schema, [column], "source")
        unit_start = (
            expr(unit_start_sql.format(quoted(column)))
            .cast(field.dataType)
            .alias(column)
        )
        non_null_df = self.rows.where(f"isnotnull({quoted(column)})")
        return non_null_df.groupBy(unit_start).agg(F.count("*").alias(UNIT_WEIGHT))

    def hash_plan(self, fields: Sequence[StructField], num_slices: int) -> ComputedPlan:
        """Build a plan that hash-partitions rows into ``num_slices`` slices on the given fields."""
        part_num_sql = f"pmod({content_hash_sql(fields)}, {num_slices}) + 1"
        return ComputedPlan(part_num_sql, num_slices, has_default=False, scattered=True)

    def sliced(
        self, plan: SlicePlan, part_nums: Collection[int] | None, predicate: str | None
    ) -> DataFrame:
        """Return the rows of the given slices that match the predicate, with their ``part_num``.

        All slices are read if ``part_nums`` is None. Files are split by size, so a single scan
        covers all slices.
        """
        df = self.rows if part_nums is None else plan.restrict(self.rows, part_nums)
        return plan.assign(filter_rows(df, predicate))

    def reads_slices_apart(self, plan: SlicePlan) -> bool:
        """Return whether each task reads few slices, making a single slice cheap to read."""
        return not plan.scattered

    def where(self, native_filter: str | None) -> Source:
        """Apply a filter written in the source's native dialect, which here is Spark SQL."""
        return replace(self, rows=filter_rows(self.rows, native_filter))._noting(
            native_filter
        )

    def count(self, predicate: str | None = None) -> int:
        """Count the rows that match a predicate, independently of any slice plan."""
        return filter_rows(self.rows, predicate).count()

    def check_filter(self, predicate: str | None) -> None:
        """Validate a predicate by evaluating it on all rows, reading only the columns it uses."""
        try:
            if (predicate or "").strip():
                self.count(predicate)
        except _EVALUATION_ERRORS as error:
            raise BadFilter(f"{predicate!r} cannot be evaluated: {error}") from error

    def _noting(self, native_filter: str | None) -> Self:
        new_filters = (native_filter,) if (native_filter or "").strip() else ()
        return replace(self, native_filters=(*self.native_filters, *new_filters))


class Link(Protocol):
    def open(self, table: str | None) -> Source:
        """Return the source with the given name, or raise ``BadSource`` if it does not exist."""


@dataclass(frozen=True)
class FolderLink:
    """A link to Parquet tables in one folder; ``tables`` maps upper-case names to stored names."""

    spark: SparkSession
    folder: str
    tables: Mapping[str, str]

    def open(self, table: str | None) -> Source:
        name = (table or "").upper()
        if name not in self.tables:
            raise BadSource(f"unknown source {table!r}")
        try:
            return Source(name, read_table(self.spark, self.folder, self.tables[name]))
        except AnalysisException as error:
            raise BadSource(f"the files of {name} cannot be read") from error


@dataclass(frozen=True)
class CatalogLink:
    """A link to the tables and views in the session catalog."""

    spark: SparkSession

    def open(self, table: str | None) -> Source:
        try:
            return Source(table, self.spark.table(table or ""))
        except AnalysisException as error:
            raise BadSource(f"unknown source {table!r}") from error

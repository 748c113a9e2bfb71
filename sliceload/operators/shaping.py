"""Filter source rows and conform them to a target schema, matching columns by name."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from sliceload.errors import BadColumns, BadFilter
from sliceload.functions.names import (
    METADATA_COLUMNS,
    DEFAULT_PARTITION,
    PART_NUM,
    STANDARD_PARTITIONS,
)
from sliceload.functions.numbers import integer_sql
from sliceload.functions.sql import quoted, sql_string_literal, sql_type
from sliceload.operators.ordered import ZONE, prepare_ordered_rows

# Field metadata key under which Spark stores the declared length of CHAR and VARCHAR columns.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def filter_rows(df: DataFrame, predicate: str | None = None) -> DataFrame:
    """Filter rows by a SQL predicate. A ``None`` or blank predicate keeps all rows."""
    if predicate is None or not predicate.strip():
        return df
    try:
        # Validate both forms: the bare form accepts a trailing word as an alias, and the
        # parenthesized form accepts unbalanced parentheses.
        df.where(predicate)
        return df.where(f"({predicate}\n)")
    except AnalysisException as error:
        raise BadFilter(
            f"{predicate!r} is not a predicate on the source's columns"
        ) from error


def tag_slice(df: DataFrame, part_num: int) -> DataFrame:
    """Add a constant ``part_num`` column that assigns all rows to one slice."""
    return df.withColumn(PART_NUM, lit(part_num).cast("int"))


def copied_columns(target: StructType) -> list[str]:
    """Return the columns copied by default: all target columns except the metadata columns."""
    names = (name for name in target.names if name.lower() not in METADATA_COLUMNS)
    return sorted(names, key=str.lower)


def find_fields(
    schema: StructType, names: Iterable[str], side: str
) -> list[StructField]:
    """Look up fields by case-insensitive name, deduplicated and in the requested order."""
    fields_by_name = {field.name.upper(): field for field in schema}
    requested = list(dict.fromkeys(name.upper() for name in names))
    if missing := [name for name in requested if name not in fields_by_name]:
        raise BadColumns(f"the {side} has no column {', '.join(map(repr, missing))}")
    return [fields_by_name[name] for name in requested]


class Projection:
    """A mapping from source columns to target columns, validated on construction.

    A value is invalid (reported in ``misfits``) if it cannot be cast to the target type, exceeds
    the column's length, or is null in a non-nullable column. Values are never truncated: numbers
    are rounded half away from zero. Strings may use the full range of an integer column unless
    ``text_digits`` sets a digit limit for it. Expressions are stored as SQL strings so that they
    can all be sent to the JVM in one call.
    """

    def __init__(
        self,
        source: DataFrame,
        target: StructType,
        columns: Sequence[str] | None = None,
        text_digits: Mapping[str, int] | None = None,
    ):
        names = copied_columns(target) if columns is None else columns
        names = [name for name in names if name.lower() != PART_NUM]
        if not names:
            raise BadColumns("there is no column to copy")
        source_fields = find_fields(source.schema, names, "source")
        self.source_columns = [source_field.name for source_field in source_fields]
        self._target = target
        self._values: dict[str, str] = {}
        self._misfits: dict[str, str] = {}
        digit_limits = {
            name.upper(): digits for name, digits in (text_digits or {}).items()
        }
        for source_field, target_field in zip(
            source_fields, find_fields(target, names, "target"), strict=True
        ):
            self._add(
                source_field, target_field, digit_limits.get(target_field.name.upper())
            )

        required = [
            f.name for f in target if not f.nullable and f.name.lower() != PART_NUM
        ]
        if unmapped := [name for name in required if name not in self._values]:
            raise BadColumns(f"the target requires {', '.join(unmapped)}")
        try:
            self.converted(source)
        except AnalysisException as error:
            raise BadColumns(
                "a source column cannot be converted to its target type"
            ) from error

    def _add(
        self,
        source_field: StructField,
        target_field: StructField,
        text_digits: int | None,
    ) -> None:
        source_col = quoted(source_field.name)
        value_sql = _conversion_sql(
            source_col, source_field.dataType, target_field, text_digits
        )
        self._values[target_field.name] = value_sql
        if not target_field.nullable:
            self._misfits[target_field.name.upper()] = f"isnull({value_sql})"
        elif value_sql != source_col:
            self._misfits[target_field.name.upper()] = (
                f"isnull({value_sql}) AND isnotnull({source_col})"
            )

    @property
    def can_misfit(self) -> bool:
        return bool(self._misfits)

    @property
    def misfits_sql(self) -> str:
        """SQL listing a row's invalid columns, uppercased and sorted, or null if the row is valid."""
        checks = sorted(self._misfits.items())
        names_sql = "".join(
            f", IF({condition}, {sql_string_literal(name)}, NULL)"
            for name, condition in checks
        )
        return f"nullif(concat_ws(','{names_sql}), '')"

    def converted(self, df: DataFrame) -> DataFrame:
        """Cast the copied columns to their target types, null invalid values and add ``misfits``."""
        select_exprs = (
            f"{value_sql} AS {quoted(name)}" for name, value_sql in self._values.items()
        )
        return df.selectExpr(*select_exprs, f"{self.misfits_sql} AS misfits")

    def target_rows(self, df: DataFrame) -> DataFrame:
        """Project source rows with a ``part_num`` onto the target schema. Unmapped columns are null.

        An invalid value fails the job that evaluates the result, so it is never written as null.
        """
        part_num_sql = PART_NUM
        if self.can_misfit:
            error_message_sql = (
                f"concat('a row does not fit the target in ', {self.misfits_sql})"
            )
            any_invalid_sql = " OR ".join(self._misfits.values())
            part_num_sql = (
                f"IF({any_invalid_sql}, raise_error({error_message_sql}), {PART_NUM})"
            )

        def field_sql(field: StructField) -> str:
            if field.name.lower() == PART_NUM:
                return part_num_sql
            return (
                self._values.get(field.name)
                or f"CAST(NULL AS {sql_type(field.dataType)})"
            )

        return df.selectExpr(
            *(f"{field_sql(f)} AS {quoted(f.name)}" for f in self._target)
        )


def _conversion_sql(
    value_sql: str,
    source_type: DataType,
    target_field: StructField,
    text_digits: int | None,
) -> str:
    """Build SQL that converts a value to the target field's type, or to null if it is invalid.

    The expression is returned unchanged if no cast or length check is needed.
    """
    target_type = sql_type(target_field.dataType)
    if isinstance(target_field.dataType, IntegralType) and isinstance(
        source_type, StringType
    ):
        value_sql = integer_sql(value_sql, text_digits)
    if isinstance(target_field.dataType, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        value_sql = f"round({value_sql})"
    if sql_type(source_type) != target_type:
        value_sql = f"try_cast({value_sql} AS {target_type})"
    length_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)",
        target_field.metadata.get(_CHAR_VARCHAR_METADATA_KEY, ""),
    )
    return (
        f"IF(length({value_sql}) <= {length_match[1]}, {value_sql}, NULL)"
        if length_match
        else value_sql
    )


def project_to_target(
    df: DataFrame, target: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast the copied columns to their target types and list the invalid ones in ``misfits``."""
    return Projection(df, target, columns).converted(df)


def list_partition(
    df: DataFrame,
    column: str = PART_NUM,
    values: Collection[int] = range(1, STANDARD_PARTITIONS + 1),
) -> DataFrame:
    """Add ``part_name``: ``P<value>`` for listed values, and ``P0`` for all others and null."""
    is_listed_sql = (
        f"{quoted(column)} IN ({', '.join(str(int(value)) for value in values)})"
    )
    part_name_sql = f"concat('P', STRING(IF({is_listed_sql}, {quoted(column)}, {DEFAULT_PARTITION})))"
    return df.withColumn("part_name", expr(part_name_sql))


def ordered_listagg(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    separator: str = ",",
    exclude: Collection[str] = (),
) -> DataFrame:
    """Concatenate each group's values in code point order as ``joined``, with count ``n_values``.

    A group whose values are all null or excluded is kept, with a null ``joined``. Skewed groups are
    sorted and concatenated per zone, so the final task only has to merge the partial results.
    """

    def concat_sorted(value_col: str, order_col: str) -> Column:
        sorted_values = sort_array(
            collect_list(struct(order_col, col(value_col).alias("piece")))
        )
        concatenated = array_join(sorted_values["piece"], separator)
        return when(count(value_col) > 0, concatenated).alias("joined")

    value = col(quoted(column))
    values_df = df.select(
        *group_by, when(~value.isin(list(exclude)), value).alias("value")
    )
    ordered = prepare_ordered_rows(values_df, ["value"], group_by)
    partial_df = ordered.zoned.groupBy(*group_by, ZONE).agg(
        concat_sorted("value", "value"), count("value").alias("n_values")
    )
    if not ordered.skew.lanes:
        return partial_df.drop(ZONE)
    return partial_df.groupBy(*group_by).agg(
        concat_sorted("joined", ZONE), F.sum("n_values").alias("n_values")
    )

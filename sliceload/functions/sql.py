"""Format identifiers, string literals and data types for Spark SQL."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quoted(name: str) -> str:
    """Quote an identifier with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_type(data_type: DataType) -> str:
    """Return the DDL string for a type. Unlike ``simpleString``, this quotes nested field names."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(f.name)}: {sql_type(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{sql_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{sql_type(data_type.keyType)}, {sql_type(data_type.valueType)}>"
    return data_type.simpleString()

"""Row content hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from sliceload.functions.sql import quoted

_LOSSLESS_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timeZone', 'UTC', "
    "'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def content_hash_sql(fields: Iterable[StructField], seed: int = 0) -> str:
    """Build a SQL expression for a null-aware 64-bit hash of the given fields.

    Spark's hash functions skip nulls and empty arrays, so moving a value to an adjacent column
    would not change the hash. To avoid such collisions, each field is preceded by its null flag
    and nested values are hashed as JSON.
    """
    hash_args = [str(seed)]
    for field in fields:
        column = quoted(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        hash_args += [
            f"isnull({column})",
            f"to_json({column}, {_LOSSLESS_JSON_OPTIONS})" if is_nested else column,
        ]
    return f"xxhash64({', '.join(hash_args)})"

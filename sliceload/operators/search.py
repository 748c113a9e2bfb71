"""Binary search row keys in a bounded, sorted list of cut points, without a join or shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from sliceload.functions.sql import quoted, sql_type

# Key values cast to strings by Spark, so they round-trip through Python, JSON and time zones.
CutPoint = tuple[str | None, ...]

# Searches with up to this many steps are unrolled into projections, which stay in whole-stage
# codegen. A filter on the result doubles in size with each projection it is pushed through, so
# longer searches run as a loop.
_UNROLLED_STEPS = 8


def to_cut_strings(columns: Sequence[str]) -> list[Column]:
    """Cast the columns to the string representation used by ``CutPoint``."""
    return [expr(f"STRING({quoted(name)}) AS {quoted(name)}") for name in columns]


def with_cut_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    cuts: Sequence[CutPoint],
    rank_col: str,
    on_cut: str | None = None,
) -> DataFrame:
    """Add ``rank_col``, the number of cut points at or before the row's key, using binary search.

    Keys are compared field by field with nulls last. If given, ``on_cut`` names an additional
    boolean column that indicates whether the key equals a cut point.
    """
    quoted_cols = [quoted(name) for name in key_cols]
    key_types = [
        sql_type(field.dataType) for field in df.selectExpr(*quoted_cols).schema
    ]
    fields_sql = ", ".join(f"isnull({column}), {column}" for column in quoted_cols)
    key_sql = f"CAST(struct({fields_sql}) AS {_nulls_last_key_type(key_types)}) AS _key"
    ranked_df = df.selectExpr("*", key_sql, "0 AS _at").withColumn(
        "_cuts", _cut_array_literal(cuts, key_types)
    )

    def search_step_sql(position: str, step: int | str) -> str:
        return (
            f"{position} + IF(get(_cuts, {position} + {step} - 1) <= _key, {step}, 0)"
        )

    steps = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    if len(steps) <= _UNROLLED_STEPS:
        for step in steps:
            ranked_df = ranked_df.withColumn("_at", expr(search_step_sql("_at", step)))
    else:
        search_sql = f"aggregate(array{tuple(steps)}, 0, (n, step) -> {search_step_sql('n', 'step')})"
        ranked_df = ranked_df.withColumn("_at", expr(search_sql))
    if on_cut:
        ranked_df = ranked_df.withColumn(on_cut, expr("get(_cuts, _at - 1) <=> _key"))
    return ranked_df.withColumn(rank_col, col("_at")).drop("_cuts", "_key", "_at")


def _nulls_last_key_type(key_types: Sequence[str]) -> str:
    """Return a struct type with a null flag before each value, since structs sort nulls first."""
    fields_sql = ", ".join(
        f"null{i}: boolean, value{i}: {key_type}"
        for i, key_type in enumerate(key_types)
    )
    return f"struct<{fields_sql}>"


def _cut_array_literal(cuts: Sequence[CutPoint], key_types: Sequence[str]) -> Column:
    """Return the cut points as one expression that is constant-folded into an array literal."""
    records = [
        {f"null{i}": value is None for i, value in enumerate(cut)}
        | {f"value{i}": value for i, value in enumerate(cut)}
        for cut in cuts
    ]
    string_cuts = from_json(
        lit(json.dumps(records)),
        f"array<{_nulls_last_key_type(['string'] * len(key_types))}>",
    )
    return string_cuts.cast(f"array<{_nulls_last_key_type(key_types)}>")

"""Bulk lookups, upserts and deletes on a key/value table.

Key matching is case-insensitive and whitespace-sensitive, and null keys never match. The table has
no unique constraint, so a key may match several rows. Changes are reduced to one row per key before
they are joined to the table, and each write operation returns the table's new contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    first,
    lit,
    max_by,
    raise_error,
    struct,
    upper,
    when,
)

from sliceload.functions.numbers import integer_sql
from sliceload.functions.sql import quoted
from sliceload.operators.skew import salted_join

NORMALIZED_KEY = "_folded_key"


def with_normalized_key(df: DataFrame, key: str = "name") -> DataFrame:
    """Add the uppercased join key used for case-insensitive matching."""
    return df.withColumn(NORMALIZED_KEY, upper(quoted(key)))


def summarize_keys(
    table_df: DataFrame, key: str = "name", value: str = "value"
) -> DataFrame:
    """Return each key's row count (``n_stored``), its value if it has exactly one row
    (``only_value``), and whether any of its values is non-numeric (``holds_text``)."""
    value_sql = quoted(value)
    parsed_value_sql = integer_sql(f"STRING({value_sql})")
    return (
        with_normalized_key(table_df, key)
        .where(f"isnotnull({NORMALIZED_KEY})")
        .groupBy(NORMALIZED_KEY)
        .agg(
            expr("count(*) AS n_stored"),
            expr(f"IF(count(*) = 1, first({value_sql}), NULL) AS only_value"),
            expr(f"count({value_sql}) > count({parsed_value_sql}) AS holds_text"),
        )
    )


def join_changes(
    table_df: DataFrame, changes_df: DataFrame, key: str = "name"
) -> DataFrame:
    """Left join the table to the changes, which must have at most one row per normalized key."""
    return salted_join(
        with_normalized_key(table_df, key), changes_df, [NORMALIZED_KEY], "left"
    )


def _append_inserts(
    df: DataFrame, table_df: DataFrame, inserts_df: DataFrame, key: str
) -> DataFrame:
    """Project ``df`` to the table's columns and append the inserts with uppercase keys."""
    return df.select(*map(quoted, table_df.columns)).unionByName(
        inserts_df.withColumnRenamed(NORMALIZED_KEY, key), allowMissingColumns=True
    )


def lookup_keys(
    requests_df: DataFrame, table_df: DataFrame, key: str = "name", value: str = "value"
) -> DataFrame:
    """Add each request's value and its ``outcome``: FOUND, MISSING or AMBIGUOUS.

    The value is null unless the outcome is FOUND.
    """
    summary_df = summarize_keys(table_df, key, value).select(
        NORMALIZED_KEY, "n_stored", "only_value"
    )
    outcome_sql = (
        "IF(isnull(n_stored), 'MISSING', IF(n_stored = 1, 'FOUND', 'AMBIGUOUS'))"
    )
    return (
        salted_join(
            with_normalized_key(requests_df, key), summary_df, [NORMALIZED_KEY], "left"
        )
        .withColumns({value: col("only_value"), "outcome": expr(outcome_sql)})
        .drop(*summary_df.columns)
    )


def merge_upsert(
    table_df: DataFrame,
    updates_df: DataFrame,
    key: str = "name",
    values: Sequence[str] = ("value",),
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Update all matching rows with the new values, including nulls, and insert missing keys.

    Updates are deduplicated by keeping the latest per key according to ``latest_by``. Without
    ``latest_by``, a duplicate key fails the job.
    """
    new_values = struct(*map(quoted, values))
    if latest_by:
        latest_values = max_by(new_values, struct(*map(quoted, latest_by)))
    else:
        duplicate_error = raise_error(
            concat(lit("several updates to the key "), NORMALIZED_KEY)
        )
        latest_values = when(count("*") == 1, first(new_values)).otherwise(
            duplicate_error
        )
    keyed_df = with_normalized_key(updates_df, key).where(
        f"isnotnull({NORMALIZED_KEY})"
    )
    changes_df = keyed_df.groupBy(NORMALIZED_KEY).agg(latest_values.alias("_new"))

    updated_df = join_changes(table_df, changes_df, key).withColumns(
        {
            name: expr(f"IF(isnull(_new), {quoted(name)}, _new.{quoted(name)})")
            for name in values
        }
    )
    inserts_df = changes_df.join(
        with_normalized_key(table_df, key).select(NORMALIZED_KEY).distinct(),
        NORMALIZED_KEY,
        "left_anti",
    )
    return _append_inserts(
        updated_df, table_df, inserts_df.select(NORMALIZED_KEY, "_new.*"), key
    )


class AccumulateResult(NamedTuple):
    table: DataFrame
    refused: DataFrame
    """Keys rejected because a stored value is non-numeric, with their ``n_events``."""


def merge_accumulate(
    table_df: DataFrame, events_df: DataFrame, key: str = "name", value: str = "value"
) -> AccumulateResult:
    """Increment counters stored as strings once per event, inserting any that are missing.

    A null counter stays null. If a key has any non-numeric value, all its rows are left unchanged.
    """
    changes_df = (
        with_normalized_key(events_df, key)
        .where(f"isnotnull({NORMALIZED_KEY})")
        .groupBy(NORMALIZED_KEY)
        .agg(count("*").alias("n_events"))
        .join(
            summarize_keys(table_df, key, value).select(NORMALIZED_KEY, "holds_text"),
            NORMALIZED_KEY,
            "left",
        )
    )
    increments_df = changes_df.where("NOT holds_text").selectExpr(
        NORMALIZED_KEY, "n_events AS _added"
    )
    new_value = expr(
        f"coalesce(STRING({integer_sql(quoted(value))} + _added), {quoted(value)})"
    )
    updated_df = join_changes(table_df, increments_df, key).withColumn(value, new_value)
    inserts_df = changes_df.where("isnull(holds_text)").selectExpr(
        NORMALIZED_KEY, f"STRING(n_events) AS {quoted(value)}"
    )
    rejected_df = changes_df.where("holds_text").select(
        col(NORMALIZED_KEY).alias(key), "n_events"
    )
    return AccumulateResult(
        _append_inserts(updated_df, table_df, inserts_df, key), rejected_df
    )


def delete_by_key(
    table_df: DataFrame, keys_df: DataFrame, key: str = "name"
) -> DataFrame:
    """Delete all rows matching the given keys."""
    delete_keys_df = with_normalized_key(keys_df, key).select(NORMALIZED_KEY).distinct()
    remaining_df = salted_join(
        with_normalized_key(table_df, key),
        delete_keys_df,
        [NORMALIZED_KEY],
        "left_anti",
    )
    return remaining_df.select(*map(quoted, table_df.columns))


def reset_keys(
    table_df: DataFrame,
    keys_df: DataFrame,
    initial_value: str,
    key: str = "name",
    value: str = "value",
) -> DataFrame:
    """Reset each given key to a single row holding ``initial_value``, with other columns null."""
    reset_keys_df = (
        with_normalized_key(keys_df, key)
        .where(f"isnotnull({NORMALIZED_KEY})")
        .select(NORMALIZED_KEY)
        .distinct()
    )
    remaining_df = delete_by_key(table_df, keys_df, key)
    return _append_inserts(
        remaining_df, table_df, reset_keys_df.withColumn(value, lit(initial_value)), key
    )


def find_duplicate_keys(
    table_df: DataFrame, key: str = "name", value: str = "value"
) -> DataFrame:
    """Return duplicate keys with their counts of rows, case variants and distinct values.

    Null counts as a distinct value.
    """
    return (
        with_normalized_key(table_df, key)
        .where(f"isnotnull({NORMALIZED_KEY})")
        .groupBy(NORMALIZED_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(quoted(key)).alias("n_spellings"),
            count_distinct(struct(quoted(value))).alias("n_values"),
        )
        .where("n_rows > 1")
        .withColumnRenamed(NORMALIZED_KEY, key)
    )

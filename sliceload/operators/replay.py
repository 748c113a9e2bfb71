"""Replay an ordered call log against the key/value table using set-based operations.

The log has columns ``call_id, called_at, call_type, name, value`` and may contain duplicates. SET
and RESET discard the previous value, so a key's state at any point can be derived from three
aggregates: its latest SET or RESET (the *anchor*), the number of ADDs since then, and whether it
was ever reset. None of these requires all of a key's calls to be processed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from sliceload.functions.numbers import COUNTER_DIGITS, integer_sql
from sliceload.operators.merges import (
    NORMALIZED_KEY,
    with_normalized_key,
    summarize_keys,
    join_changes,
)
from sliceload.operators.ordered import prepare_ordered_rows, running_max, running_sum
from sliceload.operators.skew import measure_skew, salted_join
from sliceload.storage import materialize

CALL_ORDER = ("called_at", "call_id")

_IS_ANCHOR = "call_type IN ('SET', 'RESET')"
_WAS_SET = "anchor.call_type <=> 'SET'"


def _incremented_value_sql(value_sql: str, stopping: bool = False) -> str:
    """Build SQL for a value after ``n_adds`` ADD calls.

    If ``stopping`` is true, the counter saturates at the first value with too many digits to parse.
    """
    number_sql = integer_sql(value_sql)
    increment_sql = (
        f"least(n_adds, {10**COUNTER_DIGITS} - {number_sql})" if stopping else "n_adds"
    )
    return f"coalesce(IF(n_adds > 0, STRING({number_sql} + {increment_sql}), NULL), {value_sql})"


def _value_from_log_sql(stopping: bool = False) -> str:
    """Build SQL for the value of a key whose stored rows were deleted, overwritten or absent."""
    return f"IF({_WAS_SET}, {_incremented_value_sql('anchor.value', stopping)}, STRING(n_adds))"


def replay_calls(store_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the store after applying each SET, ADD and RESET once, ordered by time and call ID.

    The result of an ADD is always treated as numeric by the next ADD, regardless of its length.
    """
    calls_df = with_normalized_key(calls_df.where("isnotnull(name)"))
    anchors_df = (
        calls_df.where(_IS_ANCHOR)
        .groupBy(NORMALIZED_KEY)
        .agg(
            F.max(struct(*CALL_ORDER, "call_type", "value")).alias("anchor"),
            expr("bool_or(call_type = 'RESET') AS was_reset"),
        )
    )
    adds_df = calls_df.where("call_type = 'ADD'").select(NORMALIZED_KEY, *CALL_ORDER)
    adds_since_anchor_df = (
        salted_join(
            adds_df.distinct(),
            anchors_df,
            [NORMALIZED_KEY],
            "left",
            measure_skew(adds_df, [NORMALIZED_KEY]),
        )
        .where(
            "isnull(anchor) OR (called_at, call_id) > (anchor.called_at, anchor.call_id)"
        )
        .groupBy(NORMALIZED_KEY)
        .agg(count("*").alias("n_adds"))
    )
    changes_df = materialize(
        anchors_df.join(adds_since_anchor_df, NORMALIZED_KEY, "full")
        .join(summarize_keys(store_df).drop("only_value"), NORMALIZED_KEY, "left")
        .fillna({"n_adds": 0, "was_reset": False})
    )

    value_sql = f"""
        CASE WHEN {_WAS_SET} THEN {_value_from_log_sql()}
             WHEN NOT holds_text THEN {_incremented_value_sql("value")} ELSE value END"""
    retained_df = (
        join_changes(store_df, changes_df)
        .where("was_reset IS NOT TRUE")
        .withColumn("value", expr(value_sql))
        .select(*store_df.columns)
    )
    inserts_df = changes_df.where(
        f"(was_reset OR isnull(n_stored)) AND ({_WAS_SET} OR n_adds > 0)"
    )
    inserts_df = inserts_df.selectExpr(
        f"{NORMALIZED_KEY} AS name", f"{_value_from_log_sql()} AS value"
    )
    return retained_df.unionByName(inserts_df, allowMissingColumns=True)


def replay_reads(store_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return each GET's point-in-time result: ``n_matches``, and the value if exactly one matches.

    Each ADD is assumed to re-parse the stored string, so a counter saturates at 19 digits.
    """
    relevant_df = calls_df.where("isnotnull(name) OR call_type = 'GET'")
    log_df = materialize(
        with_normalized_key(relevant_df)
        .select(NORMALIZED_KEY, *CALL_ORDER, "call_type", "value")
        .distinct()
    )
    anchor_sql = (
        f"IF({_IS_ANCHOR}, struct(called_at, call_id, call_type, value, adds), NULL)"
    )
    ordered_log = (
        prepare_ordered_rows(log_df, CALL_ORDER, [NORMALIZED_KEY])
        .add(adds=running_sum("INT(call_type = 'ADD')"))
        .add(
            anchor=running_max(anchor_sql), was_reset=running_max("call_type = 'RESET'")
        )
    )
    reads_df = ordered_log.rows.where("call_type = 'GET'")
    state_df = salted_join(
        reads_df, summarize_keys(store_df), [NORMALIZED_KEY], "left", ordered_log.skew
    ).selectExpr(
        "call_id",
        "anchor",
        "only_value",
        "adds - coalesce(anchor.adds, 0) AS n_adds",
        "IF(was_reset, 0, coalesce(n_stored, 0)) AS n_surviving",
    )
    n_matches_sql = f"greatest(n_surviving, INT({_WAS_SET} OR n_adds > 0))"
    value_sql = f"""
        CASE WHEN {n_matches_sql} <> 1 THEN NULL
             WHEN n_surviving = 1 AND isnull(anchor) THEN
                 {_incremented_value_sql("only_value", stopping=True)}
             ELSE {_value_from_log_sql(stopping=True)} END"""
    return state_df.selectExpr(
        "call_id", f"{n_matches_sql} AS n_matches", f"{value_sql} AS value"
    )

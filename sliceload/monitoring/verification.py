"""Parse the raw log of checks that compare source and target row counts after a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract

# Matches the line logged after each trial and captures the source and target row counts.
_TRIAL_LINE_PATTERN = (
    r"\A *Test#:[0-9]{2} -> Source:([0-9]{1,18}) Target:([0-9]{1,18}) *\z"
)


def summarize_check_sessions(log: DataFrame) -> DataFrame:
    """Return the trial count, first mismatch and verdict for each check session.

    A session with no mismatch is PASSED if every line parses as a trial, and UNCLEAR otherwise.
    """
    source_count, target_count = (
        regexp_extract("message", _TRIAL_LINE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    mismatch_line_id = "IF(surplus <> 0, line_id, NULL)"
    verdict = """
        CASE WHEN isnotnull(mismatch_line) THEN 'MISMATCH' WHEN n_other > 0 THEN 'UNCLEAR'
             ELSE 'PASSED' END"""
    return (
        log.select(
            "session_id", "line_id", (target_count - source_count).alias("surplus")
        )
        .distinct()
        .groupBy("session_id")
        .agg(
            expr("count(surplus) AS n_trials"),
            expr("count_if(isnull(surplus)) AS n_other"),
            expr(f"min({mismatch_line_id}) AS mismatch_line"),
            expr(f"min_by(surplus, {mismatch_line_id}) AS difference"),
        )
        .withColumn("verdict", expr(verdict))
    )

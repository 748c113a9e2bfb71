"""DuckDB reference queries for the expected results of the reconciliation jobs."""

from sliceload.jobs.readings_sql import BILLABLE, CONTENT_COLUMNS

RECONCILE_COUNTS = f"""
SELECT *, target_rows - source_rows AS difference, target_rows = source_rows AS matches
FROM (SELECT (SELECT count(*) FROM meter_readings WHERE {BILLABLE}) AS source_rows,
             (SELECT count(*) FROM readings_copy) AS target_rows)
"""

CONTENT_COUNTS = f"""
SELECT {CONTENT_COLUMNS}, count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS target_rows
FROM (SELECT {CONTENT_COLUMNS}, true AS in_source FROM meter_readings WHERE {BILLABLE}
      UNION ALL SELECT {CONTENT_COLUMNS}, false FROM readings_copy)
GROUP BY {CONTENT_COLUMNS}
"""

RECONCILE_ROWS = f"""
SELECT *, CASE WHEN target_rows = 0 THEN 'MISSING' WHEN source_rows = 0 THEN 'EXTRA'
               WHEN target_rows < source_rows THEN 'TOO_FEW' ELSE 'TOO_MANY' END AS finding
FROM ({CONTENT_COUNTS}) WHERE source_rows <> target_rows
"""

RECONCILE_DRILL_DOWN = RECONCILE_ROWS

# The daily comparison omits the fingerprints because they depend on Spark's hash function.
DAILY_CONTENT_MATCHES = f"""
SELECT read_at::DATE AS read_day, sum(source_rows)::BIGINT AS source_rows,
       sum(target_rows)::BIGINT AS target_rows,
       bool_and(c.source_rows = c.target_rows) AS content_matches
FROM ({CONTENT_COUNTS}) c GROUP BY 1
"""

_COLUMN_DIFF_COUNTS = "UNION ALL".join(f"""
    SELECT part_num, '{name}' AS column_name, count(*) AS n_pairs,
           count(*) FILTER (s.{name} IS DISTINCT FROM t.{name}) AS n_different,
           count(s.{name}) FILTER (t.{name} IS NULL) AS n_lost,
           count(t.{name}) FILTER (s.{name} IS NULL) AS n_gained
    FROM s JOIN t USING (reading_id) GROUP BY 1
    """ for name in ("account_id", "charge", "note", "quantity", "read_at"))

RECONCILE_COLUMNS = f"""
WITH s AS (
    SELECT * FROM meter_readings WHERE {BILLABLE}
    QUALIFY count(*) OVER (PARTITION BY reading_id) = 1),
t AS (SELECT * FROM readings_copy QUALIFY count(*) OVER (PARTITION BY reading_id) = 1)
{_COLUMN_DIFF_COUNTS}
"""

DOUBLE_LOAD_CHECK = f"""
WITH contents AS (
    SELECT part_num, count(*) AS copies, count(*) OVER (PARTITION BY {CONTENT_COLUMNS}) > 1 AS shared
    FROM readings_copy GROUP BY part_num, {CONTENT_COLUMNS})
SELECT part_num, sum(copies)::BIGINT AS n_rows, count(*) AS n_contents,
       first(copies ORDER BY votes DESC, copies) AS usual_copies,
       count(*) FILTER (shared) AS shared_contents
FROM (SELECT *, count(*) OVER (PARTITION BY part_num, copies) AS votes FROM contents)
GROUP BY 1
"""

VERIFY_LOG_REPORT = """
WITH lines AS (
    SELECT DISTINCT session_id, line_id,
           TRY_CAST(found.t AS BIGINT) - TRY_CAST(found.s AS BIGINT) AS surplus
    FROM (SELECT *, regexp_extract(
              message, '^ *Test#:[0-9]{2} -> Source:([0-9]{1,18}) Target:([0-9]{1,18}) *$',
              ['s', 't']) AS found
          FROM verify_log))
SELECT session_id, count(surplus) AS n_trials, count(*) - count(surplus) AS n_other,
       min(line_id) FILTER (surplus <> 0) AS mismatch_line,
       arg_min(surplus, line_id) FILTER (surplus <> 0) AS difference,
       CASE WHEN mismatch_line IS NOT NULL THEN 'MISMATCH' WHEN n_other > 0 THEN 'UNCLEAR'
            ELSE 'PASSED' END AS verdict
FROM lines GROUP BY 1
"""

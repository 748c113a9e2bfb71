"""DuckDB reference queries for the run history jobs."""

# Shared CTEs: deduplicated audit events, and runs with normalized table and link names.
AUDIT_AND_RUNS_CTES = """
    audit AS (SELECT DISTINCT * FROM load_audit),
    runs AS (
        SELECT * REPLACE (upper(source_table) AS source_table, upper(target_table) AS target_table,
                          coalesce(upper(db_link), 'MAINLINE') AS db_link)
        FROM copy_runs)"""

ATTEMPTS_CTES = f"""{AUDIT_AND_RUNS_CTES},
    attempts AS (
        SELECT event_id, run_id, part_num, status, lag(logged_at) OVER slice AS began_at,
               logged_at AS ended_at,
               epoch_us(logged_at) - epoch_us(lag(logged_at) OVER slice) AS micros
        FROM audit WHERE part_num IS NOT NULL
        WINDOW slice AS (PARTITION BY run_id, part_num ORDER BY logged_at, event_id)
        QUALIFY status IN ('SUCCESS', 'ERROR') AND lag(status) OVER slice = 'STARTED')"""

SUCCESSFUL_RUNS_CTES = f"""{AUDIT_AND_RUNS_CTES},
    successes AS (SELECT * FROM audit WHERE status = 'SUCCESS'),
    good AS (
        SELECT run_id, max(logged_at) AS loaded_at, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
        FROM successes
        WHERE run_id IN (
            SELECT run_id FROM run_slices
            EXCEPT SELECT run_id FROM run_slices ANTI JOIN successes USING (run_id, part_num)
            EXCEPT SELECT run_id FROM audit WHERE status = 'ERROR')
        GROUP BY 1)"""

RUN_STATUS = f"""
WITH {AUDIT_AND_RUNS_CTES}
SELECT * EXCLUDE (errors),
       CASE WHEN errors > 0 THEN 'FAILED' WHEN completed >= expected THEN 'COMPLETED'
            ELSE 'RUNNING' END AS status
FROM (SELECT r.run_id, (SELECT count(*) FROM run_slices s WHERE s.run_id = r.run_id) AS expected,
             count(part_num) FILTER (status = 'SUCCESS') AS completed,
             count(part_num) FILTER (status = 'ERROR') AS failed,
             coalesce(sum(e.n_rows) FILTER (status = 'SUCCESS' AND part_num IS NOT NULL), 0)::BIGINT
                 AS n_rows,
             count(*) FILTER (status = 'ERROR') AS errors
      FROM runs r LEFT JOIN audit e USING (run_id) GROUP BY 1)
"""

RESTART_WORKLIST = f"""
WITH {AUDIT_AND_RUNS_CTES},
latest AS (
    SELECT * FROM runs WHERE target_table IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target_table ORDER BY started_at DESC, run_id DESC) = 1),
heard AS (
    SELECT run_id, part_num, count(*) FILTER (status = 'SUCCESS') AS successes,
           last(status ORDER BY logged_at, event_id) AS ending
    FROM audit GROUP BY 1, 2)
SELECT run_id, part_num, target_table,
       CASE WHEN ending IS NULL THEN 'NOT_STARTED'
            WHEN successes = 0 THEN IF(ending = 'ERROR', 'FAILED', 'UNFINISHED')
            WHEN successes > 1 AND use_exchange IS NOT TRUE THEN 'DOUBLED' END AS reason,
       lo_file, lo_block, hi_file, hi_block
FROM latest JOIN run_slices USING (run_id) LEFT JOIN heard USING (run_id, part_num)
WHERE reason IS NOT NULL
"""

TARGET_FRESHNESS = f"""
WITH {SUCCESSFUL_RUNS_CTES},
aged AS (
    SELECT target_table, run_id, loaded_at, loaded_at IS NOT NULL AS is_good,
           row_number() OVER (PARTITION BY target_table ORDER BY started_at DESC, run_id DESC) - 1
               AS age
    FROM runs LEFT JOIN good USING (run_id) WHERE target_table IS NOT NULL)
SELECT target_table, arg_min(run_id, age) AS last_run, arg_min(is_good, age) AS usable,
       arg_min(run_id, age) FILTER (is_good) AS last_good_run,
       arg_min(loaded_at, age) FILTER (is_good) AS loaded_at,
       coalesce(min(age) FILTER (is_good), count(*)) AS runs_since
FROM aged GROUP BY 1
"""

ROW_COUNT_DRIFT = f"""
WITH {SUCCESSFUL_RUNS_CTES}
SELECT *, CASE WHEN previous_rows IS NULL THEN 'FIRST' WHEN 2 * n_rows < previous_rows THEN 'SHRANK'
               WHEN n_rows > 2 * previous_rows THEN 'GREW' ELSE 'STEADY' END AS drift
FROM (SELECT run_id, n_rows,
             lag(n_rows) OVER (PARTITION BY source_table, target_table, filter_text
                               ORDER BY started_at, run_id) AS previous_rows
      FROM runs JOIN good USING (run_id))
"""

RUN_COLLISIONS = f"""
WITH {AUDIT_AND_RUNS_CTES},
spans AS (
    SELECT run_id, source_table, db_link, started_at,
           greatest(started_at, max(logged_at)) AS ended_at
    FROM runs LEFT JOIN audit USING (run_id) GROUP BY 1, 2, 3, 4)
SELECT b.run_id, count(*) AS n_active, max(a.ended_at) AS busy_until
FROM spans a JOIN spans b USING (source_table, db_link)
WHERE (a.started_at, a.run_id) < (b.started_at, b.run_id) AND a.ended_at >= b.started_at
GROUP BY 1
"""

SLICE_STRAGGLERS = f"""
WITH {ATTEMPTS_CTES}
SELECT event_id, run_id, part_num, micros / 1e6 AS seconds, usual / 1e6 AS median_seconds,
       planned_blocks
FROM (SELECT *, median(micros) OVER (PARTITION BY run_id) AS usual
      FROM attempts WHERE status = 'SUCCESS')
LEFT JOIN run_slices USING (run_id, part_num)
WHERE micros > 3 * usual
"""

LINK_PEAK_SESSIONS = f"""
WITH {ATTEMPTS_CTES},
sessions AS (SELECT * FROM attempts JOIN runs USING (run_id) WHERE micros > 0),
counted AS (
    SELECT db_link, moment, change,
           sum(change) OVER (PARTITION BY db_link ORDER BY moment) AS n_open
    FROM (SELECT db_link, began_at AS moment, 1 AS change FROM sessions
          UNION ALL SELECT db_link, ended_at, -1 FROM sessions))
SELECT db_link, moment::DATE AS load_day, count(*) AS n_attempts,
       max(n_open)::BIGINT AS peak_sessions, first(moment ORDER BY n_open DESC, moment) AS peak_at
FROM counted WHERE change = 1 GROUP BY 1, 2
"""

RUN_SPEED_UP = f"""
WITH {ATTEMPTS_CTES}
SELECT run_id, count(*) AS n_attempts, max(micros) / 1e6 AS longest_seconds,
       sum(micros) / nullif(max(micros), 0) AS speed_up,
       (SELECT sum(planned_blocks) / nullif(max(planned_blocks), 0)
        FROM run_slices s WHERE s.run_id = a.run_id) AS planned_speed_up
FROM attempts a WHERE status = 'SUCCESS' GROUP BY run_id
"""

_ERROR_CODE = (
    "nullif(upper(regexp_extract(error_text, '[Dd][Bb]-[0-9]{5}')), '') AS error_code"
)

ERROR_SUMMARY = f"""
WITH {AUDIT_AND_RUNS_CTES}
SELECT db_link, {_ERROR_CODE}, count(*) AS n_errors, count(DISTINCT run_id) AS n_runs,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM audit LEFT JOIN runs USING (run_id) WHERE status = 'ERROR'
GROUP BY 1, 2
"""

RETRY_OUTCOMES = f"""
SELECT error_code, count(DISTINCT slice) AS n_slices,
       count(DISTINCT slice) FILTER (later.status IN ('STARTED', 'SUCCESS')) AS n_retried,
       count(DISTINCT slice) FILTER (later.status = 'SUCCESS') AS n_recovered
FROM (SELECT *, {_ERROR_CODE}, [run_id, part_num] AS slice
      FROM load_audit WHERE status = 'ERROR' AND part_num IS NOT NULL) e
LEFT JOIN load_audit later
  ON later.run_id = e.run_id AND later.part_num = e.part_num
 AND (later.logged_at, later.event_id) > (e.logged_at, e.event_id)
GROUP BY 1
"""

ERROR_REPORT_CODES = r"""
WITH parsed AS (
    SELECT DISTINCT report_id,
           nullif(upper(regexp_extract(error_text, '(?i)DB-[0-9]{5}')), '') AS named,
           list_sort(list_distinct(regexp_extract_all(lower(error_text), '\pL{3,}'))) AS words
    FROM error_reports),
used AS (SELECT report_id, named, unnest(words) AS word FROM parsed),
votes AS (
    SELECT word, named AS code,
           1000 * count(*) // (2 + sum(count(*)) OVER (PARTITION BY word)) AS vote
    FROM used WHERE named IS NOT NULL GROUP BY 1, 2 QUALIFY vote >= 100),
inferred AS (
    SELECT report_id, code FROM used JOIN votes USING (word) WHERE named IS NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY sum(vote) DESC, code) = 1)
SELECT report_id, coalesce(named, code) AS error_code, code IS NOT NULL AS is_inferred
FROM parsed LEFT JOIN inferred USING (report_id)
"""

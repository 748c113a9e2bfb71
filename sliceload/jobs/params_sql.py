"""DuckDB reference queries for the parameter store jobs."""


def _parse_bigint_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]{{1,18}} *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({column} AS BIGINT) END"


def _calls_sql(call_type: str) -> str:
    return f"(SELECT DISTINCT *, upper(name) AS folded FROM param_calls WHERE call_type = '{call_type}')"


KEY_LOOKUP = f"""
SELECT call_id, IF(count(s.name) = 1, min(s.value), NULL) AS value,
       CASE count(s.name) WHEN 0 THEN 'MISSING' WHEN 1 THEN 'FOUND' ELSE 'AMBIGUOUS' END AS outcome
FROM {_calls_sql("GET")} LEFT JOIN param_store s ON upper(s.name) = folded
GROUP BY 1
"""

MERGE_UPSERT = f"""
WITH winners AS (
    SELECT folded, value FROM {_calls_sql("SET")} WHERE folded IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY called_at DESC, call_id DESC) = 1)
SELECT coalesce(name, folded) AS name, IF(folded IS NULL, s.value, w.value) AS value, description
FROM param_store s FULL JOIN winners w ON upper(name) = folded
"""

MERGE_ACCUMULATE = f"""
WITH counted AS (
    SELECT folded, count(*) AS k FROM {_calls_sql("ADD")} WHERE folded IS NOT NULL GROUP BY 1),
held AS (
    SELECT *,
           bool_and(value IS NULL OR number IS NOT NULL) OVER (PARTITION BY upper(name)) AS sound
    FROM (SELECT *, {_parse_bigint_sql("value")} AS number FROM param_store))
SELECT coalesce(name, folded) AS name,
       CASE WHEN sound IS NULL THEN k::VARCHAR WHEN sound AND k > 0 THEN (number + k)::VARCHAR
            ELSE value END AS value,
       description
FROM held FULL JOIN counted ON upper(name) = folded
"""

DELETE_BY_KEY = f"""
SELECT * FROM param_store s ANTI JOIN {_calls_sql("RESET")} ON upper(s.name) = folded
"""

COUNTERS_RESET = """
WITH counters AS (
    SELECT DISTINCT upper(source_table) || '@' || coalesce(upper(db_link), 'MAINLINE')
                    || unnest([':COMPLETED', ':ERROR']) AS counter
    FROM copy_runs WHERE source_table IS NOT NULL)
SELECT * FROM param_store ANTI JOIN counters ON upper(name) = counter
UNION ALL
SELECT counter, '0', NULL FROM counters
"""

COUNTER_STATUS = f"""
WITH latest AS (
    SELECT upper(source_table) AS source_table, coalesce(upper(db_link), 'MAINLINE') AS db_link,
           last(run_id ORDER BY started_at, run_id) AS run_id
    FROM copy_runs WHERE source_table IS NOT NULL GROUP BY 1, 2),
readable AS (
    SELECT upper(name) AS name, min(value) AS value FROM param_store GROUP BY 1 HAVING count(*) = 1)
SELECT *, CASE WHEN error_text <> '0' THEN 'FAILED'
               WHEN completed_text IS NULL THEN 'RUNNING'
               WHEN {_parse_bigint_sql("completed_text")} IS NULL THEN 'UNREADABLE'
               WHEN {_parse_bigint_sql("completed_text")} >= expected THEN 'COMPLETED'
               ELSE 'RUNNING' END AS status
FROM (SELECT l.*, (SELECT count(*) FROM run_slices s WHERE s.run_id = l.run_id) AS expected,
             c.value AS completed_text, e.value AS error_text
      FROM latest l
      LEFT JOIN readable c ON c.name = source_table || '@' || db_link || ':COMPLETED'
      LEFT JOIN readable e ON e.name = source_table || '@' || db_link || ':ERROR')
"""

PARAM_KEY_CONFLICTS = f"""
SELECT *, (SELECT count(*) FROM {_calls_sql("GET")} WHERE folded = repeated.name) AS n_reads
FROM (SELECT upper(s.name) AS name, count(*) AS n_rows, count(DISTINCT s.name) AS n_spellings,
             count(DISTINCT [value]) AS n_values
      FROM param_store s WHERE s.name IS NOT NULL GROUP BY 1 HAVING count(*) > 1) AS repeated
"""

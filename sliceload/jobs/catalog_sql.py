"""DuckDB reference queries for the catalog jobs."""

from sliceload.jobs.history_sql import SUCCESSFUL_RUNS_CTES

_LINEAGE_EDGES_CTE = """
    routes AS (
        SELECT DISTINCT upper(source_table) AS source, upper(target_table) AS target
        FROM copy_runs WHERE source_table IS NOT NULL AND target_table IS NOT NULL)"""

_COLUMN_CTES = """
    named AS (SELECT *, owner || '.' || table_name AS name FROM catalog_columns),
    copied AS (SELECT * FROM named WHERE column_name NOT IN ('ROW_ID', 'PART_NUM'))"""

ORDERED_LISTAGG = """
SELECT owner, table_name, string_agg(kept, ',' ORDER BY kept) AS column_list,
       count(kept) AS n_columns
FROM (SELECT *, IF(column_name IN ('ROW_ID', 'PART_NUM'), NULL, column_name) AS kept
      FROM catalog_columns)
GROUP BY 1, 2
"""

REQUEST_VALIDATION = f"""
WITH {_COLUMN_CTES},
known AS (SELECT owner || '.' || object_name FROM catalog_objects WHERE object_type = 'TABLE')
SELECT run_id, CASE
    WHEN (regexp_full_match(source, '[^.]+[.][^.]+') AND regexp_full_match(target, '[^.]+[.][^.]+'))
         IS NOT TRUE THEN 'BAD_NAME'
    WHEN source NOT IN (FROM known) THEN 'NO_SOURCE'
    WHEN target NOT IN (FROM known) THEN 'NO_TARGET'
    WHEN source = target THEN 'SAME_TABLE'
    WHEN coalesce(max_slices, 0) < 1 THEN 'BAD_SLICES'
    WHEN target NOT IN (SELECT name FROM copied) THEN 'NO_COLUMNS'
    WHEN EXISTS (SELECT column_name FROM copied WHERE name = target
                 EXCEPT SELECT column_name FROM copied WHERE name = source) THEN 'MISSING_COLUMN'
    WHEN max_slices > 32 THEN 'NEEDS_PARTITIONS'
    ELSE 'OK' END AS verdict
FROM (SELECT *, upper(source_table) AS source, upper(target_table) AS target FROM copy_runs)
"""

SCHEMA_DRIFT = f"""
WITH {_LINEAGE_EDGES_CTE}, {_COLUMN_CTES},
listed AS (
    SELECT * FROM routes
    WHERE source IN (SELECT name FROM named) AND target IN (SELECT name FROM named))
SELECT source AS source_table, target AS target_table, column_name,
       CASE WHEN s.name IS NULL THEN 'MISSING' WHEN t.name IS NULL THEN 'DROPPED'
            ELSE 'RETYPED' END AS drift,
       s.data_type AS source_type, t.data_type AS target_type
FROM (SELECT * FROM listed JOIN copied ON name = source) s
FULL JOIN (SELECT * FROM listed JOIN copied ON name = target) t USING (source, target, column_name)
WHERE s.name IS NULL OR t.name IS NULL OR s.data_type IS DISTINCT FROM t.data_type
"""

# Compute all weighted path lengths to each table that is not in or downstream of a cycle.
_DEPTH_CTES = """
    reach AS (
        SELECT source, target FROM edges
        UNION SELECT r.source, e.target FROM reach r JOIN edges e ON e.source = r.target),
    stuck AS (
        SELECT target FROM reach WHERE source IN (SELECT source FROM reach WHERE source = target)),
    nodes AS (SELECT source AS name FROM edges UNION SELECT target FROM edges),
    depths AS (
        SELECT name, 0::BIGINT AS depth FROM nodes WHERE name NOT IN (FROM stuck)
        UNION
        SELECT target, depth + length FROM depths JOIN edges ON source = name
        WHERE target NOT IN (FROM stuck))"""

REFRESH_ORDER = f"""
WITH RECURSIVE {_LINEAGE_EDGES_CTE}, edges AS (SELECT *, 1 AS length FROM routes), {_DEPTH_CTES}
SELECT name AS table_name, max(depth)::INT AS wave, max(depth) IS NULL AS blocked,
       (SELECT count(*) FROM routes WHERE target = name) AS n_sources
FROM nodes LEFT JOIN depths USING (name) GROUP BY name
"""

REFRESH_CRITICAL_PATH = f"""
WITH RECURSIVE {SUCCESSFUL_RUNS_CTES},
edges AS (
    SELECT source_table AS source, target_table AS target,
           greatest(last(epoch_us(loaded_at) - epoch_us(started_at) ORDER BY started_at, run_id)
                        FILTER (loaded_at IS NOT NULL), 0) // 1000000 AS length
    FROM runs LEFT JOIN good USING (run_id)
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL GROUP BY 1, 2), {_DEPTH_CTES}
SELECT name AS table_name, max(depth) AS ready_after_seconds
FROM nodes LEFT JOIN depths USING (name) GROUP BY name
"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {_LINEAGE_EDGES_CTE},
broken AS (
    SELECT upper(target_table) AS name FROM copy_runs WHERE target_table IS NOT NULL GROUP BY 1
    HAVING last(run_id ORDER BY started_at, run_id)
           IN (SELECT run_id FROM load_audit WHERE status = 'ERROR')),
reached(table_name, hops, nearest_broken) USING KEY (table_name) AS (
    SELECT name, 0, name FROM broken
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_broken)
    FROM reached JOIN routes ON source = table_name
    WHERE target NOT IN (SELECT table_name FROM recurring.reached) GROUP BY target)
SELECT * FROM reached
"""

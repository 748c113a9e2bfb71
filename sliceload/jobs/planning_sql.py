"""DuckDB reference queries for the planning jobs."""

from sliceload.jobs.readings_sql import (
    READINGS_EXTENTS,
    bucket,
    key_block_sql,
    assign_buckets_sql,
)

_ADDRESS_COLUMNS = "file_no, block_id"
_TABLE_KEY_COLUMNS = "owner, segment_name"
_TABLE_EXTENTS = (
    "(SELECT * FROM storage_extents WHERE blocks > 0 AND segment_type <> 'INDEX')"
)

_RANGE_BOUNDS = f"""
    first(file_no ORDER BY {_ADDRESS_COLUMNS}) AS lo_file, first(block_id ORDER BY {_ADDRESS_COLUMNS}) AS lo_block,
    last(file_no ORDER BY {_ADDRESS_COLUMNS}) AS hi_file,
    last(block_id + blocks - 1 ORDER BY {_ADDRESS_COLUMNS}) AS hi_block, sum(blocks)::BIGINT AS weight"""

_LATEST_PLANNED_RUNS = """(
    SELECT upper(source_table) AS source_table, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM copy_runs SEMI JOIN run_slices USING (run_id)
    WHERE source_table IS NOT NULL GROUP BY 1)"""

EXTENT_PROFILE = f"""
SELECT {key_block_sql("reading_id", 1024)} AS block_id, min(reading_id) AS lo, max(reading_id) AS hi,
       count(*) AS n_rows, coalesce(sum(strlen(note)), 0)::BIGINT AS note_bytes
FROM meter_readings GROUP BY 1
"""

RUNNING_WEIGHT = """
SELECT file_no, block_no, slot_no, weight, (sum(weight) OVER (ORDER BY read_at))::BIGINT AS cum,
       (sum(weight) OVER ())::BIGINT AS total
FROM (SELECT *, IF(quantity > 0, quantity, 0) AS weight FROM meter_readings)
"""

WEIGHTED_BUCKETS = f"""
SELECT file_no, block_no, slot_no, account_id,
       {bucket("quantity", "read_at", 16, "account_id")} AS grp
FROM meter_readings WHERE quantity > 0
"""

BUCKET_BOUNDS = f"""
SELECT lang, grp, min(doc_id) AS lo, max(doc_id) AS hi, sum(n_chars)::BIGINT AS weight,
       count(*) AS n_units
FROM {assign_buckets_sql("documents", "n_chars", "doc_id", 16, "lang")}
GROUP BY 1, 2
"""

PLAN_RANGES = f"""
SELECT part_num, grp, {_RANGE_BOUNDS} FROM {assign_buckets_sql(READINGS_EXTENTS, "blocks", _ADDRESS_COLUMNS, 16)}
GROUP BY 1, 2
"""

OBJECT_RANGES = f"""
WITH held AS (
    SELECT object_id, data_object_id, file_no, block_id, blocks
    FROM catalog_objects o JOIN storage_extents e
      ON e.owner = o.owner AND segment_name = object_name AND segment_type = object_type
     AND partition_name IS NOT DISTINCT FROM subobject_name
    WHERE object_type IN ('TABLE', 'TABLE PARTITION') AND data_object_id IS NOT NULL)
SELECT object_id, part_num, data_object_id, {_RANGE_BOUNDS}
FROM {assign_buckets_sql("held", "blocks", _ADDRESS_COLUMNS, 16, "object_id")}
GROUP BY 1, 2, 3
"""

ASSIGN_SLICES = f"""
WITH ranges AS (
    SELECT * FROM run_slices JOIN {_LATEST_PLANNED_RUNS} USING (run_id)
    WHERE source_table = 'GRID.METER_READINGS')
SELECT file_no, block_no, slot_no, coalesce(min(part_num), 0) AS part_num,
       count(part_num)::INT AS n_ranges
FROM meter_readings LEFT JOIN ranges
  ON [lo_file, lo_block] <= [file_no, block_no] AND [file_no, block_no] <= [hi_file, hi_block]
GROUP BY 1, 2, 3
"""

EXTENT_FILL = f"""
SELECT coalesce(e.file_no, r.file_no) AS file_no, block_id, blocks, count(block_no) AS n_rows,
       count(DISTINCT block_no) AS used_blocks
FROM {READINGS_EXTENTS} e FULL JOIN meter_readings r
  ON e.file_no = r.file_no AND block_no BETWEEN block_id AND block_id + blocks - 1
GROUP BY 1, 2, 3
"""

PARALLELISM_ADVICE = f"""
WITH bucketed AS (
    SELECT *, {bucket("blocks", _ADDRESS_COLUMNS, "n", f"{_TABLE_KEY_COLUMNS}, n")} AS grp
    FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32]) AS n FROM {_TABLE_EXTENTS})),
tried AS (
    SELECT {_TABLE_KEY_COLUMNS}, sum(weight)::BIGINT AS total_blocks, n AS advised_n,
           count(*)::INT AS n_slices, max(weight)::BIGINT AS heaviest_blocks
    FROM (SELECT {_TABLE_KEY_COLUMNS}, n, sum(blocks) AS weight FROM bucketed GROUP BY {_TABLE_KEY_COLUMNS}, n, grp)
    GROUP BY {_TABLE_KEY_COLUMNS}, n),
fast AS (
    SELECT * FROM tried
    QUALIFY 10 * heaviest_blocks
            <= 11 * arg_max(heaviest_blocks, advised_n) OVER (PARTITION BY {_TABLE_KEY_COLUMNS}))
SELECT * FROM fast QUALIFY advised_n = min(advised_n) OVER (PARTITION BY {_TABLE_KEY_COLUMNS})
"""

PLAN_BY_CAPACITY = f"""
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {_TABLE_KEY_COLUMNS} ORDER BY {_ADDRESS_COLUMNS}) AS place
    FROM {_TABLE_EXTENTS}),
packed AS (
    SELECT *, 1 AS part_num, blocks AS filled FROM listed WHERE place = 1
    UNION ALL
    SELECT e.*, part_num + (filled + e.blocks > 2048)::INT,
           IF(filled + e.blocks > 2048, 0, filled) + e.blocks
    FROM packed p JOIN listed e
      ON e.owner = p.owner AND e.segment_name = p.segment_name AND e.place = p.place + 1)
SELECT {_TABLE_KEY_COLUMNS}, part_num, {_RANGE_BOUNDS} FROM packed GROUP BY 1, 2, 3
"""

HOT_SPLIT_KEYS = """
SELECT column_name, key_value, count(*) AS est_rows
FROM (SELECT account_id::VARCHAR AS account_id, meter_code, channel, quantity::VARCHAR AS quantity
      FROM meter_readings)
UNPIVOT (key_value FOR column_name IN (account_id, meter_code, channel, quantity))
GROUP BY 1, 2 HAVING 32 * count(*) > (SELECT count(*) FROM meter_readings)
"""

PLAN_COVERAGE = f"""
WITH covered AS (
    SELECT source_table, l.run_id, blocks, count(part_num) AS n_ranges
    FROM {_LATEST_PLANNED_RUNS} l
    LEFT JOIN {_TABLE_EXTENTS} ON owner || '.' || segment_name = source_table
    LEFT JOIN run_slices s
      ON s.run_id = l.run_id AND [lo_file, lo_block] <= [file_no, block_id]
     AND [file_no, block_id + blocks - 1] <= [hi_file, hi_block]
    GROUP BY source_table, l.run_id, file_no, block_id, blocks)
SELECT source_table, run_id, count(blocks) AS n_extents,
       count(blocks) FILTER (n_ranges = 0) AS missed_extents,
       coalesce(sum(blocks) FILTER (n_ranges = 0), 0)::BIGINT AS missed_blocks,
       count(blocks) FILTER (n_ranges > 1) AS doubled_extents
FROM covered GROUP BY 1, 2
"""

PLAN_OVERLAPS = """
WITH ranges AS (
    SELECT run_id, part_num, [lo_file, lo_block] AS lo, [hi_file, hi_block] AS hi FROM run_slices)
SELECT run_id, a.part_num AS part_a, b.part_num AS part_b,
       greatest(a.lo, b.lo)[1] AS from_file, greatest(a.lo, b.lo)[2] AS from_block,
       least(a.hi, b.hi)[1] AS to_file, least(a.hi, b.hi)[2] AS to_block,
       a.lo = b.lo AND a.hi = b.hi AS identical
FROM ranges a JOIN ranges b USING (run_id)
WHERE a.part_num < b.part_num AND greatest(a.lo, b.lo) <= least(a.hi, b.hi)
"""

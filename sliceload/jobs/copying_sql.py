"""DuckDB reference queries for the copy jobs."""

from sliceload.jobs.readings_sql import (
    BILLABLE,
    COPY_COLUMNS,
    VALID_DIAL,
    READINGS_EXTENTS,
    billable_copy_sql,
    key_block_sql,
    assign_buckets_sql,
    readings_by_extent_sql,
    slice_by_key_sql,
)

TABLE_COPY = f"""
SELECT part_num, count(*) AS n_rows, min(l_orderkey) AS min_key, max(l_orderkey) AS max_key
FROM {slice_by_key_sql("lineitem", key_block_sql("l_orderkey", 64), 8)}
WHERE l_returnflag = 'R' OR l_quantity > 45
GROUP BY 1
"""

TABLE_COPY_BY_TEXT = f"""
SELECT part_num, count(*) AS n_rows, min(meter_code) AS min_code, max(meter_code) AS max_code
FROM {slice_by_key_sql("meter_readings", "substring(meter_code, 1, 3)", 16)}
GROUP BY 1
"""

_ACCOUNT_SPLIT_KEY = """
    CASE WHEN account_id IS NOT NULL THEN {
        'account': account_id,
        'undated': is_hot AND read_at IS NULL,
        'day': coalesce(CASE WHEN is_hot THEN read_at::DATE END, DATE '1970-01-01')} END"""

TABLE_COPY_HOT_KEY = f"""
WITH flagged AS (
    SELECT account_id, read_at,
           32 * count(account_id) OVER (PARTITION BY account_id) > count(account_id) OVER ()
               AS is_hot
    FROM meter_readings)
SELECT part_num, count(*) AS n_rows, count(*) FILTER (is_hot) AS hot_rows,
       min(account_id) AS min_account, max(account_id) AS max_account
FROM {slice_by_key_sql("flagged", _ACCOUNT_SPLIT_KEY, 32)}
GROUP BY 1
"""

TABLE_COPY_INSERT = billable_copy_sql(16)

TABLE_COPY_EXCHANGE = f"""
SELECT part_num, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS n_rows,
       (sum(charge) FILTER (is_new))::DECIMAL(22, 2) AS charge_sum
FROM (SELECT part_num, charge, false AS is_new FROM readings_copy
      UNION ALL
      SELECT part_num, charge, true FROM {readings_by_extent_sql(32)} WHERE channel <> 'owner''s')
GROUP BY 1
"""

SLICE_AUDIT = f"""
SELECT part_num, sum(blocks)::BIGINT AS planned_blocks, sum(loaded)::BIGINT AS n_rows,
       'SUCCESS' AS status
FROM (SELECT 1 AS part_num, 0 AS blocks, 0 AS loaded
      UNION ALL
      SELECT part_num, blocks, 0
      FROM {assign_buckets_sql(READINGS_EXTENTS, "blocks", "file_no, block_id", 16)}
      UNION ALL
      SELECT part_num, 0, 1 FROM {readings_by_extent_sql(16)} WHERE read_at >= TIMESTAMP '2025-07-01')
GROUP BY 1
"""

COPY_FAILED_SLICES = f"""
SELECT part_num, IF(sound, 'SUCCESS', 'ERROR') AS status, source_rows,
       IF(sound, source_rows, 0) AS n_rows,
       IF(bool_and(sound) OVER (), 'COMPLETED', 'FAILED') AS run_status
FROM (SELECT coalesce(month(read_at), 0)::INT AS part_num, count(*) AS source_rows,
             bool_and({VALID_DIAL}) AS sound
      FROM meter_readings GROUP BY 1)
"""

SLICE_LOAD_INSERT = f"""
SELECT * FROM readings_copy
UNION ALL
SELECT {COPY_COLUMNS}, 15 FROM meter_readings
WHERE {BILLABLE} AND (file_no = 18 AND block_no >= 0 OR file_no = 19 AND block_no <= 1152)
UNION ALL
SELECT {COPY_COLUMNS}, 16 FROM meter_readings
WHERE {BILLABLE} AND (file_no = 19 AND block_no >= 1153 OR file_no = 20 AND block_no <= 0)
"""

SLICE_LOAD_EXCHANGE = """
SELECT * FROM readings_copy WHERE part_num IS NULL OR part_num NOT IN (11, 12)
UNION ALL BY NAME
SELECT reading_id, read_at, quantity, 11 AS part_num FROM meter_readings
WHERE read_at BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2025-05-16'
"""

VERIFY_COPY = """
SELECT trial::INT AS trial, n AS source_rows, n AS target_rows, true AS matches,
       printf('Test#:%02d -> Source:%d Target:%d', trial, n, n) AS message
FROM (SELECT unnest(range(1, 11)) AS trial, count(*) AS n
      FROM customer WHERE c_mktsegment <> 'HOUSEHOLD')
"""

_SALES_KEYS = {
    "customer": "c_custkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "part": "p_partkey",
    "supplier": "s_suppkey",
    "nation": "n_nationkey",
}

SCHEMA_COPY = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS source_rows,
           coalesce(sum(n), 0)::BIGINT AS target_rows, count(*)::INT AS n_slices,
           coalesce(max(n), 0) AS largest_slice_rows, true AS matches
    FROM (SELECT count(*) AS n FROM {slice_by_key_sql(table, key_block_sql(key, 64), 16)}
          GROUP BY part_num)
    """ for table, key in _SALES_KEYS.items())

# Reference query for copy_isolate_errors. Omits error_text because the message is Spark-specific.
DIAL_SLICE_STATUS = rf"""
SELECT part_num, IF(bool_or(raises), 'ERROR', 'SUCCESS') AS status,
       IF(bool_or(raises), 0, count(*) FILTER (dial > 5)) AS n_rows
FROM (SELECT part_num,
             TRY_CAST(regexp_extract(dial_text, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS dial,
             dial_text IS NOT NULL AND dial IS NULL AS raises
      FROM {readings_by_extent_sql(16)})
GROUP BY 1
"""

TABLE_COPY_AS_OF = f"""
WITH deciding AS (
    SELECT * FROM reading_changes
    WHERE commit_no <= (SELECT max(commit_no) FROM reading_changes
                        WHERE committed_at <= TIMESTAMP '2026-01-08')
    QUALIFY row_number() OVER (
        PARTITION BY file_no, block_no, slot_no ORDER BY commit_no DESC, change_id DESC) = 1),
readings_then AS (
    SELECT * FROM meter_readings ANTI JOIN deciding USING (file_no, block_no, slot_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, commit_no, committed_at, change_type)
    FROM deciding WHERE change_type <> 'DELETE')
SELECT * FROM {readings_by_extent_sql(16, "readings_then")}
"""

"""DuckDB reference queries for the expected results of the maintenance jobs."""

from sliceload.jobs.readings_sql import (
    BILLABLE,
    COPY_COLUMNS,
    key_block_sql,
    slice_by_key_sql,
)

_COPY_WITHOUT_PART_NUM = "(SELECT * EXCLUDE (part_num) FROM readings_copy)"

TARGET_RESLICE = f"SELECT * FROM {slice_by_key_sql(_COPY_WITHOUT_PART_NUM, key_block_sql('reading_id', 64), 8)}"

WINDOW_RELOAD = f"""
WITH cutoff AS (
    SELECT coalesce((max(read_at)::DATE - 10)::TIMESTAMP, TIMESTAMP '-infinity') FROM readings_copy)
SELECT * FROM readings_copy WHERE read_at IS NULL OR read_at < (FROM cutoff)
UNION ALL
SELECT {COPY_COLUMNS}, 32 FROM meter_readings WHERE {BILLABLE} AND read_at >= (FROM cutoff)
"""

TARGET_SYNC_MERGE = f"""
WITH winners AS (
    SELECT * FROM meter_readings WHERE {BILLABLE} AND reading_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY file_no DESC, block_no DESC, slot_no DESC) = 1)
SELECT w.charge, reading_id, t.row_id, w.note, w.account_id, w.read_at, w.quantity, t.part_num,
       IF((w.charge, w.note, w.account_id, w.read_at, w.quantity) IS DISTINCT FROM
          (t.charge, t.note, t.account_id, t.read_at, t.quantity), 'UPDATED', 'KEPT') AS outcome
FROM readings_copy t JOIN winners w USING (reading_id)
UNION ALL
SELECT {COPY_COLUMNS}, 0, 'INSERTED' FROM winners ANTI JOIN readings_copy USING (reading_id)
UNION ALL
SELECT *, 'KEPT' FROM readings_copy WHERE reading_id IS NULL
"""

EXCHANGE_ROLLBACK = """
WITH held AS (SELECT * FROM readings_copy WHERE part_num = 11),
staged AS (SELECT DISTINCT * FROM held),
swapped AS (SELECT * FROM readings_copy WHERE part_num IS DISTINCT FROM 11 UNION ALL FROM staged)
SELECT unnest(['STAGED', 'RESTORED']) AS phase, (SELECT count(*) FROM staged) AS stage_rows,
       count(*) FILTER (part_num = 11) AS partition_rows, count(*) AS target_rows,
       sum(charge)::DECIMAL(22, 2) AS target_charge
FROM readings_copy
UNION ALL
SELECT 'SWAPPED', (SELECT count(*) FROM held), count(*) FILTER (part_num = 11), count(*),
       sum(charge)::DECIMAL(22, 2)
FROM swapped
"""

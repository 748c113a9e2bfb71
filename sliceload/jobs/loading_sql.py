"""DuckDB reference queries for the single-step loading jobs."""

from sliceload.jobs.readings_sql import (
    BILLABLE,
    CHARGE_AGGREGATES,
    billable_copy_sql,
    slice_by_key_sql,
)

_READINGS_BY_QUARTILE = slice_by_key_sql("meter_readings", "[file_no, block_no]", 4)

SOURCE_SCAN = "SELECT * FROM meter_readings"

ROW_FILTER = f"""
SELECT file_no, block_no, slot_no, reading_id, charge FROM meter_readings WHERE {BILLABLE}
"""

TAG_SLICE = "SELECT *, 1 AS part_num FROM customer"

RANGE_SCAN = f"SELECT * FROM {_READINGS_BY_QUARTILE}"

SLICE_LOAD = f"SELECT part_num, {CHARGE_AGGREGATES} FROM {_READINGS_BY_QUARTILE} WHERE {BILLABLE} GROUP BY 1"

SLICE_APPEND = f"""
SELECT part_num, {CHARGE_AGGREGATES}
FROM (SELECT * FROM readings_copy UNION ALL {billable_copy_sql(3)})
GROUP BY 1
"""

SLICE_STAGE = f"""
SELECT part_num, {CHARGE_AGGREGATES}, 'STAGE' AS held_in FROM ({billable_copy_sql(3)}) GROUP BY 1
UNION ALL
SELECT part_num, {CHARGE_AGGREGATES}, 'TARGET' FROM readings_copy GROUP BY 1
"""

SLICE_EXCHANGE = f"""
SELECT part_num, {CHARGE_AGGREGATES}
FROM (SELECT * FROM readings_copy WHERE part_num IS NULL OR part_num NOT IN (1, 2, 3)
      UNION ALL {billable_copy_sql(3)})
GROUP BY 1
"""

FULL_REFRESH = (
    f"SELECT part_num, {CHARGE_AGGREGATES} FROM ({billable_copy_sql(3)}) GROUP BY 1"
)

PROJECT_TO_TARGET = """
SELECT IF(too_large, NULL, round(charge, 1))::DECIMAL(4, 1) AS charge,
       IF(too_long, NULL, note) AS note, read_at::DATE AS read_at, reading_id,
       nullif(concat_ws(',', IF(too_large, 'CHARGE', NULL), IF(too_long, 'NOTE', NULL),
                        IF(reading_id IS NULL, 'READING_ID', NULL)), '') AS misfits
FROM (SELECT *, abs(round(charge, 1)) >= 1000 AS too_large, length(note) > 200 AS too_long
      FROM meter_readings)
"""

LIST_PARTITION = """
SELECT 'P' || number AS part_name, count(home) AS n_rows,
       count(home) - count(part_num) AS null_rows, count(DISTINCT part_num) AS n_values,
       min(part_num) AS min_value, max(part_num) AS max_value
FROM range(33) AS declared(number)
LEFT JOIN (SELECT part_num, IF(part_num BETWEEN 1 AND 32, part_num, 0) AS home FROM readings_copy)
       ON home = number
GROUP BY 1
"""

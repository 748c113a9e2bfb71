"""DuckDB SQL fragments shared by the reference queries of several jobs."""

BILLABLE = "(channel = 'manual' OR quantity > 0)"

# Select list for the readings_copy columns as populated by a load, excluding part_num.
COPY_COLUMNS = (
    "charge, reading_id, NULL::VARCHAR AS row_id, note, account_id, read_at, quantity"
)

CONTENT_COLUMNS = "account_id, charge, note, quantity, read_at, reading_id"

CHARGE_AGGREGATES = "count(*) AS n_rows, sum(charge)::DECIMAL(22, 2) AS charge_sum"

# Matches dial_text values that can be loaded into an integer column.
VALID_DIAL = (
    "(dial_text IS NULL OR regexp_full_match(dial_text, ' *[+-]?[0-9]{1,9} *'))"
)

READINGS_EXTENTS = """
    (SELECT * FROM storage_extents WHERE owner = 'GRID' AND segment_name = 'METER_READINGS')"""


def bucket(
    weight: str, order_by: str, num_buckets: int | str, partition_by: str = ""
) -> str:
    """Build a window expression that assigns each row to a bucket by cumulative weight."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(((100 * sum({weight}) OVER ({partition_clause} ORDER BY {order_by}) - 1) * {num_buckets})
                // (100 * sum({weight}) OVER ({partition_clause})))::INT"""


def assign_buckets_sql(
    relation: str, weight: str, order_by: str, num_buckets: int, partition_by: str = ""
) -> str:
    """Build a subquery that keeps rows with a positive weight and adds ``grp`` and ``part_num``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
        SELECT *, (dense_rank() OVER ({partition_clause} ORDER BY grp))::INT AS part_num
        FROM (SELECT *, {bucket(weight, order_by, num_buckets, partition_by)} AS grp
              FROM {relation} WHERE {weight} > 0))"""


def slice_by_key_sql(relation: str, split_key: str, num_slices: int) -> str:
    """Build a subquery that assigns ``part_num`` by split key, using 0 for null keys."""
    key_counts = f"(SELECT {split_key} AS unit, count(*) AS n FROM {relation} WHERE unit IS NOT NULL GROUP BY 1)"
    return f"""(
        SELECT r.*, coalesce(u.part_num, 0) AS part_num
        FROM {relation} r LEFT JOIN {assign_buckets_sql(key_counts, "n", "unit", num_slices)} u ON {split_key} = u.unit)"""


def key_block_sql(key: str, width: int) -> str:
    """Build an expression for ``floor(key / width)`` using integer arithmetic."""
    return f"({key} // {width} - ({key} % {width} < 0)::INT)"


def readings_by_extent_sql(num_slices: int, relation: str = "meter_readings") -> str:
    """Build a subquery that assigns each reading to the last slice starting at or before its address."""
    return f"""(
        WITH starts AS (
            SELECT part_num, min([file_no, block_id]) AS address
            FROM {assign_buckets_sql(READINGS_EXTENTS, "blocks", "file_no, block_id", num_slices)} GROUP BY 1)
        SELECT *, (SELECT coalesce(max(part_num), 1) FROM starts
                   WHERE address <= [r.file_no, r.block_no]) AS part_num
        FROM {relation} r)"""


def billable_copy_sql(num_slices: int) -> str:
    """Build a query for the billable readings in the ``readings_copy`` schema, sliced by extent."""
    return f"SELECT {COPY_COLUMNS}, part_num FROM {readings_by_extent_sql(num_slices)} WHERE {BILLABLE}"

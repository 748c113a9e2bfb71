"""Jobs that each run one load step in isolation: scan, filter, project, partition or write."""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, expr, lit, struct

from sliceload.functions.names import PART_NUM, STANDARD_PARTITIONS
from sliceload.jobs.readings import (
    BILLABLE,
    BLOCK_ADDRESS,
    READINGS,
    ROW_ADDRESS,
    summarize_charges,
    open_readings_source,
    init_existing_target,
    build_extent_split,
)
from sliceload.operators import shaping, slicing
from sliceload.operators.buckets import plan_ranges
from sliceload.plans.copy import Mode, Transfer, load_slice
from sliceload.plans.quarantine import load_valid_rows
from sliceload.sinks.target import ListPartitionedTable, Target
from sliceload.sources.tables import SCHEMAS, read_table
from sliceload.storage import materialize
from sliceload.workspace import Workspace

# Schema of a reporting table with narrower column types than the readings source.
_NARROW_TARGET = """
    NOTE varchar(200), ROW_ID string, CHARGE decimal(4,1), READING_ID bigint NOT NULL,
    READ_AT date, PART_NUM int"""


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the readings table by qualified name over a link and run a full scan."""
    return open_readings_source(spark, data_dir).rows


def row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable readings, filtering on columns that are not in the output."""
    billable_df = shaping.filter_rows(
        open_readings_source(spark, data_dir).rows, BILLABLE
    )
    return billable_df.select(*ROW_ADDRESS, "reading_id", "charge")


def tag_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag all customers as slice 1, as for a table that is too small to split."""
    return shaping.tag_slice(read_table(spark, data_dir, "customer"), 1)


def _plan_quartile_ranges(readings_df: DataFrame) -> list[Row]:
    """Return four tightly bounded address ranges with similar row counts, covering every row."""
    block_counts_df = materialize(
        readings_df.groupBy(lit(READINGS).alias("source"), *BLOCK_ADDRESS).count()
    )
    address = struct(*BLOCK_ADDRESS)
    ranges_df = plan_ranges(
        block_counts_df, BLOCK_ADDRESS, address, address, "count", 4, ["source"]
    )
    return sorted(ranges_df.select(PART_NUM, "lo", "hi").collect())


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readings as four separate scans, each pruned to one inclusive address range."""
    readings_df = open_readings_source(spark, data_dir).rows
    scans = (
        shaping.tag_slice(
            slicing.range_scan(readings_df, BLOCK_ADDRESS, lo, hi), part_num
        )
        for part_num, lo, hi in _plan_quartile_ranges(readings_df)
    )
    return reduce(
        DataFrame.union, scans, shaping.tag_slice(readings_df.where("false"), 0)
    )


def slice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the billable readings slice by slice, alternating insert and partition exchange."""
    workspace = Workspace.fresh(spark, "load")
    source = open_readings_source(spark, data_dir)
    target = workspace.target(SCHEMAS["readings_copy"])
    options = {"audit": workspace.audit, "predicate": BILLABLE}
    for (part_num, lo, hi), mode in zip(
        _plan_quartile_ranges(source.rows), cycle(Mode)
    ):
        load_slice(
            source, target, part_num, BLOCK_ADDRESS, lo, hi, mode=mode, **options
        )
    return summarize_charges(target.read())


def _prepare_target_and_new_rows(
    spark: SparkSession, data_dir: str
) -> tuple[Target, DataFrame]:
    """Return the existing target and the billable readings in its schema, in three extent-based slices."""
    target = init_existing_target(Workspace.fresh(spark, "load"), data_dir)
    source = open_readings_source(spark, data_dir)
    plan = build_extent_split(spark, data_dir)(source, 3)
    return target, Transfer(source, target, BILLABLE).target_rows(plan)


def slice_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three new slices to the target, preserving its existing rows."""
    target, new_df = _prepare_target_and_new_rows(spark, data_dir)
    target.append(new_df)
    return summarize_charges(target.read())


def slice_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three new slices and summarize both the staged rows and the unchanged target."""
    target, new_df = _prepare_target_and_new_rows(spark, data_dir)
    staged_summary_df = summarize_charges(target.stage(new_df).rows).withColumn(
        "held_in", lit("STAGE")
    )
    return staged_summary_df.union(
        summarize_charges(target.read()).withColumn("held_in", lit("TARGET"))
    )


def slice_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three new slices by partition exchange, preserving the target's other partitions."""
    target, new_df = _prepare_target_and_new_rows(spark, data_dir)
    target.swap_in(target.stage(new_df), [1, 2, 3])
    return summarize_charges(target.read())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with three new slices, dropping all other partitions."""
    target, new_df = _prepare_target_and_new_rows(spark, data_dir)
    target.full_refresh(new_df)
    return summarize_charges(target.read())


def project_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a narrower schema, quarantine invalid rows, and return both sets."""
    workspace = Workspace.fresh(spark, "load")
    target = workspace.target(_NARROW_TARGET)
    readings_df = shaping.tag_slice(open_readings_source(spark, data_dir).rows, 1)
    quarantined_df = load_valid_rows(readings_df, target, workspace.path("quarantine"))
    rejected_df = shaping.project_to_target(quarantined_df, target.schema)
    columns = ["charge", "note", "read_at", "reading_id", "misfits"]
    combined_df = rejected_df.unionByName(target.read(), allowMissingColumns=True)
    return combined_df.select(*columns).toDF(*columns)


def list_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the existing target's rows to partitions P1 to P32 or the default P0; summarize all 33."""
    routed_df = shaping.list_partition(read_table(spark, data_dir, "readings_copy"))
    schema = routed_df.schema.toNullable()
    table = Workspace.fresh(spark, "load").table(ListPartitionedTable, "listed", schema)
    table.append(routed_df)

    partition_ids_df = spark.range(STANDARD_PARTITIONS + 1, numPartitions=1)
    all_partitions_df = partition_ids_df.selectExpr(
        "concat('P', id) AS part_name", "0L AS n"
    )
    row_counts_df = (
        table.read().groupBy("part_name", PART_NUM).agg(count("*").alias("n"))
    )
    return (
        row_counts_df.unionByName(all_partitions_df, allowMissingColumns=True)
        .groupBy("part_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(isnull(part_num), n, 0)) AS null_rows"),
            expr("count(part_num) AS n_values"),
            expr("min(part_num) AS min_value"),
            expr("max(part_num) AS max_value"),
        )
    )

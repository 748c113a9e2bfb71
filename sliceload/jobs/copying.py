"""Jobs that copy full tables and individual slices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructField, StructType

from sliceload.functions.names import PART_NUM
from sliceload.jobs.readings import (
    BILLABLE,
    BLOCK_ADDRESS,
    DIAL_DIGITS,
    READINGS,
    ROW_ADDRESS,
    compare_partitions,
    summarize_partitions,
    build_readings_link,
    open_readings_source,
    init_existing_target,
    build_extent_split,
)
from sliceload.operators.shaping import copied_columns
from sliceload.plans import splits, verify
from sliceload.plans.configured import ConfiguredCopyRunner
from sliceload.plans.copy import Mode, TableCopy, copy_table, copy_tables, load_slice
from sliceload.sinks.target import Target
from sliceload.sources.changes import ChangeLogLink
from sliceload.sources.links import Source
from sliceload.sources.tables import SCHEMAS, read_table, read_tables
from sliceload.storage import materialize, create_small_dataframe
from sliceload.workspace import Workspace

SALES_TABLES = ("customer", "orders", "lineitem", "part", "supplier", "nation")


def _read_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    return Source(name, read_table(spark, data_dir, name))


def _copy_and_read_back(
    source: Source, n: int, split: splits.SplitStrategy, predicate: str | None = None
) -> DataFrame:
    """Copy all source columns into a new target and return the target's contents."""
    workspace = Workspace.fresh(source.rows.sparkSession, "copy")
    target = workspace.target(source.rows.schema)
    copy_table(source, target, n, split, audit=workspace.audit, predicate=predicate)
    return target.read()


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy returned or large line items in 8 balanced order key ranges; summarize partitions."""
    predicate = "l_returnflag = 'R' OR l_quantity > 45"
    target_df = _copy_and_read_back(
        _read_source(spark, data_dir, "lineitem"),
        8,
        splits.by_blocks("l_orderkey"),
        predicate,
    )
    return summarize_partitions(
        target_df, "min(l_orderkey) AS min_key", "max(l_orderkey) AS max_key"
    )


def table_copy_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy readings in 16 slices by meter code prefix; summarize partitions."""
    target_df = _copy_and_read_back(
        open_readings_source(spark, data_dir), 16, splits.by_prefix("meter_code", 3)
    )
    return summarize_partitions(
        target_df, "min(meter_code) AS min_code", "max(meter_code) AS max_code"
    )


def table_copy_by_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy readings in 16 id ranges from single-pass quantile estimates; summarize partitions."""
    target_df = _copy_and_read_back(
        open_readings_source(spark, data_dir), 16, splits.by_quantiles("reading_id")
    )
    return summarize_partitions(
        target_df, "min(reading_id) AS min_key", "max(reading_id) AS max_key"
    )


def table_copy_hot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy readings in 32 slices by account, splitting hot accounts by day to reduce skew."""
    source = open_readings_source(spark, data_dir)
    hot_keys = splits.find_hot_keys(source.rows, "account_id", 32)
    target_df = _copy_and_read_back(
        source, 32, splits.split_by_skewed_key("account_id", "read_at", hot_keys)
    )
    return summarize_partitions(
        target_df.withColumn("is_hot", col("account_id").cast("string").isin(hot_keys)),
        "count_if(is_hot) AS hot_rows",
        "min(account_id) AS min_account",
        "max(account_id) AS max_account",
    )


def table_copy_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a keyless projection, including nested columns, in 16 slices by content hash."""
    source = open_readings_source(spark, data_dir)
    keyless_df = source.rows.select(
        "account_id", "read_at", "quantity", "note", "flags", "device"
    )
    return _copy_and_read_back(
        Source(source.name, keyless_df), 16, splits.split_by_hash()
    )


def table_copy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a snapshot of the readings as of 2026-01-08 00:00, rebuilt from the change log."""
    tables = read_tables(spark, data_dir, "meter_readings", "reading_changes")
    link = ChangeLogLink(READINGS, *tables, ROW_ADDRESS)
    plan = build_extent_split(spark, data_dir)(
        open_readings_source(spark, data_dir), 16
    )
    return _copy_and_read_back(
        link.open(link.name_at("2026-01-08 00:00:00")), 16, splits.split_by_plan(plan)
    )


def table_copy_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the existing target and reload billable readings in 16 slices by storage extent."""
    workspace = Workspace.fresh(spark, "copy")
    target = init_existing_target(workspace, data_dir)
    copy_table(
        open_readings_source(spark, data_dir),
        target,
        16,
        build_extent_split(spark, data_dir),
        audit=workspace.audit,
        mode=Mode.INSERT,
        predicate=BILLABLE,
    )
    return target.read()


def table_copy_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the existing target in 32 slices via partition exchange; compare before and after."""
    workspace = Workspace.fresh(spark, "copy")
    target = init_existing_target(workspace, data_dir)
    old_summary_df = materialize(
        summarize_partitions(target.read()).withColumnRenamed("n_rows", "old_rows")
    )
    copy_table(
        open_readings_source(spark, data_dir),
        target,
        32,
        build_extent_split(spark, data_dir),
        audit=workspace.audit,
        mode=Mode.EXCHANGE,
        predicate="channel <> 'owner''s'",
    )
    return compare_partitions(old_summary_df, target.read())


def slice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy readings since July 2025 and return an audit row per slice, including empty slices."""
    workspace = Workspace.fresh(spark, "copy")
    result = copy_table(
        open_readings_source(spark, data_dir),
        workspace.target(SCHEMAS["readings_copy"]),
        16,
        build_extent_split(spark, data_dir),
        audit=workspace.audit,
        predicate="read_at >= TIMESTAMP_NTZ '2025-07-01 00:00:00'",
    )
    audit_df = result.run.slices()
    return audit_df.selectExpr(
        PART_NUM, "planned_weight AS planned_blocks", "n_rows", "status"
    )


def copy_failed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy dial readings by month into an integer column; an invalid value fails its whole slice."""
    workspace = Workspace.fresh(spark, "copy")
    result = copy_table(
        open_readings_source(spark, data_dir),
        workspace.target("reading_id bigint, read_at timestamp_ntz, dial_text int"),
        12,
        splits.split_by_plan(splits.build_month_plan("read_at")),
        audit=workspace.audit,
        text_digits=DIAL_DIGITS,
        raise_on_failure=False,
    )
    return (
        result.run.slices()
        .selectExpr(
            PART_NUM, "status", "n_rows + refused_rows AS source_rows", "n_rows"
        )
        .where("source_rows > 0")
        .withColumn("run_status", lit(result.status))
    )


def copy_isolate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the readings whose dial is over 5; an unreadable dial fails only its own slice."""
    workspace = Workspace.fresh(spark, "copy")
    source = open_readings_source(spark, data_dir)
    target = workspace.target(source.rows.schema)
    plan = build_extent_split(spark, data_dir)(source, 16)
    parse_error_sql = (
        "IF(isnull(dial_text), NULL, raise_error('unreadable dial: ' || dial_text))"
    )
    result = copy_table(
        source,
        target,
        16,
        splits.split_by_plan(plan),
        audit=workspace.audit,
        predicate=f"coalesce(try_cast(dial_text AS BIGINT), {parse_error_sql}) > 5",
        raise_on_failure=False,
    )
    return (
        result.run.slices()
        .drop("n_rows")
        .join(plan.assign(source.rows).select(PART_NUM).distinct(), PART_NUM)
        .join(summarize_partitions(target.read()), PART_NUM, "left")
        .selectExpr(PART_NUM, "status", "coalesce(n_rows, 0) AS n_rows", "error_text")
    )


def slice_load_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two block address ranges to partitions of the existing target as a manual backfill."""
    workspace = Workspace.fresh(spark, "copy")
    source = open_readings_source(spark, data_dir)
    target = init_existing_target(workspace, data_dir)
    load_kwargs = {"audit": workspace.audit, "mode": Mode.INSERT, "predicate": BILLABLE}
    load_slice(source, target, 15, BLOCK_ADDRESS, (18, 0), (19, 1152), **load_kwargs)
    load_slice(source, target, 16, BLOCK_ADDRESS, (19, 1153), (20, 0), **load_kwargs)
    return target.read()


def slice_load_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite partition 11 twice with the same time range, and 12 with an empty slice."""
    workspace = Workspace.fresh(spark, "copy")
    source = open_readings_source(spark, data_dir)
    target = init_existing_target(workspace, data_dir)
    for part_num, predicate in ((11, None), (11, None), (12, "1=0")):
        load_slice(
            source,
            target,
            part_num,
            key=["read_at"],
            lo=["2025-05-01 00:00:00"],
            hi=["2025-05-16 00:00:00"],
            audit=workspace.audit,
            mode=Mode.EXCHANGE,
            predicate=predicate,
            columns=["reading_id", "read_at", "quantity"],
        )
    return target.read()


def verify_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy non-household customers ten times, comparing row counts after each trial."""
    workspace = Workspace.fresh(spark, "verify")
    source = _read_source(spark, data_dir, "customer")
    return verify.verify_copy(
        source,
        workspace.target(source.rows.schema),
        16,
        splits.by_column("c_custkey"),
        audit=workspace.audit,
        trials=10,
        predicate="c_mktsegment <> 'HOUSEHOLD'",
    )


def copy_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured copies in order, rejecting invalid requests before they modify a target."""
    workspace = Workspace.fresh(spark, "jobs")
    targets: dict[str, Target] = {}

    def get_or_create_target(name: str, fields: list[StructField]) -> Target:
        if name not in targets:
            local_name = f"{len(targets)}_{name.replace('.', '_'):.64}"
            targets[name] = workspace.target(StructType(fields), local_name)
        targets[name].add_columns(fields)
        return targets[name]

    runner = ConfiguredCopyRunner(
        link=build_readings_link(spark, data_dir),
        open_target=get_or_create_target,
        split=splits.split_by_values(*BLOCK_ADDRESS),
        default_columns=copied_columns(
            read_table(spark, data_dir, "readings_copy").schema
        ),
        audit=workspace.audit,
    )
    report_df = runner.run(read_table(spark, data_dir, "copy_jobs"))
    return report_df.select("job_id", "status", "n_rows", "copied_columns")


def schema_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six sales tables in parallel, up to 16 slices each, and reconcile row counts."""
    workspace = Workspace.fresh(spark, "schema")
    sources = [_read_source(spark, data_dir, name) for name in SALES_TABLES]
    copies = [
        TableCopy(
            s,
            workspace.target(s.rows.schema, s.name),
            splits.by_blocks(s.rows.columns[0]),
        )
        for s in sources
    ]
    load_stats = [
        {
            "table_name": result.run.source,
            "target_rows": result.n_rows,
            "n_slices": sum(outcome.n_rows > 0 for outcome in result.outcomes),
            "largest_slice_rows": max(outcome.n_rows for outcome in result.outcomes),
        }
        for result in copy_tables(copies, 16, audit=workspace.audit)
    ]
    schema = (
        "table_name string, target_rows bigint, n_slices int, largest_slice_rows bigint"
    )
    table_name_dfs = (
        source.rows.select(lit(source.name).alias("table_name")) for source in sources
    )
    source_counts_df = (
        reduce(DataFrame.union, table_name_dfs).groupBy("table_name").count()
    )
    return (
        create_small_dataframe(spark, load_stats, schema)
        .join(source_counts_df, "table_name", "left")
        .withColumn("source_rows", coalesce("count", lit(0)))
        .select(
            "table_name", "source_rows", "target_rows", "n_slices", "largest_slice_rows"
        )
        .withColumn("matches", expr("source_rows = target_rows"))
    )

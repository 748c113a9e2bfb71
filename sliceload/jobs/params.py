"""Jobs on the key/value parameter store, which holds site settings and run counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, upper

from sliceload.monitoring import runs as history
from sliceload.operators import merges, replay
from sliceload.sinks.table import PublishedTable
from sliceload.sources.tables import read_table, read_tables
from sliceload.workspace import Workspace


def _read_calls(spark: SparkSession, data_dir: str, call_type: str) -> DataFrame:
    return read_table(spark, data_dir, "param_calls").where(
        col("call_type") == call_type
    )


def _init_param_store(workspace: Workspace, data_dir: str) -> PublishedTable:
    """Create a workspace table seeded with the contents of ``param_store``."""
    initial_df = read_table(workspace.spark, data_dir, "param_store")
    store = workspace.table(PublishedTable, "store", initial_df.schema)
    store.publish(initial_df)
    return store


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each GET call's key in the current store, case-insensitively."""
    get_calls_df = _read_calls(spark, data_dir, "GET").select("call_id", "name")
    lookup_df = merges.lookup_keys(
        get_calls_df, read_table(spark, data_dir, "param_store")
    )
    return lookup_df.select("call_id", "value", "outcome").distinct()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest SET call for each key and return the updated store."""
    store = _init_param_store(Workspace.fresh(spark, "params"), data_dir)
    set_calls_df = _read_calls(spark, data_dir, "SET")
    store.publish(
        merges.merge_upsert(store.read(), set_calls_df, latest_by=replay.CALL_ORDER)
    )
    return store.read()


def merge_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment counters from ADD calls, record unparsable counters, and return the updated store."""
    workspace = Workspace.fresh(spark, "params")
    store = _init_param_store(workspace, data_dir)
    add_calls_df = (
        _read_calls(spark, data_dir, "ADD").select("call_id", "name").distinct()
    )
    merged_df, rejected_df = merges.merge_accumulate(store.read(), add_calls_df)
    workspace.table(PublishedTable, "refused_counters", rejected_df.schema).publish(
        rejected_df
    )
    store.publish(merged_df)
    return store.read()


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the keys named in RESET calls and return the updated store."""
    store = _init_param_store(Workspace.fresh(spark, "params"), data_dir)
    store.publish(
        merges.delete_by_key(store.read(), _read_calls(spark, data_dir, "RESET"))
    )
    return store.read()


def param_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full call log in order and return the updated store."""
    store = _init_param_store(Workspace.fresh(spark, "params"), data_dir)
    store.publish(
        replay.replay_calls(store.read(), read_table(spark, data_dir, "param_calls"))
    )
    return store.read()


def param_reads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time result of each GET call."""
    return replay.replay_reads(
        *read_tables(spark, data_dir, "param_store", "param_calls")
    )


def counters_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero the completed and error counters of every copied source and return the updated store."""
    store = _init_param_store(Workspace.fresh(spark, "params"), data_dir)
    counter_names_df = history.counter_names(read_table(spark, data_dir, "copy_runs"))
    store.publish(merges.reset_keys(store.read(), counter_names_df, "0"))
    return store.read()


def counter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status of each source's latest run from the counters in the store."""
    tables = read_tables(spark, data_dir, "copy_runs", "run_slices", "param_store")
    return history.counter_status(*tables)


def param_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the store, with the number of GET calls for each."""
    get_calls_by_key = _read_calls(spark, data_dir, "GET").groupBy(
        upper("name").alias("name")
    )
    return (
        merges.find_duplicate_keys(read_table(spark, data_dir, "param_store"))
        .join(
            get_calls_by_key.agg(count_distinct("call_id").alias("n_reads")),
            "name",
            "left",
        )
        .fillna(0, ["n_reads"])
    )

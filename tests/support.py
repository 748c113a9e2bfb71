"""Helpers for building small tables and comparing results."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from sliceload.storage import create_small_dataframe


def frame(spark, rows, schema):
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows):
    """Return a Counter of the rows in a DataFrame or iterable, for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir, sql):
    """Return the rows of a DuckDB query, with each Parquet table in the directory as a view."""
    return _connect_duckdb(str(data_dir)).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    assert df.columns == _connect_duckdb(str(data_dir)).sql(sql).columns
    assert to_multiset(df) == to_multiset(query_duckdb(data_dir, sql))


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def largest_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def inject_read_failure(df, column, condition):
    """Return a DataFrame that raises when `column` is read for rows matching `condition`."""
    value = f"IF({condition}, raise_error('made to fail'), {column})"
    return df.withColumn(column, expr(value))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

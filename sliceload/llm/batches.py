"""Apply vectorised Python functions to each partition in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sliceload.functions.sql import quoted

Columns = Mapping[str, Any]

# Small enough that the arrays derived from a text chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_ROW_CONVERSION_BATCH_SIZE = 256


def as_id_column(column: str) -> Column:
    return col(quoted(column)).cast("long")


def as_text_column(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(quoted(column)).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        as_id_column(id_col).alias("doc_id"), as_text_column(text_col).alias("text")
    )


def pack_rows(docs: DataFrame, **extras: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add the ``extras`` columns. Unpack with ``row.*``."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in extras.items())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return row ranges with a total size of about ``limit``. Oversized rows are never split."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunk_bounds(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    return chunk_bounds(pc.binary_length(texts).to_numpy(), limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_chunk_bounds(batch["text"], limit):
            yield batch[start:end]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield mappings of name to column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows sized by their ``text`` bytes, without a shuffle."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting to Python objects in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_CONVERSION_BATCH_SIZE):
            chunk = batch[start : start + _ROW_CONVERSION_BATCH_SIZE]
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but for a function that yields rows as tuples."""
    names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        output_rows = iter(func(batches))
        while chunk := list(islice(output_rows, _ROW_CONVERSION_BATCH_SIZE)):
            yield dict(zip(names, zip(*chunk, strict=True), strict=True))

    return map_batches(df, process_partition, schema)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal keys."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy(zero_copy_only=False)
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``keys`` and apply ``func`` to many bounded-size groups at a time.

    ``func`` receives a batch of n complete groups and their n + 1 boundary offsets. This avoids
    the overhead of one call and one Arrow batch per group when there are millions of tiny groups.
    """

    def apply_to_groups(chunks: list[pa.RecordBatch]) -> Columns:
        batch = pa.concat_batches(chunks)
        return func(batch, np.append(find_group_starts(batch, keys), len(batch)))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            if last_group_start := find_group_starts(batch, keys)[-1]:
                yield apply_to_groups([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield apply_to_groups(pending)

    shuffled = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(
        shuffled.sortWithinPartitions(*keys, *order_by), process_partition, schema
    )

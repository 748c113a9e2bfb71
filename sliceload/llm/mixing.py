"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

Only built-in Spark functions are used. Shares are measured in bytes of text, plus one per document
for the end-of-document marker, since training budgets depend on text size, not document count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    expr,
    isnull,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sliceload.functions.sql import quoted
from sliceload.llm.batches import (
    as_id_column,
    pack_rows,
    get_shuffle_partitions,
    as_text_column,
)
from sliceload.operators.skew import measure_skew, salted_join
from sliceload.storage import materialize

Weights = Mapping[str | None, float]

# Broadcast the per-source CDF tables if they have at most this many entries in total.
MAX_BROADCAST_STEPS = 1_000_000

_BYTES_PER_TASK = 512 << 20


def compute_repetition_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the ``size``, target ``share`` and required sampling ``rate`` of each ``source``.

    The mixture is ``epochs`` times as large as the input. Weights are normalised over the sources
    present in the data; a source with no weight gets a zero share, and the key None refers to the
    null source. Without ``weights``, each source is weighted by ``size ** (1 / temperature)``.
    """
    numeric_args = [epochs, temperature, *(weights or {}).values()]
    if temperature == 0 or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "weights and epochs must be finite and at least 0, temperature above 0"
        )
    sizes = docs.groupBy(_source_key(source_col).alias("source")).agg(
        F.sum(octet_length(as_text_column(text_col)) + 1).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    copy_col: str | None = "copy_no",
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample rows at the rates from ``compute_repetition_rates``, in a global random order.

    Copy counts come from inverse-CDF Poisson sampling on a hash of the seed, id and text, so counts
    and order are deterministic across runs and partitionings. ``copy_col`` numbers a row's copies
    from 1 and overwrites any existing column of that name; other columns pass through unchanged.

    Null is treated as a separate source. Null and empty texts count as one byte, and long texts
    count in full. Rows with a null id are sampled by their text. Rows with the same id and text are
    numbered and sampled independently; if they differ in other columns, which row gets which draw
    depends on the partitioning. Empty input or all-zero weights give empty output.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature, epochs, text_col, source_col
    )
    cdf_tables = materialize(_build_poisson_cdf_tables(rates))
    rows = pack_rows(
        docs,
        key=struct(_source_key(source_col).alias("source")),
        draw=xxhash64(lit(seed), as_id_column(id_col), as_text_column(text_col)),
    )
    rows = _deduplicate_draws(rows)
    n_steps, n_bytes = cdf_tables.agg(
        F.sum(size("cumulative")), F.sum("expected_bytes")
    ).first()
    if (n_steps or 0) <= MAX_BROADCAST_STEPS:
        rows = rows.join(broadcast(cdf_tables), "key")
    else:
        rows = salted_join(rows, cdf_tables, ["key"])
    copies = (
        rows.withColumn("quantile", _hash_to_uniform(col("draw")))
        .withColumn("n", expr("fewest + size(filter(cumulative, p -> p <= quantile))"))
        .select("row", "draw", expr("explode(IF(n > 0, sequence(1, n), NULL)) AS copy"))
        .withColumn("place", _hash_to_uniform(xxhash64("draw", "copy")))
    )
    # The sort key is uniform, so equal-width range partitions are balanced without a sampling pass.
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil((n_bytes or 0) / _BYTES_PER_TASK),
    )
    shuffled = copies.repartitionById(
        n_partitions, (col("place") * n_partitions).cast("int")
    )
    row = (
        col("row").withField(quoted(copy_col), col("copy")) if copy_col else col("row")
    )
    return (
        shuffled.sortWithinPartitions("place").select(row.alias("row")).select("row.*")
    )


def _deduplicate_draws(rows: DataFrame) -> DataFrame:
    """Rehash duplicate ``draw`` values so that each row is sampled independently.

    Otherwise a large group of identical rows would be kept or dropped as a whole and end up
    adjacent in one task. Duplicates are numbered within their input partition, then offset by the
    counts of earlier partitions. For all other rows, only the ``draw`` column is shuffled.
    """
    counts = rows.groupBy("draw").count()
    duplicate_draws = materialize(counts.where("count > 1").select("draw"))
    if duplicate_draws.isEmpty():
        return rows
    skew = measure_skew(rows, ["draw"])
    unique_rows, duplicate_rows = (
        salted_join(rows, duplicate_draws, ["draw"], how, skew)
        for how in ("left_anti", "left_semi")
    )
    split_window = Window.partitionBy("draw", "split").orderBy("key")
    duplicate_rows = duplicate_rows.withColumn("split", spark_partition_id())
    duplicate_rows = materialize(
        duplicate_rows.withColumn("number", row_number().over(split_window))
    )
    split_offset = F.sum("count").over(
        Window.partitionBy("draw").orderBy("split")
    ) - col("count")
    offsets = (
        duplicate_rows.groupBy("draw", "split")
        .count()
        .withColumn("earlier", split_offset)
    )
    rehashed = duplicate_rows.join(offsets, ["draw", "split"]).withColumn(
        "draw", xxhash64(col("earlier") + col("number"), "draw")
    )
    return unique_rows.unionByName(rehashed.select(*unique_rows.columns))


def _lookup_source_weight(weights: Weights) -> Column:
    entries = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]
    weight_map = create_map(*(lit(value) for pair in entries for value in pair))
    source_weight = coalesce(
        try_element_at(weight_map.cast("map<string, double>"), "source"), lit(0.0)
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(source_weight)


def _source_key(column: str) -> Column:
    return col(quoted(column)).cast("string")


def _hash_to_uniform(hashed: Column) -> Column:
    """Map the upper 53 bits of a hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build the Poisson CDF (``cumulative``) for each source ``key``, from count ``fewest`` up.

    The truncated tails have probability below the resolution of a 53-bit quantile. The PMF is built
    from successive ratios ``rate / k`` in log space to avoid underflow at large rates.
    """
    half_width = "(9 * sqrt(rate) + 12)"
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("k")
    return (
        rates.where("rate > 0")
        .withColumn("fewest", expr(f"greatest(floor(rate - {half_width}), 0)"))
        .withColumn("k", expr(f"explode(sequence(fewest, ceil(rate + {half_width})))"))
        .withColumn(
            "mass",
            exp(F.sum(expr("IF(k > fewest, ln(rate / k), 0)")).over(running_window)),
        )
        .withColumn(
            "p", F.sum("mass").over(running_window) / F.sum("mass").over(source_window)
        )
        .groupBy("source", "fewest", expr("size * rate AS expected_bytes"))
        .agg(sort_array(collect_list("p")).alias("cumulative"))
        .select(struct("source").alias("key"), "fewest", "cumulative", "expected_bytes")
    )

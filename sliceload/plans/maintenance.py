"""Repartition, repair, sync and compact a loaded target without a full reload.

Every job stages its entire result before swapping anything in, so a failed rewrite leaves the old
data intact. Partitions are swapped one at a time, so jobs that move rows between partitions take a
``run_id``: when rerun with the same id, they resume from the stage that they already wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from sliceload.errors import StageMismatch
from sliceload.functions.hashing import content_hash_sql
from sliceload.functions.names import DEFAULT_PARTITION, PART_NUM
from sliceload.functions.sql import quoted
from sliceload.operators.buckets import check_slice_count, with_cumulative_weight
from sliceload.operators.reconcile import compare_fingerprints
from sliceload.operators.shaping import copied_columns, find_fields, tag_slice
from sliceload.operators.skew import salted_join
from sliceload.operators.slicing import SlicePlan
from sliceload.plans.copy import Transfer
from sliceload.plans.splits import SplitStrategy
from sliceload.plans.staging import get_or_create_stage
from sliceload.sinks.audit import AuditLog, RunAuditLog, SliceOutcome
from sliceload.sinks.target import (
    PartitionValue,
    Stage,
    Target,
    build_partition_filter,
    count_rows_by_partition,
)
from sliceload.sources.links import Source
from sliceload.storage import materialize

# Broadcasting this many file entries takes tens of megabytes; longer lists use a shuffle join.
MAX_BROADCAST_FILES = 100_000


def reslice(
    target: Target,
    n_slices: int,
    split: SplitStrategy,
    *,
    audit: AuditLog,
    run_id: str | None = None,
) -> None:
    """Repartition the target into new slices and drop the partitions that are no longer used."""
    check_slice_count(n_slices)
    run = audit.run(target.name, target.name, run_id)

    def build_resliced_df() -> DataFrame:
        target_df = target.read()
        return split(Source(target.name, target_df), n_slices).assign(target_df)

    with run.recording_errors():
        stage = get_or_create_stage(run, target, build_resliced_df)
        _publish_once(run, target, stage)


def repair_slices(
    source: Source,
    target: Target,
    plan: SlicePlan,
    *,
    audit: AuditLog,
    predicate: str | None = None,
) -> DataFrame:
    """Reload the partitions whose content differs from the corresponding source slice.

    Both sides are aggregated to one digest per slice, so no data rows are shuffled. Returns one row
    per partition with its ``outcome`` (KEPT or RELOADED) and ``old_rows``, its previous row count.
    """
    transfer = Transfer(source, target, predicate)
    expected_df = transfer.target_rows(plan)
    run = audit.run(source.name, target.name)
    with run.recording_errors():
        comparison_df = materialize(
            compare_fingerprints(
                expected_df, target.read(), [PART_NUM], copied_columns(target.schema)
            )
        )
        mismatched_parts = list(
            count_rows_by_partition(comparison_df.where("NOT content_matches"))
        )
        if mismatched_parts:
            non_null_parts = [
                part_num for part_num in mismatched_parts if part_num is not None
            ]
            stage = target.stage(transfer.target_rows(plan, non_null_parts))
            _publish_once(run, target, stage, mismatched_parts)
    return comparison_df.selectExpr(
        PART_NUM,
        "IF(content_matches, 'KEPT', 'RELOADED') AS outcome",
        "target_rows AS old_rows",
    )


def reload_window(
    source: Source,
    target: Target,
    time_column: str,
    lookback_days: int,
    part_num: int,
    *,
    audit: AuditLog,
    predicate: str | None = None,
    run_id: str | None = None,
) -> None:
    """Replace the target's rows in a lookback window with source rows, written to ``part_num``.

    The window starts ``lookback_days`` before the date of the target's latest row, to capture
    late-arriving data. Only partitions that lose or gain rows are rewritten. The cutoff is
    persisted, because recomputing it after a partial reload would give a later one.
    """
    transfer = Transfer(source, target, predicate)
    run = audit.run(source.name, target.name, run_id)
    time_col = col(quoted(time_column))

    def build_window_filter(cutoff: str | None) -> Column:
        return time_col.isNotNull() if cutoff is None else time_col >= cutoff

    with run.recording_errors():
        if run.recall("window") is None:
            start_date = date_sub(F.max(time_col).cast("date"), lookback_days)
            (cutoff,) = target.read().select(start_date.cast("string")).first()
            delete_parts = count_rows_by_partition(
                target.read().where(build_window_filter(cutoff))
            )
            insert_parts = (
                []
                if transfer.wanted.where(build_window_filter(cutoff)).isEmpty()
                else [part_num]
            )
            run.note(
                "window", cutoff=cutoff, part_nums=list({*delete_parts, *insert_parts})
            )
        window = run.recall("window")

        def build_reloaded_df() -> DataFrame:
            in_window = build_window_filter(window["cutoff"])
            affected_df = target.read().where(
                build_partition_filter(window["part_nums"])
            )
            incoming_df = tag_slice(transfer.wanted.where(in_window), part_num)
            retained_df = affected_df.where(time_col.isNull() | ~in_window)
            return retained_df.unionByName(transfer.projection.target_rows(incoming_df))

        _publish_once(
            run,
            target,
            get_or_create_stage(run, target, build_reloaded_df),
            window["part_nums"],
        )


def sync_by_key(
    source: Source,
    target: Target,
    key: str,
    order_by: Sequence[str],
    *,
    audit: AuditLog,
    predicate: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge the source into the target by key, upserting rows and deleting missing keys.

    Source rows are deduplicated by key, keeping the greatest by ``order_by``. Rows with a null key
    are neither matched nor deleted, and new keys go to the default partition. Only changed
    partitions are rewritten. Returns the merged table with each row's ``outcome``: KEPT, UPDATED or
    INSERTED.
    """
    transfer = Transfer(source, target, predicate)
    run = audit.run(source.name, target.name, run_id)

    def build_merged_df() -> DataFrame:
        changes_df = materialize(_compute_changes(transfer, key, order_by))
        affected_parts = list(count_rows_by_partition(changes_df))
        run.note(
            f"touched-{_count_attempt_notes(run, 'touched')}", part_nums=affected_parts
        )
        return _apply_changes(target, affected_parts, changes_df, key)

    with run.recording_errors():
        stage = get_or_create_stage(run, target, build_merged_df, "outcome")
        affected_parts = run.recall(
            f"touched-{_count_attempt_notes(run, 'touched') - 1}"
        )["part_nums"]
        if run.recall("changes") is None:
            counts = dict(stage.rows.groupBy("outcome").count().collect())
            kept, updated, inserted = (
                counts.get(k, 0) for k in ("KEPT", "UPDATED", "INSERTED")
            )
            deleted = (
                target.read().where(build_partition_filter(affected_parts)).count()
                - kept
                - updated
            )
            run.note("changes", inserted=inserted, updated=updated, deleted=deleted)
        _publish_once(run, target, stage, affected_parts)
    unaffected_df = target.read().where(
        ~build_partition_filter(affected_parts).eqNullSafe(True)
    )
    return unaffected_df.withColumn("outcome", lit("KEPT")).unionByName(stage.rows)


def _count_attempt_notes(run: RunAuditLog, prefix: str) -> int:
    """Count the audit notes with this prefix, numbered per attempt as the source may change."""
    return next(n for n in count() if run.recall(f"{prefix}-{n}") is None)


def _compute_changes(
    transfer: Transfer, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per changed ``_key`` and partition, with its ``_new`` row (null for deletes).

    On the target side only digests are shuffled, one row per key and partition, which avoids skew.
    """
    target = transfer.target
    key_col = col(quoted(key))
    digest = content_hash_sql(
        find_fields(target.schema, copied_columns(target.schema), "target")
    )
    row_struct = struct(*map(quoted, transfer.projection.source_columns))
    by_key = transfer.wanted.where(key_col.isNotNull()).groupBy(key_col)
    latest_df = by_key.agg(
        max_by(row_struct, struct(*map(quoted, order_by))).alias("_row")
    )
    source_df = transfer.projection.target_rows(
        tag_slice(latest_df.select("_row.*"), DEFAULT_PARTITION)
    )
    target_digests_df = (
        target.read()
        .where(key_col.isNotNull())
        .select(key_col.alias("_key"), PART_NUM, expr(digest).alias("digest"))
        .groupBy("_key", PART_NUM)
        .agg(F.min("digest").alias("least"), F.max("digest").alias("greatest"))
    )
    return (
        source_df.selectExpr(
            f"{quoted(key)} AS _key", "struct(*) AS _new", f"{digest} AS digest"
        )
        .join(target_digests_df, "_key", "full")
        .where("NOT (digest <=> least AND digest <=> greatest)")
        .withColumn("_is_insert", isnull("least"))
        .withColumn(PART_NUM, expr(f"IF(_is_insert, {DEFAULT_PARTITION}, {PART_NUM})"))
        .select("_key", PART_NUM, "_new", "_is_insert")
    )


def _apply_changes(
    target: Target,
    affected_parts: Sequence[PartitionValue],
    changes_df: DataFrame,
    key: str,
) -> DataFrame:
    """Apply the changes to the affected partitions and return their rows with an ``outcome``."""
    columns = copied_columns(target.schema)
    existing_df = target.read().where(build_partition_filter(affected_parts))
    join_key = struct(col(quoted(key)).alias("_key"), col(PART_NUM).alias(PART_NUM))
    updates_and_deletes_df = changes_df.where("NOT _is_insert").selectExpr(
        f"struct(_key, {PART_NUM}) AS _place", "_new", "isnull(_new) AS _is_gone"
    )
    joined_df = salted_join(
        existing_df.withColumn("_place", join_key),
        updates_and_deletes_df,
        ["_place"],
        "left",
    )
    old_values = struct(*map(quoted, columns))
    new_values = struct(*(col("_new")[name].alias(name) for name in columns))
    retained_df = (
        joined_df.where("_is_gone IS NOT TRUE")
        .withColumn("_new", when(isnull("_new"), old_values).otherwise(new_values))
        .select(
            *(
                col("_new")[c].alias(c) if c in columns else quoted(c)
                for c in existing_df.columns
            ),
            when(col("_new") == old_values, "KEPT")
            .otherwise("UPDATED")
            .alias("outcome"),
        )
    )
    inserted_df = changes_df.where("_is_insert").select(
        "_new.*", lit("INSERTED").alias("outcome")
    )
    return retained_df.unionByName(inserted_df).hint("rebalance", PART_NUM)


def count_rows_per_file(rows: DataFrame) -> DataFrame:
    """Return ``part_num``, ``file`` and ``n_rows`` for each data file of a target or stage."""
    by_file = rows.groupBy(PART_NUM, col("_metadata.file_path").alias("file"))
    return by_file.agg(F.count("*").alias("n_rows"))


def compact(target: Target, rows_per_file: int, *, audit: AuditLog) -> DataFrame:
    """Compact partitions into the fewest files of at most ``rows_per_file`` rows.

    A row's position in its partition is its index in its file plus the row counts of the preceding
    files. This assigns rows to output files in a single shuffle, without sorting a partition or
    funneling it through one task. Partitions that are already compact are skipped. Returns the
    result of ``count_rows_per_file`` from before the compaction.
    """
    run = audit.run(target.name, target.name)
    with run.recording_errors():
        files_df = materialize(count_rows_per_file(target.read()))
        to_compact_df = (
            files_df.groupBy(PART_NUM)
            .agg(
                F.sum("n_rows").alias("total"),
                F.count("*").alias("n_files"),
                F.max("n_rows").alias("largest"),
            )
            .where(
                f"largest > {rows_per_file} OR (n_files - 1) * {rows_per_file} >= total"
            )
        )
        if expected_counts := dict(to_compact_df.select(PART_NUM, "total").collect()):
            part_filter = build_partition_filter(expected_counts)
            df = _repartition_by_output_file(
                target.read().where(part_filter),
                files_df.where(part_filter),
                rows_per_file,
            )
            stage = target.stage(df, rows_per_file=rows_per_file)
            if count_rows_by_partition(stage.rows) != expected_counts:
                raise StageMismatch(
                    f"{target.name} changed while it was being compacted"
                )
            _publish_once(run, target, stage, list(expected_counts))
    return files_df


def _repartition_by_output_file(
    rows: DataFrame, files_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition the rows so that all rows of an output file go to the same task."""
    offsets_df = with_cumulative_weight(files_df, ["file"], "n_rows", [PART_NUM])
    offsets_df = offsets_df.selectExpr("file AS _file", "cum - n_rows AS _offset")
    indexed_df = rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    if files_df.count() <= MAX_BROADCAST_FILES:
        indexed_df = indexed_df.join(broadcast(offsets_df), "_file", "left")
    else:
        indexed_df = salted_join(indexed_df, offsets_df, ["_file"], "left")
    return indexed_df.repartition(
        PART_NUM, expr(f"(_offset + _index) div {rows_per_file}")
    )


def _publish_once(
    run: RunAuditLog,
    target: Target,
    stage: Stage,
    part_nums: Sequence[PartitionValue] | None = None,
) -> None:
    """Swap in and audit the given partitions, or the whole stage. No-op if already published."""
    if run.recall("published") is not None:
        return
    counts = count_rows_by_partition(stage.rows)
    if part_nums is None:
        target.replace_all(stage)
    else:
        target.swap_in(stage, part_nums)
    run.record(SliceOutcome(n, n_rows=counts.get(n, 0)) for n in part_nums or counts)
    run.note("published")

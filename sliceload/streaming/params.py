"""Incrementally update the key/value parameter table from a stream of calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sliceload.operators.merges import delete_by_key, merge_upsert
from sliceload.sinks.table import PublishedTable
from sliceload.streaming.base import LayeredStreamJob
from sliceload.workspace import Workspace

_CALL_TYPE = "struct<called_at: timestamp_ntz, call_id: bigint, value: string>"


class ParamMergeJob(LayeredStreamJob):
    """Applies SET and RESET calls in effective event-time order, regardless of arrival order.

    The table is the initial snapshot, written once, merged on read with the latest SET and RESET
    per name. The RESET is kept as a tombstone so that an older SET cannot restore the parameter.
    """

    def __init__(self, workspace: Workspace, initial: DataFrame):
        super().__init__(workspace)
        self.initial = workspace.table(
            PublishedTable, "params", initial.schema.toNullable()
        )
        self.initial.publish_once(initial)
        schema = f"name string, last_set {_CALL_TYPE}, last_reset {_CALL_TYPE}"
        self.latest = self._layered("calls", schema, _get_latest_calls)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        call_struct_sql = "struct(called_at, call_id, value)"
        return stream_df.where(
            "isnotnull(name) AND call_type IN ('SET', 'RESET')"
        ).selectExpr(
            "upper(name) AS name",
            f"IF(call_type = 'SET', {call_struct_sql}, NULL) AS last_set",
            f"IF(call_type = 'RESET', {call_struct_sql}, NULL) AS last_reset",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        latest_df = self.latest.read()
        remaining_df = delete_by_key(
            self.initial.read(), latest_df.where("isnotnull(last_reset)")
        )
        upserts_df = latest_df.where("last_set = greatest(last_set, last_reset)")
        return merge_upsert(remaining_df, upserts_df.select("name", "last_set.value"))


def _get_latest_calls(calls: DataFrame) -> DataFrame:
    agg_exprs = (F.max(column).alias(column) for column in ("last_set", "last_reset"))
    return calls.groupBy("name").agg(*agg_exprs)

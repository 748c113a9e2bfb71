"""Base classes and helpers for streaming jobs.

Spark replays a micro-batch if the query stops before the batch is committed. Every job therefore
applies batches idempotently, even after a partial write. No job sets a watermark, because events
must be processed however late they arrive. The state this requires is stored in layered tables.
Each batch recomputes and writes only the rows for the keys it contains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sliceload.plans.cleanup import FolderState, clean_up
from sliceload.sinks.layered import (
    LAYER,
    LayeredTable,
    LayerStore,
    MergeFunction,
    BatchKeyFilter,
)
from sliceload.storage import HadoopFileSystem
from sliceload.workspace import Workspace

_RUN_ID_BUCKET_SIZE = 4_096


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options: Any
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or any of its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


def build_run_id_filter(batch_df: DataFrame) -> BatchKeyFilter:
    """Build a key filter for the run IDs in a batch.

    Run IDs increase over time, so concurrently active runs fall into a few narrow ranges.
    """
    return BatchKeyFilter(batch_df, "run_id", f"run_id div {_RUN_ID_BUCKET_SIZE}")


class StreamJob(ABC):
    """Base class for jobs that incrementally update a workspace's tables from a stream.

    A workspace belongs to one job. Recreating that job on it resumes from the checkpoint.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", self.workspace.path("checkpoint"))
            .foreachBatch(self.apply)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class LayeredStreamJob(StreamJob):
    """A streaming job that writes each micro-batch to layered tables."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.tables: list[LayeredTable] = []
        fs = HadoopFileSystem(workspace.spark, workspace.folder)
        marker_path = workspace.path("layout.txt")
        job_type = type(self).__name__
        if not fs.exists(marker_path):
            fs.write_text(marker_path, job_type)
        elif (stored_job_type := fs.read_text(marker_path)) != job_type:
            raise ValueError(
                f"{workspace.folder} belongs to a {stored_job_type}, not to a {job_type}"
            )

    def remove_superseded(self) -> dict[str, FolderState]:
        """Run ``clean_up`` on layers superseded by compaction.

        Call this only when no older query is still running.
        """
        reports = (
            clean_up(layered_table.table, keep_replaced=False)
            for layered_table in self.tables
        )
        return {folder: state for report in reports for folder, state in report.items()}

    def _layered(
        self, name: str, schema: str, merge_fn: MergeFunction = lambda df: df.distinct()
    ) -> LayeredTable:
        table = LayeredTable(
            self.workspace.table(LayerStore, name, f"{schema}, {LAYER} int"), merge_fn
        )
        self.tables.append(table)
        return table

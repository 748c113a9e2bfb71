"""Persistent audit log of what each run planned and loaded."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sliceload.storage import (
    HadoopFileSystem,
    create_small_dataframe,
    generate_unique_token,
)

SUCCESS = "SUCCESS"
ERROR = "ERROR"

# Name of the note that stores a full-table copy's request parameters and plan.
REQUEST_NOTE = "request"

_SLICE_SCHEMA = """
    source_table string, target_table string, part_num int, status string, n_rows bigint,
    planned_weight bigint, refused_rows bigint, error_text string, attempt int, batch_id bigint,
    logged_at timestamp"""
_NOTE_SCHEMA = "note string, logged_at timestamp, content string"


@dataclass(frozen=True)
class SliceOutcome:
    """Result of loading one slice. An error with a null ``part_num`` is a run-level failure."""

    part_num: int | None
    status: str = SUCCESS
    n_rows: int = 0
    planned_weight: int | None = None
    refused_rows: int = 0
    error_text: str | None = None


class AuditLog:
    """Two append-only tables in one directory: slice outcomes and notes (named run metadata).

    Both are partitioned by run ID, so runs never write to the same directory and the cost of
    reading one run does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = HadoopFileSystem(spark, folder)

    def run(
        self, source_table: str, target_table: str, run_id: str | None = None
    ) -> RunAuditLog:
        """Start a run with a new ID, or resume the run with the given ``run_id``."""
        run_id = run_id or f"{datetime.now(UTC):%Y%m%d%H%M%S}-{generate_unique_token()}"
        return RunAuditLog(self, run_id, source_table, target_table)

    def slices(self, run_id: str | None = None) -> DataFrame:
        """Return the slice outcomes for one run, or for all runs by default."""
        return self._read("slices", "parquet", _SLICE_SCHEMA, run_id)

    def notes(self, run_id: str | None = None) -> DataFrame:
        """Return the notes for one run, or for all runs by default, with their content as JSON."""
        return self._read("notes", "json", _NOTE_SCHEMA, run_id)

    def recall(self, run_id: str, note: str) -> dict[str, Any] | None:
        """Return the content of a run's note, or None if it does not exist."""
        path = f"{self.path('notes', run_id)}/{note}.json"
        if not self.files.exists(path):
            return None
        return json.loads(self.files.read_text(path))["content"]

    def path(self, table: str, run_id: str | None = None) -> str:
        if run_id is None:
            return f"{self.folder}/{table}"
        if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_' and '-', not {run_id!r}"
            )
        return f"{self.folder}/{table}/run_id={run_id}"

    def _read(
        self, table: str, file_format: str, schema: str, run_id: str | None
    ) -> DataFrame:
        schema += ", run_id string"
        if not self.files.names(self.path(table, run_id)):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.load(
            self.path(table, run_id), file_format, schema, basePath=self.path(table)
        )


@dataclass(frozen=True)
class RunAuditLog:
    """Audit log scoped to a single run."""

    log: AuditLog
    run_id: str
    source: str
    target: str

    def record(
        self,
        outcomes: Iterable[SliceOutcome],
        attempt: int = 1,
        batch_id: int | None = None,
    ) -> None:
        """Append one row per slice, using a single file so the rows become visible atomically."""
        common_fields = {
            "source_table": self.source,
            "target_table": self.target,
            "attempt": attempt,
            "batch_id": batch_id,
            "logged_at": datetime.now(UTC),
        }
        if rows := [asdict(outcome) | common_fields for outcome in outcomes]:
            writer = (
                create_small_dataframe(self.log.spark, rows, _SLICE_SCHEMA)
                .coalesce(1)
                .write
            )
            writer.parquet(self.log.path("slices", self.run_id), mode="append")

    def slices(self) -> DataFrame:
        return self.log.slices(self.run_id)

    def note(self, note: str, **content: Any) -> None:
        """Store run metadata as a note. The note name must be unique within the run."""
        record = {
            "note": note,
            "logged_at": datetime.now(UTC).isoformat(),
            "content": content,
        }
        path = f"{self.log.path('notes', self.run_id)}/{note}.json"
        self.log.files.write_text(path, json.dumps(record) + "\n")

    def recall(self, note: str) -> dict[str, Any] | None:
        return self.log.recall(self.run_id, note)

    @contextmanager
    def recording_errors(
        self, part_num: int | None = None, attempt: int = 1
    ) -> Iterator[None]:
        """Record any exception raised in the block, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record([SliceOutcome(part_num, ERROR, error_text=str(error))], attempt)
            raise

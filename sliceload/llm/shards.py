"""Binary shard files written directly by Spark tasks and committed through a manifest.

Each task attempt writes to unique file names and returns them as rows. Spark keeps the output of
only one successful attempt per task, so the manifest lists each record's file exactly once.
Orphaned files from discarded attempts are never listed, and readers rely solely on the manifest.
"""

from __future__ import annotations

import io
import logging
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sliceload.storage import HadoopFileSystem, get_shared_root, generate_unique_token

logger = logging.getLogger(__name__)

_BUFFER_BYTES = 1 << 20


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique directory path under the shared storage root."""
    folder = f"{get_shared_root(spark)}/sliceload/{label}_{generate_unique_token()}"
    logger.info("%s are written to %s", label, folder)
    return folder


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create a shard directory and return its fully qualified URI. Fails if it has a manifest."""
    filesystem = HadoopFileSystem(spark, folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already has a manifest")
    filesystem.make_folder(folder)
    return filesystem.qualified(folder)


def commit_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    manifest_df.write.parquet(f"{folder}/manifest")
    return manifest_df.sparkSession.read.schema(manifest_df.schema).parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def new_shard_path(folder: str, shard_index: int, suffix: str) -> str:
    """Generate a unique shard path for this task. Paths sort by partition, then ``shard_index``."""
    partition_id = TaskContext.get().partitionId()
    return f"{folder}/part-{partition_id:08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(uri: str, buffer_bytes: int = _BUFFER_BYTES) -> io.BufferedReader:
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_bytes)

"""Storage shared by all executors, and file system operations that run outside Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Folders named and created by this process. Nothing outside them is ever deleted.
_OWNED_FOLDERS: set[str] = set()


def generate_unique_token() -> str:
    """Return a unique token that is safe to use in table names and paths."""
    return uuid.uuid4().hex[:16]


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sliceload-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. The folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = f"{get_shared_root(spark)}/sliceload/scratch_{generate_unique_token()}"
    rows.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def modified_at(self, path: str) -> datetime:
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def new_name(self, prefix: str) -> str:
        """Generate a unique path and register it as owned, so this process may delete it later."""
        _OWNED_FOLDERS.add(path := prefix + generate_unique_token())
        return path

    def remove_own(self, folder: str) -> bool:
        """Delete a folder only if it or its parent came from ``new_name`` in this process.

        Return whether the folder was deleted.
        """
        is_owned = (
            folder in _OWNED_FOLDERS or folder.rpartition("/")[0] in _OWNED_FOLDERS
        )
        return is_owned and self._system.delete(self._path(folder), True)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{generate_unique_token()}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

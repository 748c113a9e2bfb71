"""Convert legacy ARC web archives to WARC, deduplicating payloads.

Files are the unit of work and are streamed a record at a time. Payloads are never shuffled: a first
pass computes digests, Spark identifies the revisit records, and a second pass converts each file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from sliceload.llm.archive_formats import (
    ArcRecord,
    MalformedArchive,
    as_warc,
    read_arc,
    read_warc,
    sha1_base32,
    split_http,
    target_uri,
)
from sliceload.llm.batches import map_rows, iter_rows, get_shuffle_partitions
from sliceload.llm.shards import (
    commit_manifest,
    create_file,
    open_file,
    prepare_folder,
    new_shard_path,
)
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize


def read_arc_captures(files: DataFrame, salvage: bool = False) -> DataFrame:
    """Return one metadata row per capture in the ARC files listed in the ``path`` column.

    A malformed file fails the job. With ``salvage``, it is read up to the first parse error instead.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (path,) in iter_rows(batches):
            for record in _ArcFileReader(path, salvage):
                if record.is_capture:
                    http_head, payload = split_http(record.block)
                    metadata = (
                        record.record_id,
                        target_uri(record),
                        record.date,
                        http_head.decode("latin1"),
                    )
                    yield path, record.number, *metadata, len(payload), sha1_base32(
                        payload
                    )

    schema = """path string, record_no long, record_id string, url string, date string,
        http_head string, payload_bytes long, payload_digest string"""
    return map_rows(_repartition_paths(files), read_partition, schema)


def convert_arc_to_warc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
    compression_level: int = 1,
    salvage: bool = False,
) -> DataFrame:
    """Convert each ARC ``path`` to a WARC file, gzipped per record, and return the manifest.

    Among captures with an identical payload of at least ``min_revisit_bytes``, the first by
    ``precedence`` keeps the payload and the rest become revisit records. ``precedence`` is evaluated
    on the output of ``read_arc_captures``; nulls sort last and ties are broken by path and position.

    Every capture produces a record, including duplicates, and payloads may be empty or of any size.
    Null paths and other columns are ignored, paths are deduplicated, and empty input produces an
    empty manifest. Record ids are derived from the record's path, position and header line.

    A malformed file fails the job with its path. With ``salvage``, it is instead converted up to the
    first parse error, which is reported in the manifest's ``damage`` column (otherwise null).
    """
    spark = files.sparkSession
    folder = prepare_folder(spark, folder)
    rank = col(precedence) if isinstance(precedence, str) else precedence
    captures = (
        read_arc_captures(files, salvage).withColumn("rank", rank).drop("http_head")
    )
    captures = materialize(captures.where(col("payload_bytes") >= min_revisit_bytes))
    first_capture_expr = "min(struct(isnull(rank), rank, path, record_no, record_id, url, date)) AS first"
    digest_groups = captures.groupBy("payload_digest").agg(
        expr(first_capture_expr), count("*").alias("n")
    )
    capture_locations = captures.select("payload_digest", "path", "record_no")
    revisits = (
        salted_join(capture_locations, digest_groups.where("n > 1"), ["payload_digest"])
        .where("path <> first.path OR record_no <> first.record_no")
        .select("path", "record_no", "first.record_id", "first.url", "first.date")
    )
    work_items = _distinct_paths(files).unionByName(revisits, allowMissingColumns=True)

    def convert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_idx, (arc_path, rows) in enumerate(
            groupby(iter_rows(batches), lambda row: row[0])
        ):
            originals = {row[1]: row[2:] for row in rows if row[1] is not None}
            warc_path = new_shard_path(folder, shard_idx, ".warc.gz")
            n_records = 0
            reader = _ArcFileReader(arc_path, salvage)
            with create_file(warc_path) as stream:
                for record in reader:
                    warc_record = as_warc(record, originals.get(record.number))
                    stream.write(
                        zlib.compress(warc_record, compression_level, wbits=31)
                    )
                    n_records += 1
            yield warc_path, arc_path, n_records, len(originals), reader.damage

    items_by_path = work_items.repartition(
        get_shuffle_partitions(spark), "path"
    ).sortWithinPartitions("path")
    schema = (
        "path string, arc_path string, n_records long, n_revisits long, damage string"
    )
    return commit_manifest(map_rows(items_by_path, convert_partition, schema), folder)


def read_warc_records(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per record in the WARC files listed in the ``path`` column.

    ``stored_bytes`` and ``payload`` describe the record's own payload, which is empty for a revisit.
    ``payload_digest`` is computed from that payload, or read from the WARC header for a revisit.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        field_names = ("type", "record-id", "target-uri", "date", "refers-to")
        for (path,) in iter_rows(batches):
            with open_file(path) as stream:
                for fields, block in read_warc(stream, path):
                    http_head, payload = split_http(block)
                    if fields.get("warc-type") == "revisit":
                        digest = fields.get("warc-payload-digest", "").removeprefix(
                            "sha1:"
                        )
                    else:
                        digest = sha1_base32(payload)
                    metadata = *(
                        fields.get(f"warc-{name}") for name in field_names
                    ), http_head.decode("latin1")
                    yield *metadata, len(payload), digest, (
                        payload if with_payloads else None
                    )

    schema = """record_type string, record_id string, url string, date string, refers_to string,
        http_head string, stored_bytes long, payload_digest string, payload binary"""
    return map_rows(_repartition_paths(files), read_partition, schema)


def _distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").dropna().distinct()


def _repartition_paths(files: DataFrame) -> DataFrame:
    return _distinct_paths(files).repartition(
        get_shuffle_partitions(files.sparkSession)
    )


class _ArcFileReader:
    """Iterate over an ARC file's records. With ``salvage``, store any parse error in ``damage``.

    Storage errors always fail the task, since a retry may succeed.
    """

    def __init__(self, path: str, salvage: bool):
        self._path, self._salvage = path, salvage
        self.damage: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        with open_file(self._path) as stream:
            try:
                yield from read_arc(stream, self._path)
            except MalformedArchive as error:
                if not self._salvage:
                    raise
                self.damage = str(error)

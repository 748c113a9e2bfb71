"""Store token ids as length-delimited binary records, and read them in order or shuffled.

A ``.rec`` file is a sequence of frames, all little-endian::

    uint64 length, uint32 masked CRC-32 of the length, payload, uint32 masked CRC-32 of the payload
    payload: int64 doc_id, uint8 0 if the id is null, uint8 bytes per token (2 or 4), the tokens

Its ``.rec.idx`` file stores two int64 values per record: the byte offset and the token offset in
the file. The manifest lists each file's ``path``, ``n_records``, ``n_tokens`` and ``start``.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, groupby, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id, xxhash64

from sliceload.llm.batches import (
    select_id_and_text,
    map_rows,
    iter_rows,
    get_shuffle_partitions,
    iter_text_chunks,
)
from sliceload.llm.shards import (
    commit_manifest,
    create_file,
    open_file,
    prepare_folder,
    read_manifest,
    new_shard_path,
)
from sliceload.llm.tokenizing import TextEncoder
from sliceload.operators.ordered import prepare_ordered_rows, running_sum
from sliceload.storage import materialize

_PAYLOAD_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_FORMAT = "<qq"
_ENCODING_CHUNK_BYTES = 8 << 20


class CorruptRecordError(ValueError):
    """Raised when a frame or index is truncated or fails an integrity check."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(doc_id: int | None, tokens: np.ndarray) -> bytes:
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, tokens.itemsize
    )
    payload = header + tokens.data
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the frame at the current stream position and return its document id and tokens."""
    length = stream.read(8)
    if stream.read(4) != masked_checksum(length):
        raise CorruptRecordError("the length of a record is damaged")
    payload = stream.read(int.from_bytes(length, "little"))
    if stream.read(4) != masked_checksum(payload):
        raise CorruptRecordError("the payload of a record is damaged")
    doc_id, has_id, token_bytes = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    tokens = np.frombuffer(
        payload, f"<u{token_bytes}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, tokens


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    shard_bytes: int = 256 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one record per row, sorted by ascending id, and return the manifest.

    Each record contains the untruncated tokens followed by ``end_id``. Null and empty texts yield
    only ``end_id``. Ties on id are broken by text hash, duplicate rows are kept, and null ids sort
    first. Other columns are ignored. Empty input produces no shards.
    Texts are shuffled once, by range partitioning; token offsets are derived from per-shard totals.
    """
    spark = docs.sparkSession
    folder = prepare_folder(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers retain broadcast values across tasks, so the encoder's word cache is reused.
        encoder = tokenizer_bc.value.pop("encoder", None) or TextEncoder(
            tokenizer_bc.value["definition"]
        )
        sequences = _encode_sequences(batches, encoder, end_id)
        for shard_idx, first_sequence in enumerate(sequences):
            path = new_shard_path(folder, shard_idx, ".rec")
            yield path, *_write_shard(
                path, chain([first_sequence], sequences), shard_bytes
            )
        tokenizer_bc.value["encoder"] = encoder

    sort_cols = ["doc_id", "text_hash"]
    sorted_docs = (
        select_id_and_text(docs, id_col, text_col)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(get_shuffle_partitions(spark), *sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    shards = materialize(
        map_rows(
            sorted_docs, write_partition, "path string, n_records long, n_tokens long"
        )
    )
    shards = (
        prepare_ordered_rows(shards, ["path"]).add(end=running_sum("n_tokens")).rows
    )
    return commit_manifest(
        shards.withColumn("start", expr("end - n_tokens")).drop("end"), folder
    )


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    files_per_block: int = 128,
) -> DataFrame:
    """Read all records in a folder as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the record's global token offset, and ``token_ids`` is binary, with four
    little-endian bytes per id. Corrupt data raises an error.

    With a seed, files are randomly assigned to blocks of about ``files_per_block`` files, and the
    records of each block are returned in random order. Only index entries are shuffled. Each task
    keeps the files of its current block open and reads records by offset.
    """
    if files_per_block < 1:
        raise ValueError("files_per_block must be at least 1")
    shards = read_manifest(spark, folder).select("path", "start", "n_records")
    shards = shards.repartition(get_shuffle_partitions(spark))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    if shuffle_seed is None:
        return map_rows(shards, _scan_shards, schema)
    shuffle_key = xxhash64(lit(shuffle_seed), "start")
    n_blocks = max(math.ceil(shards.count() / files_per_block), 1)
    shards = shards.withColumn("block", pmod(shuffle_key, lit(n_blocks)))
    entries = map_rows(
        shards, _read_index_entries, "block long, path string, offset long, start long"
    )
    return map_rows(entries.orderBy("block", shuffle_key), _fetch_records, schema)


def _encode_sequences(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    dtype = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
    for batch in iter_text_chunks(batches, _ENCODING_CHUNK_BYTES):
        tokens, offsets = encoder.encode(batch["text"])
        tokens = np.insert(tokens.astype(dtype), offsets[1:], end_id)
        spans = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), spans, strict=True
        ):
            yield doc_id, tokens[start:end]


def _write_shard(
    path: str, sequences: Iterable[tuple], max_bytes: int
) -> tuple[int, int]:
    """Write sequences until the shard reaches ``max_bytes``; return its record and token counts."""
    n_records = n_tokens = offset = 0
    with create_file(path) as record_file, create_file(f"{path}.idx") as index_file:
        for doc_id, tokens in sequences:
            index_file.write(struct.pack(_INDEX_ENTRY_FORMAT, offset, n_tokens))
            offset += record_file.write(frame(doc_id, tokens))
            n_records, n_tokens = n_records + 1, n_tokens + len(tokens)
            if offset >= max_bytes:
                break
    return n_records, n_tokens


def _read_record_row(
    stream: BinaryIO, start: int
) -> tuple[int | None, int, int, bytes]:
    doc_id, tokens = read_frame(stream)
    return doc_id, start, len(tokens), tokens.astype("<u4").tobytes()


def _scan_shards(shards: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for path, start, n_records in iter_rows(shards):
        with open_file(path) as stream:
            for _ in range(n_records):
                yield (row := _read_record_row(stream, start))
                start += row[2]


def _read_index_entries(shards: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for path, start, n_records, block in iter_rows(shards):
        with open_file(f"{path}.idx") as stream:
            index_bytes = stream.read()
        if len(index_bytes) != n_records * struct.calcsize(_INDEX_ENTRY_FORMAT):
            raise CorruptRecordError(
                f"the index of {path} does not have {n_records} entries"
            )
        for offset, token_offset in struct.iter_unpack(
            _INDEX_ENTRY_FORMAT, index_bytes
        ):
            yield block, path, offset, start + token_offset


def _fetch_records(entries: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for _, block_entries in groupby(iter_rows(entries), lambda entry: entry[0]):
        with ExitStack() as stack:
            streams = {}
            for _, path, offset, start in block_entries:
                if path not in streams:
                    streams[path] = stack.enter_context(
                        open_file(path, buffer_bytes=8192)
                    )
                streams[path].seek(offset)
                yield _read_record_row(streams[path], start)

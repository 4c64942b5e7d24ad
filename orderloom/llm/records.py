"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory with the following files. All numbers are little-endian.

    part-NNNNN.rec   one record per document:
                         uint64  payload length
                         uint32  masked CRC-32 of the length
                         payload: uint8 (1 if doc_id is not null), int64 doc_id, the token ids
                         uint32  masked CRC-32 of the payload
    part-NNNNN.idx   per record, uint64 byte offset and uint64 token offset within the .rec file
    manifest.json    the token id dtype, and the ordered parts with their record and token counts

Checksums are masked by rotating them and adding a constant, since the CRC of data that embeds its
own CRC is weak. The manifest is written last, so a directory without one is incomplete.
"""

from __future__ import annotations

import json
import struct
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import slice_by_weight
from orderloom.llm.corpus import doc_id, text_bytes
from orderloom.llm.tokens import Vocabulary, ids_crc32
from orderloom.shipping import ship_package
from orderloom.sources.files import Folder, resolve_arrow_path

MANIFEST_FILE = "manifest.json"

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_DOCUMENT_STRUCT = struct.Struct("<?q")
_HEADER_BYTES = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("start", "<i8")])
# The same checksum masking constant that LevelDB and TFRecord use.
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 1 << 22

_LOCATIONS_SCHEMA = "part string, offset long, size long, start long"
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when stored data fails length or checksum validation."""


class Part(NamedTuple):
    """Manifest entry for one pair of .rec and .idx files."""

    name: str
    records: int
    tokens: int
    size: int


def write_records(
    documents: DataFrame, vocabulary: Vocabulary, path: str
) -> list[Part]:
    """Tokenize all rows and write them in ascending `doc_id` order to the new directory `path`.

    Each range partition is streamed to one part, so the session's shuffle settings determine the
    part size. Null or empty text is stored as just the end token. Null ids sort first, ties on id
    are broken by a hash of the text, and duplicate rows are preserved. Empty input produces a
    manifest with no parts. Other columns are not written.
    """
    ship_package(documents.sparkSession)
    folder = Folder(documents.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    root = folder.absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            part_name = f"part-{TaskContext.get().partitionId():05d}"
            part = _write_part(
                root,
                part_name,
                vocabulary.encode_batches(chain([first_batch], batches)),
            )
            yield pa.RecordBatch.from_pylist([part._asdict()])

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts_df = documents.select(doc_id(), text_bytes().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts_df = sorted_df.mapInArrow(
        write_partition, "name string, records long, tokens long, size long"
    )
    parts = sorted(
        map(Part._make, parts_df.collect()),
        key=lambda part: (len(part.name), part.name),
    )
    manifest = {
        "id_type": vocabulary.id_type.str,
        "parts": [part._asdict() for part in parts],
    }
    folder.publish(MANIFEST_FILE, json.dumps(manifest))
    return parts


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32`, `ids`.

    Records are located through the index, and both checksums are verified for each one. By default
    they keep their stored order within a part. With `shuffle_seed`, they are returned in a seeded
    random order across all parts. Only index entries are shuffled, never the token ids.
    """
    ship_package(spark)
    folder = Folder(spark, path)
    if (manifest_json := folder.read(MANIFEST_FILE)) is None:
        raise FileNotFoundError(f"{path} holds no complete data set")
    root = folder.absolute()
    manifest = json.loads(manifest_json)
    id_type = np.dtype(manifest["id_type"])
    parts = [Part(**part) for part in manifest["parts"]]
    token_offsets = accumulate((part.tokens for part in parts), initial=0)
    parts_broadcast = spark.sparkContext.broadcast(list(zip(parts, token_offsets)))

    def read_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _read_index(root, *parts_broadcast.value[i])
                for i in batch["id"].to_pylist()
            )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(batch["size"].to_numpy(), _BUFFER_BYTES):
                yield _fetch_records(root, batch[row_slice], id_type)

    part_ids_df = spark.range(0, len(parts), numPartitions=max(len(parts), 1))
    if shuffle_seed is None:
        return part_ids_df.mapInArrow(
            lambda batches: fetch_records(read_locations(batches)), _RECORDS_SCHEMA
        )
    sort_keys = [F.xxhash64(F.lit(shuffle_seed), "start"), "start"]
    return (
        part_ids_df.mapInArrow(read_locations, _LOCATIONS_SCHEMA)
        .orderBy(sort_keys)
        .mapInArrow(fetch_records, _RECORDS_SCHEMA)
    )


def masked_crc32(data: bytes) -> int:
    """Return the CRC-32 of `data`, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def encode_record(payload: bytes) -> bytes:
    """Encode `payload` as a length-prefixed record with checksums."""
    length = _LENGTH_STRUCT.pack(len(payload))
    length_crc, payload_crc = (
        _CHECKSUM_STRUCT.pack(masked_crc32(data)) for data in (length, payload)
    )
    return b"".join([length, length_crc, payload, payload_crc])


def decode_record(record: bytes) -> bytes:
    """Validate the length and checksums of a complete record and return its payload."""
    payload = record[_HEADER_BYTES : -_CHECKSUM_STRUCT.size]
    if encode_record(payload) != record:
        raise CorruptRecordError("a record does not match its length or checksums")
    return payload


def _write_part(root: str, part_name: str, batches: Iterator[pa.RecordBatch]) -> Part:
    index = array("q")
    total_bytes = 0
    total_tokens = 0
    with _atomic_write(f"{root}/{part_name}.rec") as stream:
        for batch in batches:
            for document_id, n_tokens, token_ids in zip(
                *batch.to_pydict().values(), strict=True
            ):
                record = encode_record(
                    _DOCUMENT_STRUCT.pack(document_id is not None, document_id or 0)
                    + token_ids
                )
                stream.write(record)
                index.extend((total_bytes, total_tokens))
                total_bytes, total_tokens = (
                    total_bytes + len(record),
                    total_tokens + n_tokens,
                )
    with _atomic_write(f"{root}/{part_name}.idx") as stream:
        stream.write(np.asarray(index, "<i8").tobytes())
    return Part(part_name, len(index) // 2, total_tokens, total_bytes)


def _read_index(root: str, part: Part, token_offset: int) -> pa.RecordBatch:
    """Read a part's record locations. `token_offset` is the token count of all earlier parts."""
    with _open_input_file(f"{root}/{part.name}.idx") as file:
        content = file.read()
    if len(content) != part.records * _INDEX_ENTRY_DTYPE.itemsize:
        raise CorruptRecordError(f"the index of {part.name} has the wrong size")
    index = np.frombuffer(content, _INDEX_ENTRY_DTYPE)
    return pa.record_batch(
        {
            "part": pa.repeat(part.name, len(index)),
            "offset": index["offset"],
            "size": np.diff(index["offset"], append=part.size),
            "start": index["start"] + token_offset,
        }
    )


def _fetch_records(
    root: str, locations: pa.RecordBatch, id_type: np.dtype
) -> pa.RecordBatch:
    """Read the records at `locations`, preserving their order and opening each file once."""
    payloads = [b""] * len(locations)
    for part_name, part_locations in locations.to_pandas().groupby("part"):
        with _open_input_file(f"{root}/{part_name}.rec") as file:
            for row_index, offset, size in part_locations[
                ["offset", "size"]
            ].itertuples():
                try:
                    payloads[row_index] = decode_record(file.read_at(size, offset))
                except (CorruptRecordError, OSError) as error:
                    error.add_note(f"at byte {offset} of {root}/{part_name}.rec")
                    raise
    headers = [_DOCUMENT_STRUCT.unpack_from(payload) for payload in payloads]
    token_buffers = [payload[_DOCUMENT_STRUCT.size :] for payload in payloads]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document_id if has_id else None for has_id, document_id in headers],
                pa.int64(),
            ),
            "start": locations["start"],
            "n_tokens": [len(buffer) // id_type.itemsize for buffer in token_buffers],
            "ids_crc32": [
                ids_crc32(np.frombuffer(buffer, id_type)) for buffer in token_buffers
            ],
            "ids": token_buffers,
        }
    )


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success. All task attempts write the same bytes."""
    filesystem, path = resolve_arrow_path(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)

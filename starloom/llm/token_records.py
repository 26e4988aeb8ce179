"""Token ids of a corpus in length-delimited binary files with an offset index.

A file is a run of frames: the payload's length (8 bytes), a masked checksum of
those 8 bytes, the payload, a masked checksum of the payload.  The payload is a
header (document id, whether it is missing, bytes per token) and the ids,
little-endian, in two bytes each if the vocabulary allows.  A reader can
therefore check every record, and a file cut short shows at its last frame.

The index is a Parquet table beside the files: one row per record with its
file, byte offset and length.  Training jobs shuffle the index, not the data,
and fetch records by offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import new_file, open_file
from starloom.llm.tokens import default_vocabulary, segment_encoder
from starloom.session import fresh_dir

_LENGTH = struct.Struct("<Q")
_CHECK = struct.Struct("<I")
_HEADER = struct.Struct("<qBB")
FRAME_BYTES = _LENGTH.size + 2 * _CHECK.size
_READ_AHEAD = 8 << 20

INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, tokens_before bigint"
)


class CorruptRecord(ValueError):
    """A frame whose length or payload does not match its checksum."""


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of stored checksums stay distinct."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record; ``ids`` is an array of two- or four-byte unsigned integers."""
    payload = _HEADER.pack(doc_id or 0, doc_id is None, ids.dtype.itemsize) + ids.tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _CHECK.pack(masked_checksum(length)), payload, _CHECK.pack(masked_checksum(payload)))
    )


def unframe(data: bytes, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The document id and ids of the frame at ``at``, and where the next one starts."""
    head = data[at : at + _LENGTH.size]
    body = at + _LENGTH.size + _CHECK.size
    if len(data) < body or _CHECK.unpack_from(data, at + _LENGTH.size)[0] != masked_checksum(head):
        raise CorruptRecord(f"damaged length at byte {at}")
    end = body + _LENGTH.unpack(head)[0]
    payload = data[body:end]
    if len(data) < end + _CHECK.size or _CHECK.unpack_from(data, end)[0] != masked_checksum(payload):
        raise CorruptRecord(f"damaged payload at byte {at}")
    doc_id, missing, width = _HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=_HEADER.size)
    return (None if missing else doc_id), ids, end + _CHECK.size


def write_token_records(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode ``docs`` and write them in ascending id order; returns the index.

    Rows are range-partitioned by id, so each task writes one file and the
    files follow each other.  ``end_id`` closes every document; a null or empty
    text is that id alone.  Null ids come first; rows that share an id are
    adjacent, in no fixed order.  Other columns are ignored.  The index is
    written to ``<folder>/index``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = segment_encoder(vocabulary)
        kind = "<u2" if encoder.size <= 1 << 16 else "<u4"
        out = None
        offset = before = 0
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    name, out = new_file(f"{folder}/data", ".records")
                rows = []
                doc_ids = batch.column(0).to_pylist()
                for at in range(0, len(doc_ids), 256):
                    texts = batch.column(1).slice(at, 256).to_pylist()
                    for doc_id, encoded in zip(doc_ids[at : at + 256], encoder.encode(texts)):
                        ids = np.append(np.frombuffer(encoded, dtype="<u4"), end_id).astype(kind)
                        record = frame(doc_id, ids)
                        out.write(record)
                        rows.append((doc_id, name, offset, len(record), len(ids), before))
                        offset += len(record)
                        before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*rows), _INDEX_TYPES)], names=_INDEX_NAMES
                )
        finally:
            if out is not None:
                out.close()

    (
        docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, INDEX_SCHEMA)
        .write.parquet(f"{folder}/index")
    )
    return read_index(docs.sparkSession, folder)


_INDEX_NAMES = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
_INDEX_TYPES = [pa.string() if name == "file" else pa.int64() for name in _INDEX_NAMES]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: where it lies and how many tokens precede it in its file."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, digest: bool = False) -> DataFrame:
    """Fetch the records that the index rows name, checking every frame.

    Index rows may come in any order and may be a subset.  Rows that follow
    each other in a file are read in one request.  Returns ``file``,
    ``tokens_before``, ``doc_id``, ``n_tokens`` as found in the file, and
    ``ids`` (four bytes each) or, with ``digest``, the CRC-32 of those bytes.
    """
    value = ("ids_crc32", pa.int64(), "bigint") if digest else ("ids", pa.binary(), "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = name = None
        for batch in batches:
            rows = batch.to_pydict()
            total = batch.num_rows
            at = 0
            while at < total:
                end, start = at + 1, rows["offset"][at]
                stop = start + rows["length"][at]
                while (
                    end < total
                    and rows["file"][end] == rows["file"][at]
                    and rows["offset"][end] == stop
                    and stop - start < _READ_AHEAD
                ):
                    stop += rows["length"][end]
                    end += 1
                if name != rows["file"][at]:
                    if source is not None:
                        source.close()
                    name = rows["file"][at]
                    source = open_file(f"{folder}/data", name)
                data = source.read_at(stop - start, start)
                found, place = [], 0
                while place < len(data):
                    doc_id, ids, place = unframe(data, place)
                    stored = ids.astype("<u4").tobytes()
                    found.append((doc_id, len(ids), zlib.crc32(stored) if digest else stored))
                doc_ids, counts, values = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows["file"][at:end], pa.string()),
                        pa.array(rows["tokens_before"][at:end], pa.int64()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(values, value[1]),
                    ],
                    names=["file", "tokens_before", "doc_id", "n_tokens", value[0]],
                )
                at = end
        if source is not None:
            source.close()

    return index.select("file", "offset", "length", "tokens_before").mapInArrow(
        read, f"file string, tokens_before bigint, doc_id bigint, n_tokens bigint, {value[0]} {value[2]}"
    )


def file_starts(index: DataFrame) -> DataFrame:
    """Tokens before each file in the corpus order; one row per file."""
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens")
    )
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return files.select(
        "file", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start")
    )


def corpus_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and report each one.

    Per document: ``start`` (ids of all documents before it), ``n_tokens`` with
    the closing id, and the CRC-32 of its ids.
    """
    folder = fresh_dir(spark, "token-records")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = write_token_records(docs, folder, default_vocabulary("byte_bpe_50k.json"), end_id=0)
    return (
        read_records(index, folder, digest=True)
        .join(file_starts(index), "file")
        .select("doc_id", (F.col("file_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")
    )

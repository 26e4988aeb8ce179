"""Web archives (WARC 1.1): one gzip member per record, written and read in parallel.

The writer stores each distinct payload once and lets later captures refer to
it.  The reader splits archives at any byte: a task looks for the first gzip
header in its range, checks that a WARC record starts there, and then owns every
record that starts inside the range.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import new_file, open_file
from starloom.session import fresh_dir
from starloom.sources.files import file_manifest

#: Shorter payloads are always stored, as a reference would not save space.
LEAST_SHARED_BYTES = 100
SPLIT_BYTES = 16 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20
_GZIP = 31

RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None, date: str
) -> bytes:
    """One compressed record; a revisit carries the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        fields += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_urn(refers_to)}"]
    packer = zlib.compressobj(level=4, wbits=_GZIP)
    return packer.compress("\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Fields (names in lower case), HTTP header and payload of a decompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def _with_references(pages: DataFrame) -> DataFrame:
    """Add to each page the page that holds its payload, if another one does.

    A page is matched by its id and payload together, as an id may come with
    several payloads of which only some are stored elsewhere.
    """
    spark = pages.sparkSession
    path = fresh_dir(spark, "page-digests")
    payload = F.coalesce("html", F.lit(""))
    marked = pages.withColumn("digest", F.sha2(payload, 256))
    marked.select("page_id", F.octet_length(payload).alias("length"), "digest").write.parquet(path)
    hashed = spark.read.schema("page_id bigint, length int, digest string").parquet(path)
    shared = hashed.where(F.col("length") >= LEAST_SHARED_BYTES)
    groups = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    revisits = (
        shared.join(groups.where("copies > 1"), "digest")
        .where("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    return marked.join(revisits, ["page_id", "digest"], "left")


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page under ``<folder>/data``; returns files and record counts.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id stores it and the others are revisits.  A null payload is empty.
    A null id or url is left out of its record, and such a page always stores
    its payload.  Rows that repeat an id are written each; where their payloads
    differ, a revisit's digest tells which one it means.  Each task writes a file of its own; ``<folder>/files`` lists those of finished tasks.
    """
    rows = pages.select(
        pages[id_col].cast("bigint").alias("page_id"),
        pages[url_col].cast("string").alias("url"),
        pages[payload_col].cast("string").alias("html"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count, size = None, 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns)):
                if out is None:
                    name, out = new_file(f"{folder}/data", ".warc.gz")
                payload, refers_to = (html.as_py() or "").encode(), refers_to.as_py()
                record = warc_record(
                    page_id.as_py(),
                    url.as_py(),
                    b"" if refers_to is not None else payload,
                    hashlib.sha256(payload).hexdigest(),
                    len(payload),
                    refers_to,
                    date,
                )
                out.write(record)
                count, size = count + 1, size + len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count], "length": [size]})

    spark = pages.sparkSession
    schema = "name string, records bigint, length bigint"
    (
        _with_references(rows)
        .select("page_id", "url", "html", "refers_to")
        .mapInArrow(write, schema)
        .write.parquet(f"{folder}/files")
    )
    return spark.read.schema(schema).parquet(f"{folder}/files")


class _Range:
    """Forward reader over one file that remembers where it is."""

    def __init__(self, source, at: int):
        self.source, self.size, self.at, self.data = source, source.size(), at, b""

    def more(self) -> bool:
        """Fetch another block behind the held bytes."""
        start = self.at + len(self.data)
        self.data += self.source.read_at(min(_BLOCK, self.size - start), start) if start < self.size else b""
        return self.at + len(self.data) > start

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]


def _member(view: _Range) -> bytes | None:
    """Decompress the WARC record at the current place and step over it; None if there is none."""
    unpack, parts, used = zlib.decompressobj(_GZIP), [], 0
    while not unpack.eof:
        if used == len(view.data) and not view.more():
            return None
        try:
            parts.append(unpack.decompress(view.data[used:]))
        except zlib.error:
            return None
        used = len(view.data) - len(unpack.unused_data)
        begin = parts[0][:5] if len(parts[0]) >= 5 else b"".join(parts)[:5]
        if begin != b"WARC/"[: len(begin)]:
            return None
    view.skip(used)
    return b"".join(parts)


def records_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that begin at ``start`` or later, but before ``end``."""
    view = _Range(source, start)
    while view.at < end:
        if len(view.data) < len(_MAGIC) and not view.more() and len(view.data) < len(_MAGIC):
            return
        if view.data.startswith(_MAGIC) and (record := _member(view)) is not None:
            yield record
            continue
        found = view.data.find(_MAGIC, 1)
        view.skip(found if found > 0 else max(1, len(view.data) - len(_MAGIC) + 1))


def read_archive(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read records from the archives listed in ``files`` (``name``, ``length``).

    Returns the page, the size and SHA-256 of its payload, the record type and,
    for revisits, the page that stores the payload.  A stored payload that does
    not match its digest fails the job.
    """
    ranges = files.select(
        "name", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start")
    ).where("start >= 0")
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with open_file(f"{folder}/data", name) as source:
                    for data in records_in_range(source, start, start + split_bytes):
                        fields, http, payload = parse_record(data)
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        refers_to = _page_of(fields.get("warc-refers-to"))
                        if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload in {name}, record {fields['warc-record-id']}")
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        rows.append((_page_of(fields["warc-record-id"]), length, digest, fields["warc-type"], refers_to))
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return ranges.repartition(tasks, "name", "start").mapInArrow(read, RECORD_SCHEMA)


def _page_of(urn: str | None) -> int | None:
    """The page id in a record id."""
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Name and length of every archive under ``<folder>/data``, for archives without a file table."""
    found = file_manifest(spark, f"{folder}/data")
    return found.select(F.element_at(F.split("path", "/"), -1).alias("name"), "length")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back."""
    folder = fresh_dir(spark, "web-archive")
    files = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(files, folder)

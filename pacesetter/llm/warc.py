"""WARC archives with one gzip member per record: a writer that deduplicates payloads, and a splittable reader.

Gzip has no index, so Spark would read a whole archive in one task. Here each task gets a byte range, scans it for
the gzip magic bytes, validates a candidate by decoding its WARC header, and reads the records that start in its range.
Tasks access the files through PyArrow, so the folder may be on a shared disk, in HDFS or in an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pacesetter.llm.columns import byte_size, null_to_empty
from pacesetter.llm.tables import join_decisions
from pacesetter.operators.skew import salted_join
from pacesetter.sources.archive import resolve_arrow_path
from pacesetter.storage.folder import Folder
from pacesetter.storage.scratch import materialize

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20

# Maximum size of a deflate stored block, and so of a gzip file that can appear verbatim inside a compressed payload.
_STORED_BYTES = 65_535

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive contains anything other than complete, valid records."""


class Member(NamedTuple):
    """A WARC record with the start and end offsets of its gzip member."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: dt.datetime,
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> None:
    """Write a record for each page (`page_id`, `url`, `html`) into `.warc.gz` files in a new folder.

    Among pages with identical payloads, the one with the largest id is written as a response and the rest as revisit
    records. Files are renamed into place once complete, so failed or retried tasks are safe. `_SUCCESS` is written last.

    A null html becomes an empty payload, and a null url is omitted. Whitespace and control characters in a url are
    percent-encoded. A page without an id is always a response, and duplicate rows produce duplicate records. Empty
    input produces no archives, and extra columns are ignored.

    Args:
        fetched_at: the `WARC-Date` of every record.
        min_revisit_bytes: payloads smaller than this are never deduplicated.
        level: the gzip compression level, from 1 (fastest) to 9 (smallest).
    """
    folder = Folder(pages.sparkSession, path)
    if folder.glob("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    fs, root = resolve_arrow_path(folder)
    date = fetched_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
        tmp_path = f"{root}/.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                for page in zip(*batch.columns):
                    record = _render_record(*(value.as_py() for value in page), date)
                    stream.write(zlib.compress(record, level, _GZIP_WBITS))
        fs.move(tmp_path, f"{root}/{name}")
        yield pa.record_batch({"file": [name]})

    _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file STRING"
    ).write.mode("append").save(format="noop")
    folder.write_text("_SUCCESS", "")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read every record of a folder's `.warc.gz` files exactly once, with one task per `split_bytes` of a file.

    Each row has the record's `file`, the `offset` and `length` of its gzip member, its `record_type`, `record_id`,
    `url` and `date`, and its `payload` without the HTTP headers. `payload_bytes` and `payload_digest` (base32 SHA-1)
    are computed from the payload. A revisit record has no payload and reports the values of the response that it
    `refers_to`. `refers_to` and `page_id` are null in archives from other writers.

    A folder without archives yields no rows. Corrupt or truncated records raise `CorruptArchiveError` and are never
    skipped.
    """
    fs, root = resolve_arrow_path(Folder(spark, path))
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.where(Folder(spark, path).directly_holds(col("path"))).select(
        "_metadata.file_name", "length"
    )
    split_starts = explode(
        sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    )
    splits = materialize(files.select("*", split_starts), "splits")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_name, size, start in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            name = unquote(encoded_name)
            records = []
            buffered_bytes = 0
            with fs.open_input_file(f"{root}/{name}") as file:
                for member in RangeReader(file, name, size).members(
                    start, start + split_bytes
                ):
                    records.append(_member_to_row(name, member))
                    buffered_bytes += len(member.block) + member.end - member.offset
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), *splits.columns
    )
    return partitioned_splits.mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


class RangeReader:
    """Finds and decodes the gzip members of one archive, starting from any byte offset."""

    def __init__(self, file: BinaryIO, name: str, size: int):
        self.file, self.name, self.size = file, name, size
        self._buffer, self._buffered_from = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members that start in a byte range. The last one may extend past `end`."""
        end = min(end, self.size)
        offset = (
            next(
                (pos for pos in self._magic(start, end) if self._is_boundary(pos)), None
            )
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := self._decode(offset)):
            yield member
            offset = member.end
        # The next split would silently skip corrupt data at its start, so validate that boundary here.
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"{self.name} is damaged at or shortly after byte {offset}"
            )

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            chunk = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid members run from `offset` to EOF, or further than members embedded in a payload could."""
        min_end = min(offset + _STORED_BYTES + 1, self.size)
        while offset < min_end and (member := self._decode(offset)):
            offset = member.end
        return offset >= min_end

    def _decode(self, offset: int) -> Member | None:
        """Decode the record at `offset`, or return None if its gzip checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _READ_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = _parse_int(headers.get("content-length"))
        if length is None or body[length:] != _BLANK_LINE:
            return None
        return Member(offset, end, headers, body[:length])

    def _read(self, offset: int, length: int) -> bytes:
        buffered_to = self._buffered_from + len(self._buffer)
        if (
            offset < self._buffered_from
            or min(offset + length, self.size) > buffered_to
        ):
            self.file.seek(offset)
            self._buffer, self._buffered_from = (
                self.file.read(max(length, _BUFFER_BYTES)),
                offset,
            )
        return self._buffer[
            offset - self._buffered_from : offset - self._buffered_from + length
        ]


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id of the `original` page to each duplicate. Only digests are grouped, to avoid skew from payloads."""
    pages = pages.select(
        col("page_id").cast("bigint"), "url", null_to_empty("html").alias("html")
    )
    join_keys = {"page_id": col("page_id"), "digest": unhex(sha2("html", 256))}
    eligible = pages.where(
        isnotnull("page_id") & (byte_size("html") >= min_revisit_bytes)
    )
    digests = materialize(eligible.withColumns(join_keys).select(*join_keys), "digests")
    originals = digests.groupBy("digest").agg(
        expr("max(page_id) AS original"), expr("count(*) AS copies")
    )
    revisits = salted_join(digests, originals.where("copies > 1"), ["digest"]).where(
        "page_id < original"
    )
    joined = join_decisions(
        pages, join_keys, revisits.select(*join_keys, "original").distinct()
    )
    return joined.selectExpr(
        "page_id", "row.url", "binary(row.html) AS payload", "original"
    )


def _render_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id is not None
    digest = _sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _render_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    record_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {digest}").urn
        if page_id is None
        else f"urn:page:{page_id}"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{original_id}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _render_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _member_to_row(file: str, member: Member) -> dict:
    headers = member.headers
    http_headers = b""
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        size = _parse_int(_parse_headers(http_headers).get("content-length"))
        payload = None
        digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size, digest = len(payload), _sha1(payload)
    return {
        "file": file,
        "offset": member.offset,
        "length": member.end - member.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": _parse_page_id(headers.get("warc-record-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": _parse_page_id(headers.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _render_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the start line into a dict keyed by lowercase name, unfolding continuation lines."""
    _, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None


def _parse_page_id(record_id: str | None) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return match and int(match[1])

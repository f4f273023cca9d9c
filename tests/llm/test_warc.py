"""Tests for reading and writing WARC files. The archives are synthetic, and some are deliberately corrupted."""

import base64
import datetime as dt
import gzip
import hashlib
import io
import random

import pytest

from pacesetter.llm import warc
from pacesetter.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_rows
from tests.interruptions import fail_first_task_attempts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.samples import make_df

FETCHED_AT = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "my archives")


def pages(rows):
    return with_clashing_columns(make_df(SCHEMAS["pages"], list(rows)))


def member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_ranges(content: bytes, split_bytes: int) -> list[bytes]:
    reader = warc.RangeReader(io.BytesIO(content), "test", len(content))
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in reader.members(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [97, 1_000, 70_001, 10**9])
def test_each_record_is_read_once_despite_gzip_magic_and_nested_archives(split):
    random_bytes = random.Random(0).randbytes
    payloads = [
        random_bytes(50),
        warc.GZIP_MAGIC * 40,
        member(b"inner") * 3,
        b"",
        gzip.compress(b"text"),
        random_bytes(80_000),
        b"x",
    ]
    assert (
        read_in_ranges(
            b"".join(member(payload, level=0) for payload in payloads), split
        )
        == payloads
    )


def test_ranges_may_end_at_any_byte():
    payloads = [b"one", b"two", b"three"]
    content = b"".join(map(member, payloads))
    assert all(
        read_in_ranges(content, split_bytes) == payloads
        for split_bytes in range(1, len(content) + 2)
    )


@pytest.mark.parametrize("damage", ["cut off", "flipped byte", "stray bytes"])
def test_corrupt_archive_raises_regardless_of_split_size(damage):
    valid = member(b"payload")
    flipped = valid[:30] + bytes([valid[30] ^ 1]) + valid[31:]
    corrupt_tail = {
        "cut off": valid[:-5],
        "flipped byte": flipped + valid,
        "stray bytes": b"??" + valid,
    }[damage]
    for split_bytes in range(1, 300, 7):
        with pytest.raises(warc.CorruptArchiveError):
            read_in_ranges(valid * 2 + corrupt_tail, split_bytes)


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_with_deduplicated_payloads(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 50_000),
        *["copy"] * 20,
        *map(str, range(20)),
    ]
    warc.write_archives(
        pages(
            (page_id, f"//a.example/{page_id}", text)
            for page_id, text in enumerate(texts)
        ),
        folder,
        FETCHED_AT,
    )

    payloads = [(text or "").encode() for text in texts]
    expected = []
    for page_id, payload in enumerate(payloads):
        canonical_id = max(
            other_id
            for other_id, other_payload in enumerate(payloads)
            if other_payload == payload
        )
        stored_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *stored_fields,
            )
        )
    records = warc.read_archives(spark, folder, split_bytes=10_000)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(records.select(columns), expected)


def test_handles_edge_case_rows_and_skips_deduplication_of_small_payloads(
    spark, folder
):
    rows = [
        (1, "a b\r\nWARC-Type: x", "ab"),
        (2, None, "ab"),
        (None, "n", "long"),
        (-3, "r", "long"),
        (4, "o", "long"),
    ]
    warc.write_archives(
        pages([*rows, rows[3]]), folder, FETCHED_AT, min_revisit_bytes=3
    )
    responses = [
        (1, "a%20b%0D%0AWARC-Type:%20x", None),
        (2, None, None),
        (None, "n", None),
        (4, "o", None),
    ]
    actual = warc.read_archives(spark, folder).select("page_id", "url", "refers_to")
    assert_same_rows(actual, responses + [(-3, "r", 4)] * 2)


def test_task_retry_writes_each_record_once_to_standard_gzip_file(
    spark, tmp_path, folder
):
    warc.write_archives(
        fail_first_task_attempts(pages([(1, "u", "<p>")]).coalesce(1)),
        folder,
        FETCHED_AT,
    )
    (archive_path,) = tmp_path.rglob("*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"\r\n\r\n<p>\r\n\r\n")
    assert collect_rows(
        warc.read_archives(spark, folder).select("page_id", "date")
    ) == [(1, "2024-05-01T00:00:00Z")]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages([]), folder, FETCHED_AT)


def test_empty_input_writes_no_records(spark, folder):
    warc.write_archives(pages([]), folder, FETCHED_AT)
    assert collect_rows(warc.read_archives(spark, folder)) == []

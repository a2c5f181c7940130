"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import re
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklane.errors import UnsafeOutputError
from stocklane.llm.queries import archived_pages
from stocklane.llm.warc.archives import read_archives, salvage_archives, write_archives
from stocklane.llm.warc.records import format_record, sha1_base32
from stocklane.llm.warc.salvage import scan_archive
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    data = format_record(
        fields, generate_text(number, 40).encode() if block is None else block
    )
    return gzip.compress(data, mtime=0) if compress else data


def scan(data: bytes, **options) -> list[int | str]:
    """Assert that the scanned segments cover the archive, then return each record's number or each gap's error."""
    segments = list(scan_archive(io.BytesIO(data), **options))
    ranges = list(
        dict.fromkeys(
            (segment.offset, segment.offset + segment.length) for segment in segments
        )
    )
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ]
    numbers_by_id = {f"<urn:test:{number}>": number for number in range(9)}
    return [
        segment.problem or numbers_by_id.get(segment.record.fields["warc-record-id"])
        for segment in segments
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (record(1, False)[:-30], "wrong length"),
        (record(1, False)[:45], "broken header"),
        (record(1, False).replace(b"Length: ", b"Length: 9"), "wrong length"),
        (record(1, False).replace(b"Length: ", b"Length: -"), "unreadable length"),
        (record(1, False).replace(b"Length: ", b"Length: 9999999"), "record too large"),
        (record(1, False).replace(b"WARC-Date", b"Date"), "missing field warc-date"),
        (record(1, False)[:-10] + b"?" + record(1, False)[-9:], "wrong block digest"),
        (record(1, True)[:-6] + b"\0" * 6, "corrupt gzip member"),
        (b"noise \x1f\x8b\x08 WARC/1.1\r\n" * 3000, "no version line"),
    ],
    ids=range(9),
)
@pytest.mark.parametrize("compress", [False, True])
def test_recovers_records_after_corrupt_segment(damaged, problem, compress):
    assert scan(
        record(0, compress) + damaged + record(2, compress) + record(3, compress)
    ) == [0, problem, 2, 3]


@settings(max_examples=500, deadline=None)
@given(st.booleans(), st.integers(0, 420), st.integers(0, 420), st.binary(max_size=30))
def test_corrupt_record_does_not_affect_adjacent_records(
    compress, start, length, noise
):
    middle = record(1, compress)
    results = scan(
        record(0, compress)
        + middle[:start]
        + noise
        + middle[start + length :]
        + record(2, compress)
    )
    assert (results[0], results[-1]) == (0, 2)


def test_nested_archives_whole_file_compression_and_limits():
    assert scan(record(0, False, block=record(1, False)) + record(2, True)) == [0, 2]
    assert scan(gzip.compress(record(0, False) + b"noise" + record(1, False))) == [
        0,
        "no version line",
        1,
    ]
    assert scan(
        record(0, True, block=bytes(10**6)) + record(1, True), max_bytes=10**4
    ) == ["record too large", 1]
    assert scan(record(0, True) + record(1, True)[:-20]) == [0, "truncated gzip member"]
    assert scan(b"") == []


def test_single_member_gzip_archive_is_streamed():
    valid_record = record(0, False, block=bytes(range(256)) * 400)
    archive = io.BytesIO(
        gzip.compress(
            valid_record * 300 + b"noise" * 10_000 + valid_record * 300, compresslevel=1
        )
    )
    tracemalloc.start()
    problems = [segment.problem for segment in scan_archive(archive, max_bytes=10**6)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert problems == [None] * 300 + ["no version line"] + [None] * 300
    assert peak_bytes < len(valid_record) * 150


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_archive_yields_each_verified_record_once(level):
    record_without_digest = re.sub(rb"WARC-Block-Digest.*\n", b"", record(999, False))
    archive = gzip.compress(
        record_without_digest + b"".join(record(number, False) for number in range(50)),
        level,
    )[:-40]
    segments = list(scan_archive(io.BytesIO(archive)))
    recovered_ids = [
        segment.record.fields["warc-record-id"]
        for segment in segments
        if not segment.length
    ]
    assert recovered_ids == [f"<urn:test:{number}>" for number in range(49)]
    assert not any(
        segment.length and segment.record and segment.record.is_proven
        for segment in segments
    )
    assert segments[49].problem == "truncated gzip member" and sum(
        segment.length for segment in segments
    ) == len(archive)


@pytest.mark.parametrize(
    ("more_fields", "block", "outcome"),
    [
        ({}, b"HTTP/1.1 200 OK\r\n\r\npage", 1),
        ({}, b"HTTP/1.0 200 OK\n\npage", 1),
        ({}, b"HTTP/1.1 200 OK\r\n\r\npa?e", "wrong payload digest"),
        (
            {},
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\npage\r\n0\r\n\r\n",
            1,
        ),
        ({"WARC-Truncated": "length"}, b"HTTP/1.1 200 OK\r\n\r\npa", 1),
        ({"WARC-Type": "revisit"}, b"HTTP/1.1 200 OK", 1),
    ],
)
def test_missing_block_digest_falls_back_to_payload_digest_where_applicable(
    more_fields, block, outcome
):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    fields |= {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(b'page')}",
    }
    assert scan(
        re.sub(
            rb"WARC-Block-Digest.*\n", b"", format_record(fields | more_fields, block)
        )
    ) == [outcome]


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    warc_like_page = "é\r\n\r\nWARC/1.1\r\n"
    long_page = generate_text(0, 300_000)
    rows = [
        (4, "http://a.example/é x\r\nPage-ID: 9", warc_like_page),
        (2, None, warc_like_page),
        (2, None, warc_like_page),
        (None, "", warc_like_page),
    ]
    rows += [(7, "u", None), (8, "u", ""), (None, "u", "alone"), (-1, "u", long_page)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "content", "original"], F.lit(0))
    )
    output_dir = tmp_path / "a folder"
    assert write_archives(pages_df, output_dir, compress=compress).agg(
        F.sum("n_records")
    ).first()[0] == len(rows)

    records = read_archives(spark, output_dir).collect()
    expected_refers_to = [2, None, None, 2, None, 7, None, None]
    payloads = [(html or "").encode() for *_, html in rows]
    assert Counter(
        (r.page_id, r.refers_to, r.payload, r.payload_bytes, r.payload_digest)
        for r in records
    ) == Counter(
        (
            row[0],
            original_id,
            None if original_id else payload,
            len(payload),
            sha1_base32(payload),
        )
        for row, original_id, payload in zip(rows, expected_refers_to, payloads)
    )
    assert all(
        row.record_type == ("revisit" if row.refers_to else "response")
        for row in records
    )
    assert {row.url for row in records} == {
        "http://a.example/%C3%A9%20x%0D%0APage-ID:%209",
        "about:blank",
        "u",
    }
    with pytest.raises(UnsafeOutputError):
        write_archives(pages_df, output_dir)


def test_small_payloads_are_not_deduplicated_and_empty_table_writes_no_records(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES_SCHEMA
    )
    write_archives(pages_df, tmp_path / "some", min_revisit_bytes=3)
    rows = (
        read_archives(spark, tmp_path / "some").select("page_id", "refers_to").collect()
    )
    assert dict(rows) == {1: None, 2: None, 3: None, 4: 3}
    write_archives(pages_df.limit(0), tmp_path / "none")
    assert read_archives(spark, tmp_path / "none").collect() == []


def test_ignores_temp_file_from_failed_task(spark, tmp_path):
    (tmp_path / "part-00000.warc.gz").write_bytes(record(0, True))
    (tmp_path / ".part-00000.warc.gz.0123abcd").write_bytes(record(0, True)[:-9])
    assert [row.record_type for row in read_archives(spark, tmp_path).collect()] == [
        "resource"
    ]


def test_gaps_are_logged_with_file_and_byte_range(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "torn.warc.gz").write_bytes(
        record(0, True) + b"0123456789" + record(1, True)
    )
    (gap,) = salvage_archives(spark, tmp_path / "crawl", tmp_path / "out").collect()
    assert gap.file.endswith("torn.warc.gz") and gap[1:] == (
        len(record(0, True)),
        10,
        "no version line",
    )
    assert spark.read.parquet(str(tmp_path / "out" / "records")).count() == 2


def test_report_matches_sample_pages(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    pages = spark.read.parquet(str(data_dir / "pages.parquet")).collect()
    expected = [
        (
            p.page_id,
            len(p.html.encode()),
            sha1_base32(p.html.encode()),
            "response",
            None,
        )
        for p in pages
    ]
    assert sorted(map(tuple, archived_pages(spark, data_dir).collect())) == sorted(
        expected
    )

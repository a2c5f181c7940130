"""Read and write DataFrames of pages as WARC archives. Tasks stream files on any Arrow-supported file system."""

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stocklane.errors import MissingTableError, UnsafeOutputError
from stocklane.llm.documents import SLICE_SIZE, map_rows, text_as_bytes
from stocklane.llm.warc.records import Record, format_record, sha1_base32
from stocklane.llm.warc.salvage import MAX_RECORD_BYTES, scan_archive
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import Location, PathLike, list_files
from stocklane.sources.task_files import BUFFER_BYTES, resolve_filesystem

QUARANTINED = "quarantined"

_COMPRESSION_LEVEL = 3
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")
_SEGMENT_SCHEMA = (
    "file string, offset long, length long, problem string, record_type string, record_id string, page_id long,"
    " url string, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    sha1: bytes
    refers_to: int | None


def write_archives(
    pages: DataFrame,
    folder: PathLike,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return a file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is stored as a response
    and the others as revisit records that reference it. Each task writes one archive, with a gzip member per record.
    The archive is written to a temporary path and renamed on completion, so task retries do not create duplicates.

    Null HTML becomes an empty payload. A null or empty URL is written as ``about:blank``; in other URLs, spaces,
    control characters and non-ASCII characters are percent-encoded. A page without an ID is never referenced.
    Duplicate rows are all written, with the same record type. Other columns are ignored, and empty input produces
    no archives.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise UnsafeOutputError(f"{target} already holds files")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    (target / f"_crawl-{uuid.uuid4().hex}.json").create_json({"captured_at": warc_date})
    target_uri = target.uri()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = resolve_filesystem(target_uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc" + (
            ".gz" if compress else ""
        )
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for n_records, row in enumerate(chain([first_row], rows), start=1):
                record = _format_page(_Page(*row), warc_date)
                stream.write(
                    zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)
                    if compress
                    else record
                )
            n_bytes = stream.tell()
        file_system.move(temp_path, f"{path}/{file_name}")
        yield f"{target_uri}/{file_name}", n_records, n_bytes

    pages_with_refs = _with_revisit_references(pages, min_revisit_bytes)
    return materialize_to_parquet(
        map_rows(
            pages_with_refs,
            write_partition,
            "file string, n_records long, n_bytes long",
        )
    )


def read_archives(
    spark: SparkSession, folder: PathLike, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a folder of archives, returning one row per valid record and one per skipped byte range.

    Every row has its source ``file``, ``offset`` and ``length``. A skipped range has ``record_type`` "quarantined"
    and its first error in ``problem``; see :func:`stocklane.llm.warc.salvage.scan_archive`. A record has its
    ``record_id``, ``url`` and ``payload``, plus ``page_id`` and ``refers_to`` if :func:`write_archives` wrote it.
    A revisit record has no payload, but reports the ``payload_bytes`` and ``payload_digest`` of the original.
    """
    if not Location(spark, folder).exists():
        raise MissingTableError(f"missing archives: {folder}")
    row_type = to_arrow_type(DataType.fromDDL(_SEGMENT_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            file_system, path = resolve_filesystem(file)
            with io.BufferedReader(
                file_system.open_input_file(path), BUFFER_BYTES
            ) as source:
                for offset, length, record, error in scan_archive(
                    source, max_record_bytes
                ):
                    fields = (
                        _record_to_row(record)
                        if record
                        else {"record_type": QUARANTINED, "problem": error}
                    )
                    rows.append(
                        {"file": file, "offset": offset, "length": length, **fields}
                    )
                    buffered_bytes += len(record.block if record else b"") + 500
                    if buffered_bytes > SLICE_SIZE:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        list_files(spark, [folder])
        .select("path")
        .mapInArrow(read_files, _SEGMENT_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession, folder: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write the output of :func:`read_archives` to ``records`` and ``quarantine`` tables, and return the latter."""
    segments = materialize_to_parquet(read_archives(spark, folder))
    is_quarantined = F.col("problem").isNotNull()
    tables = {
        "records": segments.where(~is_quarantined).drop("problem"),
        "quarantine": segments.where(is_quarantined).select(
            "file", "offset", "length", "problem"
        ),
    }
    return OutputFolder(spark, output_dir).write_all(tables)["quarantine"]


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``_Page`` columns, replacing duplicate payloads with a reference to the original page.

    Payloads are matched by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = text_as_bytes("html")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    groups = hashed_pages.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = groups.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    fields = {
        "payload": F.when(~is_revisit, F.col("payload")),
        "sha1": F.unhex(F.sha1("payload")),
        "refers_to": F.when(is_revisit, F.col("original")),
    }
    return (
        hashed_pages.join(materialize_to_parquet(originals), "content", "left")
        .withColumns(fields)
        .select(*_Page._fields)
    )


def _format_page(page: _Page, warc_date: str) -> bytes:
    digest = f"sha1:{base64.b32encode(page.sha1).decode()}"
    fields = {
        "WARC-Type": "response" if page.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page.page_id, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page.url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if page.refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(page.refers_to, digest, warc_date),
            "Refers-To-Page-ID": page.refers_to,
        }
    return format_record(
        fields, _HTTP_HEADER % page.payload_bytes + (page.payload or b"")
    )


def _record_id(page_id: int | None, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{digest}/{page_id}').urn}>"


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    header, payload = record.split_block()
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
    }
    if row["record_type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    digest = fields.get("warc-payload-digest", "").partition("sha1:")[2]
    return row | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": digest or None,
    }


def _parse_page_id(value: str) -> int | None:
    return (
        int(value)
        if _PAGE_ID_PATTERN.fullmatch(value) and -(2**63) <= int(value) < 2**63
        else None
    )

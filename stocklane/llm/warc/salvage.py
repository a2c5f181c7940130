"""Fault-tolerant WARC scanning that continues past corrupt data to the end of the archive."""

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from stocklane.llm.warc.members import GZIP_MAGIC, GzipMember
from stocklane.llm.warc.records import (
    VERSION_LINES,
    CorruptRecordError,
    Record,
    read_record,
)

MAX_RECORD_BYTES = 256 * 1024 * 1024
"""Larger records are quarantined so that a corrupt length or a decompression bomb cannot exhaust a task's memory."""

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, [GZIP_MAGIC, *VERSION_LINES]))
)
_CHUNK_SIZE = 16 * 1024


class ArchiveSegment(NamedTuple):
    """A byte range of an archive, with either a parsed ``record`` or a quarantine reason in ``problem``."""

    offset: int
    length: int
    record: Record | None
    problem: str | None = None


def scan_archive(
    source: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[ArchiveSegment]:
    """Yield the records and corrupt byte ranges of an uncompressed, compressed or mixed archive, in order.

    After a validation failure, the reader resynchronizes by searching from the next byte for a gzip member or a
    version line, trying each until it finds a valid record. A corrupt length is never trusted, so it cannot cause
    later records to be skipped. The skipped bytes form one segment, tagged with the first error. Segments cover every
    byte of the archive; those within one gzip member all share the member's offset and length.

    A member may be of any size, for example when the whole archive was compressed at once. A corrupt member is
    quarantined, but records in it that still decompress and match their own digest are recovered. These have
    length 0, and their header fields are unverified.
    """
    recovered_ids = set()
    for segment in _scan(source, source.seek(0, io.SEEK_END), max_bytes):
        record_id = segment.record and segment.record.fields["warc-record-id"]
        if not segment.length:
            recovered_ids.add(record_id)
        elif record_id in recovered_ids:
            # Records stored uncompressed in a gzip member are found again during resynchronization.
            segment = segment._replace(record=None, problem="already rescued")
        yield segment


def _scan(
    source: BinaryIO | GzipMember, size: int, max_bytes: int
) -> Iterator[ArchiveSegment]:
    offset, corrupt_segment = 0, None
    while offset < size:
        segments, length, error = _read_at(source, offset, max_bytes)
        if corrupt_segment and not error:
            yield corrupt_segment._replace(length=offset - corrupt_segment.offset)
        yield from (
            segment._replace(offset=offset, length=length) for segment in segments
        )
        if error:
            offset, corrupt_segment = _find_next_record_start(
                source, offset + 1
            ), corrupt_segment or ArchiveSegment(offset, 0, None, error)
        else:
            offset, corrupt_segment = offset + length, None
    if corrupt_segment:
        yield corrupt_segment._replace(length=size - corrupt_segment.offset)


def _read_at(
    source: BinaryIO | GzipMember, offset: int, max_bytes: int
) -> tuple[Iterable[ArchiveSegment], int, str | None]:
    """Return the segments readable at ``offset``, the number of valid bytes, and the error message, if any."""
    source.seek(offset)
    if (
        not isinstance(source, GzipMember)
        and source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    ):
        member = GzipMember(source, offset)
        segments = _scan(member, member.size, max_bytes)
        if member.problem:
            return (
                (
                    segment
                    for segment in segments
                    if segment.record and segment.record.is_proven
                ),
                0,
                member.problem,
            )
        return segments, member.end - offset, None
    source.seek(offset)
    try:
        return (
            [ArchiveSegment(offset, 0, read_record(source, max_bytes))],
            source.tell() - offset,
            None,
        )
    except CorruptRecordError as error:
        return [], 0, str(error)


def _find_next_record_start(source: BinaryIO | GzipMember, offset: int) -> int:
    """Return the first candidate record start at or after ``offset``, or the end of the archive if there is none."""
    while True:
        source.seek(offset)
        chunk = source.read(_CHUNK_SIZE)
        if match := _RECORD_START_PATTERN.search(chunk):
            return offset + match.start()
        if len(chunk) < _CHUNK_SIZE:
            return offset + len(chunk)
        offset += _CHUNK_SIZE - len(VERSION_LINES[0])

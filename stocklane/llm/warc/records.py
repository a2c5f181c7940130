"""Serialization, parsing and validation of WARC records."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"

_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SUPPORTED_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record. The message names the check that failed."""


class Record(NamedTuple):
    """A record's header fields keyed by lowercase name, its content block, and whether a digest was verified."""

    fields: dict[str, str]
    block: bytes
    is_proven: bool = False

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is returned entirely as payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, payload = _HTTP_HEADER_END_PATTERN.split(self.block, maxsplit=1)
        return header, payload


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE])


def read_record(source: BinaryIO, max_bytes: int) -> Record:
    """Read and validate the record at the current position, leaving ``source`` positioned after it."""
    if source.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields = _read_fields(source, max_bytes)
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise CorruptRecordError(f"missing field {missing[0]}")
    length = fields["content-length"]
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise CorruptRecordError("unreadable length")
    if int(length) > max_bytes:
        raise CorruptRecordError("record too large")
    block = source.read(int(length))
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    return Record(
        fields,
        block,
        _check_digest(fields, "block", block) or _check_payload(Record(fields, block)),
    )


def _read_fields(source: BinaryIO, max_bytes: int) -> dict[str, str]:
    fields, name = {}, None
    while (line := source.readline(max_bytes)) != b"\r\n":
        max_bytes -= len(line)
        # A truncated header runs into the next record, whose fields must not be parsed as part of this one.
        if (
            not line.endswith(b"\r\n")
            or line.endswith(VERSION_LINES)
            and not line.startswith(b"WARC-Target-URI")
        ):
            raise CorruptRecordError("broken header")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        if not colon or name in fields and name in _MANDATORY_FIELDS:
            raise CorruptRecordError("broken header")
        fields[name] = value.strip()
    return fields


def _check_payload(record: Record) -> bool:
    """Verify the payload digest, unless it covers data outside this record or a decoded form of the payload."""
    header, payload = record.split_block()
    is_partial = (
        "warc-truncated" in record.fields or "warc-segment-number" in record.fields
    )
    if (
        is_partial
        or record.fields["warc-type"] not in ("response", "resource")
        or b"transfer-encoding" in header.lower()
    ):
        return False
    return _check_digest(record.fields, "payload", payload)


def _check_digest(fields: Mapping[str, str], part: str, data: bytes) -> bool:
    """Verify a base32 or hex digest. Return False if it is missing or unsupported, and raise on a mismatch."""
    algorithm, _, expected = (
        fields.get(f"warc-{part}-digest", "").lower().partition(":")
    )
    if algorithm not in _SUPPORTED_DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"wrong {part} digest")
    return True

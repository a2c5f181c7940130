"""Streaming reader for gzip members of any size. Corrupt members are readable until decompression fails."""

import io
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

from stocklane.llm.warc.records import CorruptRecordError

GZIP_MAGIC = b"\x1f\x8b\x08"

_CHUNK_SIZE = 16 * 1024


class GzipMember:
    """A file-like reader for the gzip member at an offset. Data before the last seek position is discarded.

    An initial pass, which buffers nothing, determines the decompressed ``size`` and either the member's ``end``
    offset in the archive or the decompression error, stored in ``problem``.
    """

    def __init__(self, source: BinaryIO, offset: int):
        self.size, self.problem, n_chunks = 0, None, 0
        try:
            for chunk in _inflate(source, offset):
                self.size, n_chunks = self.size + len(chunk), n_chunks + 1
        except CorruptRecordError as error:
            self.problem = str(error)
        self.end = source.tell()
        self._pieces = filter(None, islice(_inflate(source, offset), n_chunks))
        self._held = bytearray()
        self._start = 0
        self._taken = 0

    def tell(self) -> int:
        return self._start + self._taken

    def seek(self, offset: int) -> None:
        """Seek to ``offset``, which must lie between the last seek position and the furthest position read."""
        del self._held[: offset - self._start]
        self._start, self._taken = offset, 0

    def read(self, size: int) -> bytes:
        self._holds(self._taken + size)
        data = bytes(self._held[self._taken : self._taken + size])
        self._taken += len(data)
        return data

    def readline(self, size: int) -> bytes:
        search_start = self._taken
        while search_start < self._taken + size and self._holds(search_start + 1):
            if (newline_pos := self._held.find(b"\n", search_start)) >= 0:
                return self.read(min(size, newline_pos + 1 - self._taken))
            search_start = len(self._held)
        return self.read(size)

    def _holds(self, size: int) -> bool:
        """Fill the buffer to at least ``size`` bytes and return whether enough data was available."""
        while len(self._held) < size and (chunk := next(self._pieces, None)):
            self._held += chunk
        return len(self._held) >= size


def _inflate(source: BinaryIO, offset: int) -> Iterator[bytes]:
    """Yield decompressed chunks and leave ``source`` positioned after the member.

    The final chunk is yielded only if the checksum is valid.
    """
    source.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (chunk := source.read(_CHUNK_SIZE)):
            raise CorruptRecordError("truncated gzip member")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
    source.seek(-len(decompressor.unused_data), io.SEEK_CUR)

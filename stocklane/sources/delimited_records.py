"""Executor-side parsing of delimited files, with per-record error reporting.

Spark's CSV reader drops extra fields, rewrites line breaks inside fields and cannot detect a file that ends
inside quotes, so tasks use Python's ``csv`` module instead.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle

from stocklane.sources.task_files import open_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE, FAULT = "_file", "_fault"

FAULT_SHORT_RECORD = "short record"
FAULT_EXTRA_FIELDS = "surplus fields"
FAULT_UNCLOSED_QUOTE = "unclosed quote"
FAULT_HEADER_MISMATCH = "header does not conform to the feed's"
FAULT_INVALID_UTF8 = "not UTF-8"

_MAX_FIELD_SIZE = 1 << 25
"""A quote still open after this many characters is reported as unclosed, so the task does not run out of memory."""

_RECORDS_PER_BATCH = 2000

Record = tuple[list[str], str | None]


@dataclass(frozen=True)
class FeedReader:
    """Parses files whose header matches ``titles`` into the columns ``names``, followed by ``FILE`` and ``FAULT``."""

    titles: list[str]
    names: list[str]
    delimiter: str

    def read_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream and parse each file in the ``path`` column in full."""
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.TextIOWrapper(
                open_stream(path), encoding="utf-8-sig", newline=""
            ) as lines:
                yield from self._batches(path, self._after_header(self._records(lines)))

    def read_lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse each line independently, from rows of (file URI, split offset, line bytes)."""
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (file_uri, offset), split_rows in groupby(rows, key=lambda row: row[:2]):
            records = chain.from_iterable(
                self._records(map(bytes.decode, row[2:])) for row in split_rows
            )
            yield from self._batches(
                unquote(file_uri), records if offset else self._after_header(records)
            )

    def _records(self, lines: Iterable[str]) -> Iterator[Record]:
        reached_eof = False

        def iter_lines() -> Iterator[str]:
            nonlocal reached_eof
            yield from lines
            reached_eof = True

        csv.field_size_limit(_MAX_FIELD_SIZE)
        n_columns = len(self.titles)
        try:
            # The reader only hits EOF in the middle of a record if a quote is still open.
            for fields in filter(
                None, csv.reader(iter_lines(), delimiter=self.delimiter)
            ):
                fault = (
                    None
                    if len(fields) == n_columns
                    else (
                        FAULT_SHORT_RECORD
                        if len(fields) < n_columns
                        else FAULT_EXTRA_FIELDS
                    )
                )
                yield ([], FAULT_UNCLOSED_QUOTE) if reached_eof else (fields, fault)
        except csv.Error:
            yield [], FAULT_UNCLOSED_QUOTE
        except UnicodeDecodeError:
            yield [], FAULT_INVALID_UTF8

    def _after_header(self, records: Iterator[Record]) -> Iterator[Record]:
        for header_names, fault in islice(records, 1):
            if list(map(str.lower, header_names)) != list(map(str.lower, self.titles)):
                return iter([([], FAULT_HEADER_MISMATCH if header_names else fault)])
        return records

    def _batches(
        self, path: str, records: Iterator[Record]
    ) -> Iterator[pa.RecordBatch]:
        padding = [""] * len(self.titles)
        rows = (
            [*((fields + padding)[: len(padding)] if fault else fields), path, fault]
            for fields, fault in records
        )
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*chunk)],
                [*self.names, FILE, FAULT],
            )

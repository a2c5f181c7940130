"""Read and write delimited text with a header: UTF-8, fields quoted where needed, embedded quotes doubled."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stocklane.errors import InputError, MissingTableError
from stocklane.functions.cells import NULL_STRINGS, text
from stocklane.operators.conform import require_columns
from stocklane.sources.delimited_records import (
    FAULT,
    FILE,
    FAULT_SHORT_RECORD,
    FeedReader,
)
from stocklane.sources.storage import Location, PathLike, list_files

DELIMITERS = (",", ";", "\t", "|")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def detect_delimiter(header: str) -> str:
    """Return the most frequent supported delimiter outside quotes, or a comma for a single-column header."""
    return max(DELIMITERS, key=re.sub(r'"[^"]*"', "", header).count)


def read_delimited(
    spark: SparkSession,
    path: PathLike,
    columns: Sequence[str] | None = None,
    *,
    delimiter: str | None = None,
    missing: Sequence[str] = NULL_STRINGS,
    single_line: bool = False,
) -> DataFrame:
    """Read a feed (a file, or a folder of files with the same header) with every column as a string.

    Empty fields, absent fields and values in ``missing`` become null; all other text is preserved, including line
    breaks. A malformed record fails the job with an error naming its file. If ``columns`` is given, only those are
    returned, and any that the feed lacks are reported in one error. See :func:`read_records` for the other options.
    """
    records_df = read_records(spark, path, delimiter=delimiter, single_line=single_line)
    malformed_error = F.raise_error(
        F.format_string("malformed export %s: %s", FILE, FAULT)
    )
    df = select_data_columns(
        records_df.filter(F.when(is_malformed(), malformed_error).otherwise(True)),
        missing,
    )
    return df if columns is None else require_columns(df, columns, str(path))


def read_records(
    spark: SparkSession,
    path: PathLike,
    *,
    delimiter: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read a feed's raw records, each with its source path in ``_file`` and any parse error in ``_fault``.

    The delimiter is detected from the header unless given. Each file is streamed by a single task, because record
    boundaries can only be found by parsing from the start. Setting ``single_line`` lets Spark split the files; a
    line break inside a field is then reported as an unclosed quote.
    """
    location = Location(spark, path)
    if not location.exists():
        raise MissingTableError(f"missing file: {location}")
    sample_file = next((file for file in location.files() if file.size), None)
    header = spark.read.text(sample_file.path).first() if sample_file else None
    if header is None or not header.value.strip():
        raise InputError(f"{location} has no header")

    delimiter = delimiter or detect_delimiter(header.value)
    header_names = next(
        csv.reader([header.value.removeprefix(BYTE_ORDER_MARK)], delimiter=delimiter)
    )
    reader = FeedReader(
        header_names, _make_unique_column_names(header_names), delimiter
    )
    schema = StructType(
        [StructField(name, StringType()) for name in (*reader.names, FILE, FAULT)]
    )
    if not single_line:
        return (
            list_files(spark, [location])
            .select("path")
            .mapInArrow(reader.read_files, schema)
        )
    lines_df = spark.read.text(str(location), recursiveFileLookup=True)
    with_metadata_df = lines_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return with_metadata_df.mapInArrow(reader.read_lines, schema)


def is_malformed() -> Column:
    """Return a predicate for fatal parse errors. Short records are allowed, as they only lack trailing fields."""
    return F.col(FAULT).isNotNull() & (F.col(FAULT) != FAULT_SHORT_RECORD)


def select_data_columns(
    df: DataFrame, missing: Sequence[str] = NULL_STRINGS
) -> DataFrame:
    """Drop the metadata columns and convert empty fields and values in ``missing`` to null."""
    return df.select(
        *(
            text(name, ["", *missing]).alias(name)
            for name in df.drop(FILE, FAULT).columns
        )
    )


def write_delimited(
    df: DataFrame, path: PathLike, *, delimiter: str = ",", mode: str = "error"
) -> None:
    """Write a folder of files, each with a header. Nulls become empty fields and whitespace is preserved."""
    df.write.options(**_CSV_OPTIONS).csv(str(path), mode=mode, sep=delimiter)


def _make_unique_column_names(header_names: Sequence[str]) -> list[str]:
    """Give positional names to columns with a blank, duplicate or reserved header, such as an exported row index."""
    lowercase_names = [name.lower() for name in header_names]
    return [
        (
            f"_c{position}"
            if name.lower() in ("", FILE, FAULT, *lowercase_names[:position])
            else name
        )
        for position, name in enumerate(header_names)
    ]

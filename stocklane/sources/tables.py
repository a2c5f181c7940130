"""Locate and read named tables in a folder, stored as Parquet or delimited text."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklane.errors import MissingTableError
from stocklane.functions.months import Period
from stocklane.operators.conform import coerce_columns, rename_by_alias
from stocklane.sources.catalog import MART_COLUMN_READERS
from stocklane.sources.delimited import read_delimited
from stocklane.sources.outputs import is_output_complete, read_output
from stocklane.sources.storage import FileInfo, Location, PathLike, list_files

_SUFFIXES = (".parquet", "", ".csv", ".tsv", ".txt", ".csv.gz")


def find_table(spark: SparkSession, folder: PathLike, name: str) -> Location:
    """Find the file or subfolder matching a table name, with or without a file extension."""
    for suffix in _SUFFIXES:
        candidate = Location(spark, folder) / f"{name}{suffix}"
        if candidate.exists():
            return candidate
    raise MissingTableError(f"missing table {name} in {folder}")


def read_table(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a file or folder: Parquet with its stored schema, anything else as delimited text."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingTableError(f"missing table: {location}")
    first_file = next(location.files(), None)
    if first_file is None:
        raise MissingTableError(f"table {location} holds no files")
    if not (str(location).endswith(".parquet") or first_file.path.endswith(".parquet")):
        return read_delimited(spark, location)
    if first_file.path == str(location):
        return spark.read.schema(_get_cached_file_schema(spark, first_file)).parquet(
            str(location)
        )
    return spark.read.parquet(str(location))


def read_mart(
    spark: SparkSession, path: PathLike, mart: str, period: Period | None = None
) -> DataFrame:
    """Read a mart in any format with lowercase column names and typed measures. ``period`` only prunes partitions."""
    location = Location(spark, path)
    if (location / "_temporary").exists():
        raise MissingTableError(
            f"{path} is still being written, or its job was stopped"
        )
    df = (
        read_output(location, period)
        if is_output_complete(location)
        else read_table(spark, location)
    )
    df = rename_by_alias(df, {name.lower(): (name,) for name in df.columns})
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return coerce_columns(
        df,
        {
            name: reader
            for name, reader in MART_COLUMN_READERS[mart].items()
            if name in string_columns
        },
    )


def fingerprint(spark: SparkSession, tables: Sequence[Location]) -> int:
    """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
    return list_files(spark, tables).agg(F.bit_xor(F.xxhash64("*"))).first()[0]


@lru_cache(maxsize=256)
def _get_cached_file_schema(spark: SparkSession, file: FileInfo) -> StructType:
    """Return a Parquet file's schema, cached until the file changes because reading the footer runs a Spark job."""
    return spark.read.parquet(file.path).schema

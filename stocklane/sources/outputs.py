"""Write job outputs and read them back."""

import logging
import re
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklane.errors import InvalidOptionError, MissingTableError, UnsafeOutputError
from stocklane.functions.cells import quoted
from stocklane.functions.measures import coalesce_zero
from stocklane.functions.months import Period
from stocklane.session import run_concurrently
from stocklane.sources.delimited import read_delimited, write_delimited
from stocklane.sources.scratch import resolve_folder_or_scratch, materialize_to_parquet
from stocklane.sources.storage import Location, PathLike

logger = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

_OUTPUT_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")
_SUCCESS_MARKER = "_finished.json"
_OUTPUT_REGISTRY = "_outputs"
_YEAR_PARTITION_COLUMN = "mart_year"


def is_output_complete(location: Location) -> bool:
    """Check for the success marker, which is written last. Part files alone may come from an incomplete write."""
    return (location / _SUCCESS_MARKER).exists()


def read_output(location: Location, period: Period | None = None) -> DataFrame:
    """Read a completed output with the schema it was written with.

    If it is partitioned by year, ``period`` prunes partitions. This is only an optimization; callers must still filter.
    """
    if not is_output_complete(location):
        raise MissingTableError(f"missing or unfinished output: {location}")
    metadata = (location / _SUCCESS_MARKER).read_json()
    schema = StructType.fromJson(metadata["schema"])
    if metadata["format"] == "csv":
        casts = {
            field.name: F.col(quoted(field.name)).cast(field.dataType)
            for field in schema
        }
        return read_delimited(
            location.spark, location, delimiter=",", missing=()
        ).withColumns(casts)
    df = location.spark.read.schema(schema).parquet(str(location))
    if period and _YEAR_PARTITION_COLUMN in df.columns:
        df = df.filter(
            F.col(_YEAR_PARTITION_COLUMN).between(period.first // 12, period.last // 12)
        )
    return df.drop(_YEAR_PARTITION_COLUMN)


class _StagedOutput(NamedTuple):
    """An output fully written to scratch space by this run, with no other readers."""

    rows: DataFrame
    folder: Location
    n_rows: int


def _stage_output(rows: DataFrame) -> _StagedOutput:
    observation = Observation()
    staged_df = materialize_to_parquet(
        rows.observe(observation, F.count("*").alias("rows"))
    )
    # Spark writes one file even for an empty DataFrame.
    folder = unquote(staged_df.inputFiles()[0]).rpartition("/")[0]
    return _StagedOutput(
        staged_df, Location(rows.sparkSession, folder), observation.get["rows"]
    )


class OutputFolder:
    """A folder with one subfolder of part files per output. Uses a new scratch folder if no path is given.

    Writing an output overwrites only the previous output of that name. With ``resume``, outputs
    that are already complete are reused instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike | None,
        output_format: str = "parquet",
        *,
        resume: bool = False,
    ):
        if output_format not in FORMATS:
            raise InvalidOptionError(
                f"unknown format {output_format!r}; choose from {', '.join(FORMATS)}"
            )
        self.spark = spark
        self.location = resolve_folder_or_scratch(spark, folder, "outputs")
        self._format = output_format
        self._resume = resume

    def write(
        self,
        name: str,
        rows: DataFrame,
        year: Column | None = None,
        *,
        draft: _StagedOutput | None = None,
    ) -> DataFrame:
        """Write an output and read it back. Row and column counts are logged and stored in the success marker.

        With ``year``, Parquet output is partitioned by year, and null years go to partition 0.
        A staged output passed as ``draft`` is moved into place when possible, instead of being rewritten.
        """
        if self._resume and self.is_finished(name):
            logger.info("kept %s from an earlier attempt", self.location / name)
            return self.read(name)

        target = self._claim(name)
        was_moved = (
            draft is not None
            and self._format == "parquet"
            and draft.folder.move_to(target)
        )
        shape = {
            "rows": draft.n_rows if was_moved else self._save(rows, target, year),
            "columns": len(rows.columns),
        }
        (target / _SUCCESS_MARKER).create_json(
            {"format": self._format, **shape, "schema": rows.schema.jsonValue()}
        )
        logger.info("saved %s: %d rows, %d columns", target, *shape.values())
        return self.read(name)

    def write_all(
        self, outputs: Mapping[str, DataFrame], *, draft_first: bool = False
    ) -> dict[str, DataFrame]:
        """Write several outputs concurrently and read them back.

        With ``draft_first``, all are staged in scratch space first, so none is published if one fails on bad input.
        """
        if draft_first:
            staged = run_concurrently(
                self.spark,
                {name: partial(_stage_output, df) for name, df in outputs.items()},
            )
            writes = {
                name: partial(self.write, name, output.rows, draft=output)
                for name, output in staged.items()
            }
        else:
            writes = {
                name: partial(self.write, name, df) for name, df in outputs.items()
            }
        return run_concurrently(self.spark, writes)

    def read(self, name: str) -> DataFrame:
        """Read a completed output with the schema it was written with."""
        return read_output(self.location / name)

    def is_finished(self, name: str) -> bool:
        """Return whether the output was written completely."""
        return is_output_complete(self.location / name)

    def _save(self, rows: DataFrame, target: Location, year: Column | None) -> int:
        """Write the part files and return the row count."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        if self._format == "csv":
            write_delimited(observed_df, target, mode="overwrite")
        elif year is None:
            observed_df.write.parquet(str(target), mode="overwrite")
        else:
            observed_df.withColumn(
                _YEAR_PARTITION_COLUMN, coalesce_zero(year)
            ).write.parquet(
                str(target), mode="overwrite", partitionBy=_YEAR_PARTITION_COLUMN
            )
        return observation.get["rows"]

    def _claim(self, name: str) -> Location:
        """Register an output and return its location, which must be empty or hold only a previous write of it.

        The output is registered before the first write, so that an interrupted write can also be overwritten.
        """
        if not _OUTPUT_NAME_PATTERN.fullmatch(name):
            raise UnsafeOutputError(f"{name!r} is not a plain output name")
        target = self.location / name
        registry_file = self.location / _OUTPUT_REGISTRY / f"{name}.json"
        is_registered = registry_file.exists()
        entries = target.names()
        if entries and not (
            is_registered
            and all(
                entry.startswith(("part-", f"{_YEAR_PARTITION_COLUMN}="))
                for entry in entries
            )
        ):
            raise UnsafeOutputError(
                f"{target} holds files that are not an earlier output"
            )
        if not is_registered:
            registry_file.create_json({"output": name})
        return target

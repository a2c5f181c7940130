"""Detect fact rows that have not been ingested yet and split them into load batches."""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.operators.conform import with_optional_columns
from stocklane.operators.joins import union_tables
from stocklane.sources.catalog import FACTS, LOADED_AT
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import Location, PathLike, list_files
from stocklane.sources.tables import find_table
from stocklane.sources.versioned import VersionedTable
from stocklane.sources.warehouse import Warehouse


class LoadBatch(NamedTuple):
    """A batch of raw rows for each fact table. A batch number always identifies the same rows."""

    number: int
    facts: dict[str, DataFrame]


class LoadJournal:
    """Tracks the raw rows ingested in each load and the source files already processed.

    The load timestamp is not a usable watermark: rows share timestamps, fact tables lag each other, and backfills
    carry old ones. Instead, a row is new if the source has more copies of it than the journal. The comparison starts
    at the earliest timestamp in the unprocessed files, so it normally covers only the new load.
    """

    def __init__(self, folder: Location, facts: Sequence[str]):
        self._spark = folder.spark
        self._facts = facts
        self._rows = VersionedTable(folder / "rows")
        self._files = VersionedTable(folder / "files")

    def loads(
        self, input_dir: PathLike, cutoffs: Sequence[date] = ()
    ) -> Iterator[LoadBatch]:
        """Replay the last load in case it was interrupted, then yield new rows split at each cutoff's UTC midnight.

        Each load must be applied before the next is requested.
        """
        if self._rows.version:
            yield self._last_load()
        # List files before reading them, so a file that arrives in between is scanned twice rather than missed.
        files_df = list_files(
            self._spark,
            [find_table(self._spark, input_dir, fact) for fact in self._facts],
        )
        new_files_df = (
            files_df.subtract(self._files.read()) if self._files.version else files_df
        )
        paths = [path for (path,) in new_files_df.select("path").collect()]
        if not paths:
            return

        new_df = self._landed(Warehouse(self._spark, input_dir))
        if self._rows.version:
            since = self._earliest_landing(paths)
            new_df = materialize_to_parquet(
                filter_by_load_time(new_df, since).exceptAll(
                    filter_by_load_time(self._rows.read(), since)
                )
            )
        cutoff_micros = sorted(map(utc_midnight, cutoffs))
        history_df = filter_by_load_time(new_df, None, min(cutoff_micros, default=None))
        if not (self._rows.version and history_df.isEmpty()):
            self._rows.upsert(self._rows.version + 1, history_df)
            yield self._last_load()
        if cutoff_micros:
            # All remaining loads share a single scan, which also identifies the empty ones.
            for _ in self._rows.append_cuts(
                filter_by_load_time(new_df, cutoff_micros[0]),
                _load_window_index(cutoff_micros),
            ):
                yield self._last_load()
        self._files.upsert(self._files.version + 1, new_files_df)

    def _landed(self, warehouse: Warehouse) -> DataFrame:
        fact_dfs = (
            with_optional_columns(warehouse.raw(fact), FACTS[fact]).selectExpr(
                f"'{fact}' AS fact",
                *(f"string({column})" for column in FACTS[fact]),
                f"timestamp({LOADED_AT})",
            )
            for fact in self._facts
        )
        return union_tables(*fact_dfs)

    def _earliest_landing(self, paths: Sequence[str]) -> int | None:
        """Return the files' earliest ``loaded_at``, or None if any is not Parquet and would need a full scan."""
        if not all(path.endswith(".parquet") for path in paths):
            return None
        return (
            self._spark.read.parquet(*paths)
            .agg(F.unix_micros(F.min(_load_timestamp())))
            .first()[0]
        )

    def _last_load(self) -> LoadBatch:
        load_df = self._rows.read_last_load()
        facts = {
            fact: load_df.filter(F.col("fact") == fact).select(*FACTS[fact], LOADED_AT)
            for fact in self._facts
        }
        return LoadBatch(self._rows.version, facts)


def utc_midnight(day: date) -> int:
    """Return a date's UTC midnight in epoch microseconds, regardless of the session time zone."""
    return (
        int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()) * 1_000_000
    )


def filter_by_load_time(
    df: DataFrame, start: int | None, end: int | None = None
) -> DataFrame:
    """Filter to rows with a load timestamp in ``[start, end)``. Both predicates are pushed down to the scan."""
    if start is not None:
        df = df.filter(_load_timestamp() >= F.timestamp_micros(F.lit(start)))
    if end is not None:
        df = df.filter(_load_timestamp() < F.timestamp_micros(F.lit(end)))
    return df


def _load_window_index(cutoff_micros: Sequence[int]) -> Column:
    """Return the index of the last cutoff at or before a row's load timestamp. Cutoffs must be ascending."""
    matches = [
        F.when(_load_timestamp() >= F.timestamp_micros(F.lit(start)), i)
        for i, start in enumerate(cutoff_micros)
    ]
    return F.coalesce(*reversed(matches))


def _load_timestamp() -> Column:
    return F.col(LOADED_AT).cast("timestamp")

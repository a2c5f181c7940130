"""Read the twelve raw warehouse tables from a folder."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.functions.cells import is_one_of
from stocklane.functions.months import Period
from stocklane.operators.audit.profile import row_counts
from stocklane.operators.calendar import deduplicate_calendar, parse_calendar
from stocklane.operators.conform import (
    coerce_columns,
    rename_by_alias,
    require_tables,
    with_optional_columns,
)
from stocklane.operators.joins import drop_null_rows
from stocklane.session import run_concurrently
from stocklane.sources.catalog import (
    FOREIGN_KEYS,
    HEADER_ALIASES,
    LOADED_AT,
    RAW_TABLES,
)
from stocklane.sources.storage import Location, PathLike
from stocklane.sources.tables import find_table, read_table

logger = logging.getLogger(__name__)


class Warehouse:
    """Lazily loads raw tables from Parquet or delimited files and applies the catalog's parsing rules."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}
        self._date_keys: dict[Period, list[str]] = {}

    def raw(
        self, name: str, *, around: Period | None = None, date_key: str | None = None
    ) -> DataFrame:
        """Read a table with the catalog's column names, leaving its values unparsed.

        With ``around``, a fact table is prefiltered to a superset of that period, on ``date_key`` or else its
        first date key. Date keys are opaque, so a month filter cannot be pushed down to the scan. A list of the
        period's keys can, and since facts arrive in date order, Parquet dictionary filtering then skips the row
        groups of other years. (A key range would not: a single "N/A" widens a row group's min/max statistics to
        overlap any range.) This is only an optimization; callers must still join the calendar and filter exactly.
        """
        if name not in self._opened:
            df = read_table(self.spark, find_table(self.spark, self.folder, name))
            columns = (*RAW_TABLES[name], LOADED_AT)
            aliases = {
                column: (column, *HEADER_ALIASES.get(column, ())) for column in columns
            }
            self._opened[name] = rename_by_alias(df, aliases)
        df = self._opened[name]
        if around is None:
            return df
        date_key = date_key or next(
            key for key, target in FOREIGN_KEYS[name].items() if target == "dim_date"
        )
        return (
            df.filter(is_one_of(date_key, self._date_keys_of(around)))
            if date_key in df.columns
            else df
        )

    def table(
        self,
        name: str,
        *,
        around: Period | None = None,
        date_key: str | None = None,
        absent_as_null: bool = False,
    ) -> DataFrame:
        """Like :meth:`raw`, with typed columns. With ``absent_as_null``, missing columns are added as typed nulls."""
        df = self.raw(name, around=around, date_key=date_key)
        if absent_as_null:
            df = with_optional_columns(df, RAW_TABLES[name])
        return parse_raw_rows(df, name)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested typed tables, keyed by name."""
        return {name: self.table(name) for name in names}

    @cached_property
    def calendar(self) -> DataFrame:
        """The typed calendar, including duplicate keys, which fan out fact rows in a join."""
        return parse_calendar(self.raw("dim_date"))

    @cached_property
    def dates(self) -> DataFrame:
        """The typed calendar deduplicated by key, for joins that must not duplicate fact rows."""
        return deduplicate_calendar(self.calendar)

    def require(self, *requirements: Mapping[str, Sequence[str]]) -> None:
        """Validate the required columns per table. The error names a missing table, or else every missing column."""
        columns: dict[str, dict[str, None]] = {}
        for requirement in requirements:
            for name, required_columns in requirement.items():
                columns.setdefault(name, {}).update(dict.fromkeys(required_columns))
        require_tables(
            run_concurrently(
                self.spark, {name: partial(self.raw, name) for name in columns}
            ),
            columns,
        )

    def shapes(self, names: Iterable[str]) -> dict[str, dict[str, int]]:
        """Log and return the ``rows`` and ``columns`` counts of the named tables."""
        tables = {name: self.raw(name) for name in names}
        shapes = {}
        for name, count in sorted(row_counts(tables).collect()):
            shapes[name] = {"rows": count, "columns": len(tables[name].columns)}
            logger.info("loaded %s: %d rows, %d columns", name, *shapes[name].values())
        return shapes

    def _date_keys_of(self, period: Period) -> list[str]:
        """Return the date keys whose year, computed month or stored month is in the period: about one per day."""
        if period not in self._date_keys:
            in_period = (
                period.has_year("year")
                | period.has_month("computed_month")
                | period.has_month("stored_month")
            )
            keys_df = (
                drop_null_rows(self.calendar, "date_id")
                .filter(in_period)
                .select("date_id")
            )
            self._date_keys[period] = sorted({key for (key,) in keys_df.collect()})
        return self._date_keys[period]


def parse_raw_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Convert raw columns to their types using the catalog's parsing rules for the table."""
    if (LOADED_AT, "string") in df.dtypes:
        df = df.withColumn(LOADED_AT, F.col(LOADED_AT).cast("timestamp"))
    return coerce_columns(df, RAW_TABLES[table_name])

"""Time series helpers: consecutive runs, month ranges and month-over-month change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import as_column
from stocklane.functions.months import Period


def consecutive_run_id(keys: Sequence[str], sequence_column: str) -> Column:
    """Return an ID for each run of consecutive integers in ``sequence_column``, per key (gaps and islands)."""
    return F.col(sequence_column).cast("bigint") - F.row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_column)
    )


def previous_month_value(
    value: Column | str, month: Column | str, keys: Sequence[str] = ()
) -> Column:
    """Return the key's value for the previous calendar month, or null if missing. ``month`` is a month index."""
    window = Window.partitionBy(*keys).orderBy(month)
    return F.when(
        F.lag(month).over(window) == as_column(month) - 1, F.lag(value).over(window)
    )


def next_month_value(
    value: Column | str, month: Column | str, keys: Sequence[str] = ()
) -> Column:
    """Return the key's value for the next calendar month, or null if missing. ``month`` is a month index."""
    window = Window.partitionBy(*keys).orderBy(month)
    return F.when(
        F.lead(month).over(window) == as_column(month) + 1, F.lead(value).over(window)
    )


def explode_month_ranges(ranges: DataFrame, key: str, period: Period) -> DataFrame:
    """Explode each range into one row per ``month`` from ``first_month`` to ``last_month``, clipped to ``period``.

    A null ``last_month`` is open-ended. Callers should pre-aggregate rows with identical ranges, so that the
    calendar bounds the row count per key. Rows are repartitioned by key *before* the explode, so grouping the
    result by key and month needs no further shuffle.
    """
    start = F.greatest("first_month", F.lit(period.first))
    end = F.least("last_month", F.lit(period.last))
    return (
        ranges.filter(start <= end)
        .repartition(key)
        .withColumn("month", F.explode(F.sequence(start, end)))
    )

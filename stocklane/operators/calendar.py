"""Parse the date dimension and join it to fact tables. Date keys are always looked up, never parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError
from stocklane.functions.cells import day, integer, text
from stocklane.functions.months import Period, month_index
from stocklane.operators.conform import get_missing_columns, with_optional_columns
from stocklane.operators.joins import lookup, deduplicate_dimension


def parse_calendar(dim_date: DataFrame) -> DataFrame:
    """Parse the raw calendar, returning one row per input row.

    Columns: ``date_id``, ``day``, ``year``, ``computed_month`` (the year followed by the two-digit month
    number), ``stored_month`` (as exported) and ``yearmonth`` (the computed month, falling back to the stored one).
    """
    parsed = with_optional_columns(
        dim_date, ("calendar_date", "calendar_year", "monthnumber", "yearmonth")
    )
    parsed = parsed.select(
        text("date_id").alias("date_id"),
        day("calendar_date").alias("day"),
        integer("calendar_year").alias("year"),
        integer("monthnumber").alias("month_number"),
        text("yearmonth").alias("stored_month"),
    )
    computed_month_expr = (
        r"concat(string(year), regexp_replace(string(month_number), r'\A\d\z', '0$0'))"
    )
    return parsed.selectExpr(
        "date_id",
        "day",
        "year",
        f"{computed_month_expr} AS computed_month",
        "stored_month",
        f"coalesce({computed_month_expr}, stored_month) AS yearmonth",
    )


def deduplicate_calendar(calendar: DataFrame) -> DataFrame:
    """Return one row per date key, with its earliest ``day``, ``year`` and ``yearmonth``.

    ``month`` is the month index of ``yearmonth``, or null if that is not a valid month.
    """
    dates = deduplicate_dimension(calendar, "date_id", "day", "year", "yearmonth")
    return dates.withColumn("month", month_index("yearmonth"))


def attach_dates(
    df: DataFrame, calendar: DataFrame, date_key: str, **columns: str
) -> DataFrame:
    """Left join the calendar on ``date_key``, adding the columns given as ``new_name="calendar column"``."""
    alias_exprs = [f"{source} AS {alias}" for alias, source in columns.items()]
    return lookup(
        df, calendar.selectExpr(f"date_id AS {date_key}", *alias_exprs), date_key
    )


def filter_to_period(
    df: DataFrame, dates: DataFrame, date_key: str, period: Period
) -> DataFrame:
    """Keep the rows whose date key falls within ``period`` and add their ``month`` index."""
    return attach_dates(df, dates, date_key, month="month").filter(
        period.has_index("month")
    )


def require_month_columns(dim_date: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless the raw calendar has a stored month, or both a year and a month number."""
    missing = get_missing_columns(
        dim_date, ("yearmonth", "calendar_year", "monthnumber")
    )
    if "yearmonth" in missing and len(missing) > 1:
        raise MissingColumnsError({"dim_date": missing})


def normalize_calendar(dim_date: DataFrame) -> DataFrame:
    """Return the distinct versions of each date, with counts of source rows and of rows with a corrected month."""
    require_month_columns(dim_date)
    return (
        parse_calendar(dim_date)
        .groupBy("date_id", F.col("day").alias("calendar_day"), "year", "yearmonth")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.equal_null("stored_month", "yearmonth")).alias("n_corrected"),
        )
    )

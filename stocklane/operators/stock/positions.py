"""Monthly aggregates per position (product and store), the base grain for all stock history.

Facts are aggregated to this grain before any window function runs, so each position has at most one row
per calendar month regardless of the number of sales lines or restated snapshots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, total
from stocklane.functions.months import format_month_index
from stocklane.operators.calendar import attach_dates
from stocklane.operators.conform import get_present_columns
from stocklane.operators.history import next_month_value, consecutive_run_id
from stocklane.operators.joins import drop_null_rows
from stocklane.operators.marts.inventory import STOCK_MEASURES
from stocklane.operators.ordered import get_first_per_group

POSITION_KEY = ("product_id", "store_id")

_RECENCY_COLUMNS = ("snapshot_date", "loaded_at", "stock_end", "units_sold")


def with_position_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a ``month`` index column and drop rows without a product, store or valid month."""
    return drop_null_rows(
        attach_dates(fact, dates, "date_id", month="month"), *POSITION_KEY, "month"
    )


def monthly_stock(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Take the maximum of each stock measure per position and month, so duplicate rows have no effect."""
    max_exprs = [
        F.max(name).alias(name)
        for name in get_present_columns(snapshots, STOCK_MEASURES)
    ]
    return (
        with_position_month(snapshots, dates)
        .groupBy(*POSITION_KEY, "month")
        .agg(*max_exprs)
    )


def monthly_demand(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Sum ``units`` sold per position and month. Months with no sales lines are omitted."""
    return (
        with_position_month(sales, dates)
        .groupBy(*POSITION_KEY, "month")
        .agg(total("units_sold").alias("units"))
    )


def find_stockout_spells(stock: DataFrame) -> DataFrame:
    """Find each position's runs of consecutive months that ended out of stock. Missing data ends a run."""
    is_restocked = holds(next_month_value("stock_end", "month", POSITION_KEY) > 0)
    return (
        stock.withColumn("restocked", is_restocked)
        .filter("stock_end <= 0")
        .withColumn("spell", consecutive_run_id(POSITION_KEY, "month"))
        .groupBy(*POSITION_KEY, "spell")
        .agg(
            format_month_index(F.min("month")).alias("first_month"),
            format_month_index(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.bool_or("restocked").alias("restocked"),
        )
        .drop("spell")
    )


def with_snapshot_date(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` and drop rows with a null position key or date."""
    dated = attach_dates(snapshots, dates, "date_id", snapshot_date="day")
    return drop_null_rows(dated, *POSITION_KEY, "snapshot_date").select(
        *POSITION_KEY, *_RECENCY_COLUMNS
    )


def latest_snapshots(dated: DataFrame) -> DataFrame:
    """Return the latest snapshot for each position.

    Rows are ordered by snapshot date, then load time, so a restatement supersedes the original but a
    late-arriving older snapshot never replaces a newer one.
    """
    return get_first_per_group(
        dated, POSITION_KEY, [F.desc_nulls_last(name) for name in _RECENCY_COLUMNS]
    )

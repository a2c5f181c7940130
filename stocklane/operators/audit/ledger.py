"""Detect discrepancies in the stock history of individual positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import differs, coalesce_zero
from stocklane.functions.months import format_month_index
from stocklane.operators.history import previous_month_value
from stocklane.operators.stock.positions import POSITION_KEY


def find_ledger_breaks(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Return one row per position, snapshot month and ``kind`` of break, with ``expected`` and ``found`` values.

    * ``carry_over``: opening stock differs from the previous month's closing stock.
    * ``sales_mismatch``: the snapshot's units sold differ from the total of the month's sales lines.
    * ``gap``: the position has earlier snapshots, but none for the previous month.
    """
    snapshots = stock.join(demand, [*POSITION_KEY, "month"], "left").withColumns(
        {
            "last_closing": previous_month_value("stock_end", "month", POSITION_KEY),
            "last_month": F.lag("month").over(
                Window.partitionBy(*POSITION_KEY).orderBy("month")
            ),
            "line_units": coalesce_zero("units"),
            "unknown": F.lit(None).cast("double"),
        }
    )
    breaks = F.array(
        _break_struct(
            "carry_over",
            differs("last_closing", "stock_begin"),
            "last_closing",
            "stock_begin",
        ),
        _break_struct(
            "sales_mismatch",
            differs("line_units", "units_sold"),
            "line_units",
            "units_sold",
        ),
        _break_struct(
            "gap", F.col("month") - F.col("last_month") > 1, "unknown", "unknown"
        ),
    )
    return (
        snapshots.select(*POSITION_KEY, "month", F.inline(breaks))
        .filter("occurs")
        .select(
            *POSITION_KEY,
            format_month_index("month").alias("yearmonth"),
            "kind",
            "expected",
            "found"
        )
    )


def _break_struct(
    kind: str, condition: Column, expected_col: str, actual_col: str
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        condition.alias("occurs"),
        F.col(expected_col).alias("expected"),
        F.col(actual_col).alias("found"),
    )

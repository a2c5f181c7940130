"""Month-end backlog of open purchase order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import total, sum_if
from stocklane.functions.months import (
    Period,
    last_day_of_month,
    month_index_from_date,
    format_month_index,
)
from stocklane.operators.history import explode_month_ranges
from stocklane.operators.procurement.order_lines import with_line_dates


def compute_order_backlog(
    lines: DataFrame, dates: DataFrame, period: Period
) -> DataFrame:
    """Aggregate current order lines into open and overdue totals per supplier at each month end in ``period``.

    Lines that arrived on an unknown date are excluded because their time open cannot be determined.
    """
    open_ranges = (
        with_line_dates(lines, dates)
        .filter(
            "ordered IS NOT NULL AND (date_id_actualarrival IS NULL OR arrived > last_day(ordered))"
        )
        .groupBy(
            "supplier_id",
            month_index_from_date("ordered").alias("first_month"),
            (month_index_from_date("arrived") - 1).alias("last_month"),
            month_index_from_date(F.date_add("expected", 1)).alias("overdue_from"),
        )
        .agg(
            F.count("*").alias("lines"),
            total("order_qty").alias("units"),
            F.min("ordered").alias("oldest"),
        )
    )
    is_overdue = F.col("month") >= F.col("overdue_from")
    return (
        explode_month_ranges(open_ranges, "supplier_id", period)
        .groupBy("supplier_id", "month")
        .agg(
            format_month_index("month").alias("yearmonth"),
            F.sum("lines").alias("open_lines"),
            sum_if(is_overdue, "lines").alias("overdue_lines"),
            F.sum("units").alias("open_units"),
            sum_if(is_overdue, "units").alias("overdue_units"),
            F.datediff(last_day_of_month("month"), F.min("oldest")).alias(
                "oldest_age_days"
            ),
        )
        .drop("month")
    )

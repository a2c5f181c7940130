"""Replenishment planning: net requirements per position from forecasts, stock and open orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import clip, coalesce_zero, truncate_units
from stocklane.functions.months import month_index, month_index_from_date
from stocklane.operators.joins import lookup
from stocklane.operators.procurement.order_lines import with_line_dates
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.policy import TOLERANCE


def plan_replenishment(
    forecasts: DataFrame,
    stock: DataFrame,
    order_lines: DataFrame,
    dates: DataFrame,
    origin_month: int,
) -> DataFrame:
    """Compute the minimum whole units needed per forecast row to end the month with one month of demand in stock.

    The plan starts from the closing stock at month index ``origin_month``. Current order lines open at that point
    count as inbound in their expected arrival month; overdue lines are ignored. Positions without a closing
    stock balance keep their rows, with null planned quantities.
    """
    opening_stock = stock.filter(F.col("month") == origin_month)
    opening_stock = opening_stock.select(
        *POSITION_KEY, clip("stock_end", 0, float("inf")).alias("stock_units")
    )
    was_open = F.isnull("date_id_actualarrival") | (
        month_index_from_date("arrived") > origin_month
    )
    inbound = (
        with_line_dates(order_lines, dates)
        .filter(
            (month_index_from_date("ordered") <= origin_month)
            & was_open
            & (F.col("order_qty") > 0)
        )
        .groupBy(*POSITION_KEY, month_index_from_date("expected").alias("month"))
        .agg(F.sum("order_qty").alias("inbound_units"))
    )
    plan_inputs = forecasts.select(
        *POSITION_KEY,
        "yearmonth",
        "forecast_units",
        month_index("yearmonth").alias("month")
    )
    plan_inputs = lookup(
        lookup(plan_inputs, opening_stock, *POSITION_KEY),
        inbound,
        *POSITION_KEY,
        "month"
    )

    # The cumulative planned quantity is the running maximum of the shortfall, rounded up.
    window = Window.partitionBy(*POSITION_KEY).orderBy("month")
    projected_stock = F.col("stock_units") + F.sum(
        coalesce_zero("inbound_units") - F.col("forecast_units")
    ).over(window)
    shortfall = clip(
        F.col("forecast_units") - TOLERANCE - F.col("unplanned"), 0, float("inf")
    )
    cumulative_planned = F.col("planned")
    return (
        plan_inputs.withColumns(
            {
                "inbound_units": coalesce_zero("inbound_units"),
                "unplanned": projected_stock,
            }
        )
        .withColumn(
            "planned",
            F.max(truncate_units(shortfall) + (shortfall % 1 > 0).cast("int")).over(
                window
            ),
        )
        .withColumn(
            "planned_units",
            cumulative_planned - F.lag(cumulative_planned, 1, 0.0).over(window),
        )
        .withColumn("closing_units", F.col("unplanned") + cumulative_planned)
        .drop("month", "unplanned", "planned")
    )

"""Estimates of sales lost to stockouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import clip, positive_part, safe_divide, total
from stocklane.functions.months import format_month_index
from stocklane.operators.joins import drop_null_rows, lookup
from stocklane.operators.stock.positions import POSITION_KEY, with_position_month

BASELINE_MONTHS = 12


def estimate_lost_sales(
    stock: DataFrame, sales: DataFrame, dates: DataFrame
) -> DataFrame:
    """Estimate lost units and gross profit for each position and month that ended out of stock.

    The baseline is mean units sold over the previous 12 months, counting only months that ended in stock.
    Lost units are valued at the product's gross profit per unit sold that year. Estimates are null without
    a baseline; lost profit is also null if the product had no sales that year.
    """
    year = F.floor(F.col("month") / 12).alias("year")
    units = total("units_sold")
    unit_profits = with_position_month(sales, dates).groupBy("product_id", year)
    unit_profits = unit_profits.agg(
        F.when(units > 0, safe_divide(total("gross_profit"), units)).alias(
            "unit_profit"
        )
    )

    baseline_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("month")
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    units_sold = positive_part("units_sold")
    in_stock_sales = F.when(F.col("stock_end") > 0, units_sold)
    baselines = drop_null_rows(stock, "stock_end", "units_sold").select(
        *POSITION_KEY,
        format_month_index("month").alias("yearmonth"),
        units_sold.alias("units_sold"),
        F.count(in_stock_sales)
        .over(baseline_window)
        .cast("int")
        .alias("baseline_months"),
        F.avg(in_stock_sales).over(baseline_window).alias("expected_units"),
        "stock_end",
        year,
    )
    lost_units = clip(F.col("expected_units") - F.col("units_sold"), 0, float("inf"))
    return (
        lookup(baselines.filter("stock_end <= 0"), unit_profits, "product_id", "year")
        .withColumns(
            {"lost_units": lost_units, "lost_profit": lost_units * F.col("unit_profit")}
        )
        .drop("stock_end", "year", "unit_profit")
    )

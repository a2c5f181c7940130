"""Monthly demand forecasts: each position's smoothed level multiplied by its category's seasonal index.

A single position's sales are too sparse to estimate seasonality, so it is estimated per category. ``demand`` is the
monthly demand per position, and ``origin`` is the index of the last month of history available to the forecast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import (
    MAX_MEASURE_VALUE,
    clip,
    safe_divide,
    total,
    sum_if,
)
from stocklane.functions.months import format_month_index
from stocklane.operators.joins import join_null_safe, lookup_attributes
from stocklane.operators.stock.positions import POSITION_KEY

LEVEL_MONTHS = 12
"""Lookback window for the level, ending at the origin. Positions with no sale lines in it are not forecast."""

LEVEL_DECAY = 0.85
"""Exponential decay factor for the level: the weight of a month relative to the following month."""

SEASON_PRIOR_UNITS = 200
"""Additive smoothing per calendar month, which shrinks the seasonal indexes of low-volume categories towards 1."""


def compute_seasonal_indexes(
    demand: DataFrame, products: DataFrame, origin: int
) -> DataFrame:
    """Compute each category's ``season`` array: seasonal indexes for January to December, with a mean of 1.

    Only complete years of a position's history are used, counted back from the origin. Otherwise new listings and
    delistings would be mistaken for seasonality.
    """
    month = F.col("month")
    position_window = Window.partitionBy(*POSITION_KEY)
    year_end = month + (origin - month) % 12
    in_whole_year = (F.min(month).over(position_window) <= year_end - 11) & (
        F.max(month).over(position_window) >= year_end
    )
    product_demand = (
        demand.filter(month <= origin)
        .withColumn("in_whole_year", in_whole_year)
        .filter("in_whole_year")
        .groupBy("product_id", (month % 12).alias("month_of_year"))
        .agg(F.sum(_non_negative_demand("units")).alias("units"))
    )
    smoothed_mean = total("units") / 12 + SEASON_PRIOR_UNITS
    factors = [
        (sum_if(F.col("month_of_year") == i, "units") + SEASON_PRIOR_UNITS)
        / smoothed_mean
        for i in range(12)
    ]
    return (
        lookup_attributes(product_demand, products, "product_id", "category")
        .groupBy("category")
        .agg(F.array(*factors).alias("season"))
    )


def forecast_demand(
    demand: DataFrame, products: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Forecast demand for the ``horizon`` months after the origin.

    Each row has ``forecast_units``, the month's ``actual_units``, and ``origin_units`` as the naive baseline.
    """
    start = origin - LEVEL_MONTHS + 1
    month = F.col("month")
    monthly_sums = [
        F.expr(f"sum(IF(month = {index}, units, 0))")
        for index in range(start, origin + horizon + 1)
    ]
    positions = (
        demand.groupBy(*POSITION_KEY)
        .agg(
            F.array(*monthly_sums).alias("sold"),
            F.greatest(F.min(month), F.lit(start)).alias("first_month"),
            F.bool_or(month.between(start, origin)).alias("is_selling"),
        )
        .filter("is_selling")
    )
    positions = lookup_attributes(positions, products, "product_id", "category")
    positions = join_null_safe(
        positions,
        compute_seasonal_indexes(demand, products, origin),
        ["category"],
        "left",
    )

    def get_units_sold(index: Column) -> Column:
        return F.get("sold", index - start)

    def get_seasonal_factor(index: Column) -> Column:
        return F.coalesce(F.get("season", index % 12), F.lit(1.0))

    def sum_with_decay(value_fn: Callable[[Column], Column]) -> Column:
        history_months = F.sequence("first_month", F.lit(origin))
        return F.aggregate(
            history_months,
            F.lit(0.0),
            lambda acc, index: acc * LEVEL_DECAY + value_fn(index),
        )

    deseasonalised_sum = sum_with_decay(
        lambda index: _non_negative_demand(get_units_sold(index))
        / get_seasonal_factor(index)
    )
    total_weight = sum_with_decay(lambda _: F.lit(1.0))
    return (
        positions.withColumn("level", deseasonalised_sum / total_weight)
        .withColumn(
            "month", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon)))
        )
        .select(
            *POSITION_KEY,
            format_month_index(month).alias("yearmonth"),
            (F.col("level") * get_seasonal_factor(month)).alias("forecast_units"),
            get_units_sold(month).alias("actual_units"),
            get_units_sold(F.lit(origin)).alias("origin_units"),
        )
    )


def compute_forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the model and the naive baseline, and their ratio.

    The naive baseline repeats the origin month's units.
    """
    model_sse = total((F.col("forecast_units") - F.col("actual_units")) ** 2)
    naive_sse = total((F.col("origin_units") - F.col("actual_units")) ** 2)
    return forecasts.agg(
        F.count("*").alias("n_rows"),
        model_sse.alias("squared_error"),
        naive_sse.alias("naive_squared_error"),
        safe_divide(model_sse, naive_sse).alias("error_ratio"),
    )


def _non_negative_demand(units: Column | str) -> Column:
    """Clip units so that a month in which voided lines exceed sales counts as zero demand."""
    return clip(units, 0, MAX_MEASURE_VALUE)

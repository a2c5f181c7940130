"""Reorder points: the stock level at which a position must reorder to avoid a stockout during the lead time."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import clip, holds
from stocklane.functions.months import Period, month_index
from stocklane.operators.calendar import filter_to_period
from stocklane.operators.joins import drop_null_rows, lookup, union_tables
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.policy import DAYS_PER_MONTH


def compute_reorder_points(
    stock: DataFrame,
    order_lines: DataFrame,
    dates: DataFrame,
    year: int,
    service_level: float = 0.95,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Compute safety stock and the reorder point for each position with a year-end stock balance.

    Demand comes from the position's monthly sales in the year, and lead times from the product's current order
    lines delivered that year. Safety stock covers the variance of both, so that a ``service_level`` fraction of
    orders arrive before a stockout. Both results are null if the product had no deliveries in the year.

    If a position has ``forecasts`` for later months, their mean replaces the historical mean demand.
    """
    period = Period.year(year)
    units_sold = clip("units_sold", 0, float("inf"))
    demand_df = stock.filter(period.has_index("month"))
    mean_demand = F.avg(units_sold)
    if forecasts is not None:
        future_demand = forecasts.filter(month_index("yearmonth") > period.last).select(
            *POSITION_KEY, "forecast_units"
        )
        demand_df = union_tables(demand_df, future_demand)
        mean_demand = F.coalesce(F.avg("forecast_units"), mean_demand)
    positions = demand_df.groupBy(*POSITION_KEY).agg(
        F.max(F.when(F.col("month") == period.last, F.col("stock_end"))).alias(
            "stock_units"
        ),
        mean_demand.alias("monthly_demand"),
        F.var_pop(units_sold).alias("demand_variance"),
    )
    lead_times = (
        filter_to_period(order_lines, dates, "date_id_actualarrival", period)
        .filter("lead_time_days_actual >= 0")
        .groupBy("product_id")
        .agg(
            F.avg("lead_time_days_actual").alias("lead_time_days"),
            F.var_pop(F.col("lead_time_days_actual") / DAYS_PER_MONTH).alias(
                "lead_variance"
            ),
        )
    )

    demand = F.col("monthly_demand")
    lead_time_months = F.col("lead_time_days") / DAYS_PER_MONTH
    lead_time_demand_stddev = F.sqrt(
        lead_time_months * F.col("demand_variance") + demand**2 * F.col("lead_variance")
    )
    safety_stock = NormalDist().inv_cdf(service_level) * lead_time_demand_stddev
    reorder_point = demand * lead_time_months + safety_stock
    return lookup(
        drop_null_rows(positions, "stock_units"), lead_times, "product_id"
    ).select(
        *POSITION_KEY,
        "stock_units",
        "monthly_demand",
        "lead_time_days",
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        holds(F.col("stock_units") < reorder_point).alias("below_reorder_point"),
    )

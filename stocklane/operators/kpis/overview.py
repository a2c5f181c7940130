"""The four headline KPIs of the executive overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide, total
from stocklane.operators.joins import union_tables
from stocklane.operators.kpis.distribution import event_weighted_mean
from stocklane.operators.kpis.replenishment import fill_rate


def build_executive_overview(
    stock: DataFrame, suppliers: DataFrame, lanes: DataFrame, year: int
) -> DataFrame:
    """Return one row with trapped capital, zero-stock share, fill rate and late shipment share, even for empty input.

    The inputs are the given year's stock exposure by category, supplier rows and monthly lane rows.
    """
    zero_stock_share = safe_divide(F.sum("zero_positions"), F.sum("active_positions"))
    kpis = union_tables(
        stock.agg(
            total("trapped_value").alias("capital_trapped"),
            zero_stock_share.alias("zero_stock_share"),
        ),
        fill_rate(suppliers, year).select("fill_rate"),
        lanes.agg(event_weighted_mean("late_share").alias("sla_breach_share")),
    )
    return kpis.agg(
        F.lit(year).alias("year"), *(F.max(name).alias(name) for name in kpis.columns)
    )

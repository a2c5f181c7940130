"""Inventory loss metrics: transit damage, shrinkage and returns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide, total, sum_if
from stocklane.functions.months import Period
from stocklane.operators.calendar import filter_to_period
from stocklane.operators.joins import lookup_attributes, union_tables

# Source fact table -> (date key to filter on, measure columns).
LOSS_SOURCES = {
    "fact_sales": ("date_id", ("units_sold", "net_sales", "gross_profit")),
    "fact_returns": ("date_id_return", ("return_qty",)),
    "fact_inventory_snapshot": ("date_id", ("units_shrinkage",)),
    "fact_logistics_events": ("date_id_event", ("units_moved", "units_damaged")),
}


def compute_losses_by_category(
    facts: Mapping[str, DataFrame], dates: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Compute annual return, shrinkage and damage rates and the cost of lost units per category.

    Return and shrinkage rates are per unit sold; the damage rate is per unit moved. Shrinkage and damage are
    valued at the product's cost of goods per unit sold. Losses for products with no sales or a null
    ``product_id`` are reported as ``uncosted_units``. Duplicate rows are counted, consistent with the marts.
    """
    source_dfs = [
        facts[name].selectExpr("product_id", f"{date_key} AS date_id", *measures)
        for name, (date_key, measures) in LOSS_SOURCES.items()
    ]
    product_totals = (
        filter_to_period(union_tables(*source_dfs), dates, "date_id", Period.year(year))
        .groupBy("product_id")
        .agg(
            *(
                total(name).alias(name)
                for _, measures in LOSS_SOURCES.values()
                for name in measures
            )
        )
    )

    lost_units = F.col("units_shrinkage") + F.col("units_damaged")
    has_cost = (F.col("units_sold") > 0) & F.isnotnull("product_id")
    unit_cost = safe_divide(F.col("net_sales") - F.col("gross_profit"), "units_sold")
    return (
        lookup_attributes(product_totals, products, "product_id", "category")
        .groupBy("category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            safe_divide(F.sum("return_qty"), F.sum("units_sold")).alias("return_rate"),
            safe_divide(F.sum("units_shrinkage"), F.sum("units_sold")).alias(
                "shrinkage_rate"
            ),
            safe_divide(F.sum("units_damaged"), F.sum("units_moved")).alias(
                "damage_rate"
            ),
            F.sum(lost_units).alias("lost_units"),
            sum_if(has_cost, lost_units * unit_cost).alias("lost_value"),
            sum_if(~has_cost, lost_units).alias("uncosted_units"),
        )
    )

"""Inventory capital metrics: stock aging, turnover and rebalancing between stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.bands import CoverageThresholds
from stocklane.functions.measures import (
    coalesce_zero,
    positive_part,
    safe_divide,
    total,
    sum_if,
    truncate_units,
)
from stocklane.functions.months import Period
from stocklane.operators.calendar import filter_to_period
from stocklane.operators.joins import drop_null_rows, lookup_attributes
from stocklane.operators.ordered import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    allocate_in_order,
)
from stocklane.operators.stock.positions import POSITION_KEY

# Output column -> inclusive (min, max) age in months.
AGE_BUCKETS = {
    "units_0_2": (0, 2),
    "units_3_5": (3, 5),
    "units_6_11": (6, 11),
    "units_12_plus": (12, float("inf")),
}


def compute_age_profile(stock: DataFrame, year: int) -> DataFrame:
    """Split each position's year-end stock into age buckets by replenishment month.

    Assumes FIFO, so the remaining stock is attributed to the most recent receipts. Stock not covered
    by any recorded receipt is reported as ``units_unexplained``.
    """
    year_end_month = Period.year(year).last
    age = year_end_month - F.col("month")
    receipts = positive_part("units_replenished")
    recency_window = Window.partitionBy(*POSITION_KEY).orderBy(F.desc("month"))
    history = stock.filter(age >= 0).withColumns(
        {
            "stock_units": F.first(F.when(age == 0, F.col("stock_end"))).over(
                recency_window.rowsBetween(*CUMULATIVE_FRAME)
            ),
            "newer_receipts": coalesce_zero(
                F.sum(receipts).over(recency_window.rowsBetween(*PRECEDING_FRAME))
            ),
        }
    )
    allocated_units = positive_part(
        F.least(receipts, F.col("stock_units") - F.col("newer_receipts"))
    )
    stock_units = F.max("stock_units")
    return (
        history.filter("stock_units > 0")
        .groupBy(*POSITION_KEY)
        .agg(
            stock_units.alias("stock_units"),
            *(
                sum_if(age.between(*bounds), allocated_units).alias(name)
                for name, bounds in AGE_BUCKETS.items()
            ),
            positive_part(stock_units - F.sum(receipts)).alias("units_unexplained"),
        )
    )


def plan_rebalancing_transfers(
    stock: DataFrame, year: int, limits: CoverageThresholds = CoverageThresholds()
) -> DataFrame:
    """Plan year-end transfers of whole units from overstocked to understocked stores, per product.

    Surplus is the stock above the upper coverage threshold; deficit is the gap to the lower threshold.
    The largest surplus is allocated to the largest deficit first.
    """
    on_hand = positive_part("stock_end")
    units_sold = positive_part("units_sold")
    surplus = on_hand - limits.most_stock(units_sold)
    deficit = limits.least_stock(units_sold) - on_hand
    units = F.greatest(surplus, deficit)
    imbalances = (
        drop_null_rows(stock, "stock_end", "units_sold")
        .filter(Period.year_end(year).has_index("month") & (units >= 1))
        .withColumns(
            {
                "party": F.col("store_id"),
                "gives": surplus > 0,
                "units": truncate_units(units),
            }
        )
        .select("product_id", "party", "gives", "units")
    )
    transfers = allocate_in_order(
        imbalances, ["product_id"], [F.desc("units"), "party"]
    )
    return transfers.withColumnsRenamed(
        {"giver": "from_store_id", "taker": "to_store_id"}
    )


def compute_turnover_by_category(
    sales: DataFrame,
    snapshots: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    year: int,
) -> DataFrame:
    """Compute annual inventory turnover and gross margin return on inventory (GMROI) per category.

    Average stock is valued at the product's cost of goods per unit sold, so products with no sales are excluded.
    """
    period = Period.year(year)
    product_sales = (
        drop_null_rows(filter_to_period(sales, dates, "date_id", period), "product_id")
        .groupBy("product_id")
        .agg(
            total("units_sold").alias("units"),
            (total("net_sales") - total("gross_profit")).alias("cost"),
            total("gross_profit").alias("profit"),
        )
        .filter("units > 0")
    )
    average_stock = (
        filter_to_period(snapshots, dates, "date_id", period)
        .groupBy(*POSITION_KEY, "month")
        .agg(F.max("stock_end").alias("stock"))
        .groupBy("product_id")
        .agg((total("stock") / 12).alias("average_stock"))
    )

    cost = F.sum("cost").cast("double")
    profit = F.sum("profit").cast("double")
    stock_value = total(F.col("average_stock") * safe_divide("cost", "units"))
    return (
        lookup_attributes(
            product_sales.join(average_stock, "product_id", "left"),
            products,
            "product_id",
            "category",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            cost.alias("cost_of_goods"),
            profit.alias("gross_profit"),
            stock_value.alias("avg_stock_value"),
            safe_divide(cost, stock_value).alias("turns"),
            safe_divide(profit, stock_value).alias("margin_return"),
        )
    )

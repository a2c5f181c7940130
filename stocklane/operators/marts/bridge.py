"""The bridge mart: sales, returns, stock and purchase receipts per product, store and month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.cells import MONEY_TOTAL_TYPE
from stocklane.functions.measures import safe_divide
from stocklane.operators.calendar import attach_dates
from stocklane.operators.conform import get_present_columns
from stocklane.operators.grouping import group_by_grain
from stocklane.operators.joins import drop_null_rows, union_tables
from stocklane.operators.marts.inventory import with_position_attributes

BRIDGE_GRAIN = ("product_id", "store_id", "yearmonth")
BRIDGE_MEASURES = (
    "units_sold_month",
    "net_sales_month",
    "gross_profit_month",
    "return_qty_month",
    "units_replenished_month",
    "units_shrinkage_month",
    "stock_end_month",
    "po_qty_ordered_month",
    "po_qty_received_month",
    "po_lt_actual_avg",
)

# Date key that assigns each row to a month: returns use the return date, orders the actual arrival date.
BRIDGE_DATE_KEYS = {
    "fact_sales": "date_id",
    "fact_returns": "date_id_return",
    "fact_inventory_snapshot": "date_id",
    "fact_purchase_orders": "date_id_actualarrival",
}
BRIDGE_FACTS = tuple(BRIDGE_DATE_KEYS)

# Row-level measures per fact table. Missing values are coalesced to 0 while the other facts' columns stay
# null, so a plain sum is 0 when a fact has only null values and null when it has no rows.
_FACT_MEASURE_EXPRS = {
    "fact_sales": (
        "coalesce(units_sold, 0) AS units_sold_month",
        "coalesce(net_sales, 0) AS net_sales_month",
        "coalesce(gross_profit, 0) AS gross_profit_month",
    ),
    "fact_returns": ("coalesce(return_qty, 0) AS return_qty_month",),
    "fact_inventory_snapshot": (
        "coalesce(units_replenished, 0) AS units_replenished_month",
        "coalesce(units_shrinkage, 0) AS units_shrinkage_month",
        "stock_end AS stock_end_month",
    ),
    "fact_purchase_orders": (
        "coalesce(order_qty, 0) AS po_qty_ordered_month",
        "coalesce(received_qty, 0) AS po_qty_received_month",
        "lead_time_days_actual AS lead_time_sum",
        "bigint(lead_time_days_actual IS NOT NULL) AS lead_time_count",
    ),
}

_MONEY_MEASURES = ("net_sales_month", "gross_profit_month")


def monthly_totals(facts: Mapping[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Aggregate any of the four facts, keyed by name, into mergeable totals per product, store and computed month.

    The facts are unioned and grouped once, so only one shuffle is needed. This also limits skew: a product
    with a third of all sales is distributed across its stores and months.
    """
    projected = [
        fact.selectExpr(
            "product_id",
            "store_id",
            f"{BRIDGE_DATE_KEYS[name]} AS date_id",
            *_FACT_MEASURE_EXPRS[name],
        )
        for name, fact in facts.items()
    ]
    # Attach dates before the union so each row is built once, not twice, between the scan and the shuffle.
    dated = union_tables(
        *(
            attach_dates(fact, calendar, "date_id", yearmonth="computed_month")
            for fact in projected
        )
    )
    return merge_monthly_totals(dated.drop("date_id"))


def merge_monthly_totals(totals: DataFrame) -> DataFrame:
    """Merge totals by product, store and month. Flows are summed; closing stock is semi-additive and uses max."""
    agg_exprs = {
        name: F.sum(name) for name in totals.columns if name not in BRIDGE_GRAIN
    }
    for name in get_present_columns(totals, _MONEY_MEASURES):
        agg_exprs[name] = agg_exprs[name].cast(MONEY_TOTAL_TYPE)
    if "stock_end_month" in agg_exprs:
        agg_exprs["stock_end_month"] = F.max("stock_end_month")
    return group_by_grain(totals, *BRIDGE_GRAIN).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def compute_monthly_measures(totals: DataFrame) -> DataFrame:
    """Derive the mart's measures from totals, for every month with a row in at least one fact."""
    derived = {
        name: F.col(name).cast("double")
        for name in get_present_columns(totals, _MONEY_MEASURES)
    }
    if "lead_time_sum" in totals.columns:
        derived["po_lt_actual_avg"] = safe_divide("lead_time_sum", "lead_time_count")
    measures = totals.withColumns(derived)
    return measures.selectExpr(
        *BRIDGE_GRAIN, *get_present_columns(measures, BRIDGE_MEASURES)
    )


def get_months_with_sales(totals: DataFrame) -> DataFrame:
    """Return the mart's keys and measures for product-store months with at least one sales line."""
    return drop_null_rows(compute_monthly_measures(totals), "units_sold_month")


def build_bridge_mart(
    totals: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    extra_product_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the mart from months with sales, joining product and store attributes after aggregation."""
    return with_position_attributes(
        get_months_with_sales(totals), products, stores, extra_product_columns
    )

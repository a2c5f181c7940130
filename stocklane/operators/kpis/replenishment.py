"""Purchase order KPIs: fill rate, and underfill by product and supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import positive_part, safe_divide, total
from stocklane.functions.months import Period
from stocklane.operators.joins import drop_null_rows, lookup
from stocklane.operators.ordered import with_running_totals


def fill_rate(suppliers: DataFrame, year: int) -> DataFrame:
    """Compute total units received / total units ordered. Expects one scorecard row per supplier for the year."""
    ordered = total("po_units_ordered_year")
    received = total("po_units_received_year")
    return suppliers.agg(
        F.lit(year).alias("year"),
        ordered.alias("units_ordered"),
        received.alias("units_received"),
        safe_divide(received, ordered).alias("fill_rate"),
    )


def compute_receipt_shortfalls(receipts: DataFrame, year: int) -> DataFrame:
    """Compute the year's shortfall per position and month. Over-deliveries in other rows do not offset it."""
    shortfall = positive_part(
        F.col("po_qty_ordered_month") - F.col("po_qty_received_month")
    )
    return receipts.filter(Period.year(year).has_month("yearmonth")).withColumns(
        {"units_ordered": F.col("po_qty_ordered_month"), "underfill_units": shortfall}
    )


def aggregate_underfill(shortfalls: DataFrame, group_column: str) -> DataFrame:
    """Sum ordered and undelivered units by ``group_column`` and compute the underfill share."""
    units_ordered = F.sum("units_ordered")
    underfill_units = F.sum("underfill_units")
    return shortfalls.groupBy(group_column).agg(
        units_ordered.alias("units_ordered"),
        underfill_units.alias("underfill_units"),
        safe_divide(underfill_units, units_ordered).alias("underfill_share"),
    )


def aggregate_underfill_by_subcategory(
    shortfalls: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ordered and undelivered units by subcategory, pre-aggregating by product before the dimension join."""
    per_product = aggregate_underfill(shortfalls, "product_id")
    with_subcategory = lookup(
        per_product, products.select("product_id", "subcategory"), "product_id"
    )
    return aggregate_underfill(with_subcategory, "subcategory")


def compute_underfill_concentration(suppliers: DataFrame) -> DataFrame:
    """Rank one year's suppliers by undelivered units, with individual and cumulative shares."""
    shortfall = positive_part(
        F.col("po_units_ordered_year") - F.col("po_units_received_year")
    )
    shortfalls = drop_null_rows(
        suppliers, "supplier_id", "po_units_ordered_year"
    ).select("supplier_id", shortfall.alias("underfill_units"))
    ranked = with_running_totals(
        shortfalls,
        {"supplier_rank": F.lit(1), "running_units": F.col("underfill_units")},
        order=[F.desc("underfill_units"), "supplier_id"],
    )
    return ranked.select(
        "supplier_id",
        "underfill_units",
        "supplier_rank",
        safe_divide("underfill_units", "running_units_overall").alias(
            "underfill_share"
        ),
        safe_divide("running_units", "running_units_overall").alias("running_share"),
    )

"""Approximate queries. Those that take a ``summary_dir`` store their sketch there and query the stored copy."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.operators import sketches
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

POSITION_SKETCHES = "selling_position_sketches"
ORDER_KEY_FILTER = "order_key_filter"


def approx_selling_positions(
    spark: SparkSession, input_dir: PathLike, summary_dir: PathLike | None = None
) -> DataFrame:
    """Estimate the distinct count of positions with sales per category, at monthly, yearly and all-time grain.

    One sketch is stored per category and month. Yearly and all-time estimates only merge those sketches.
    """
    warehouse = Warehouse(spark, input_dir)
    sales = warehouse.table("fact_sales")
    products = warehouse.table("dim_product")
    sketch_df = sketches.selling_position_sketches(sales, warehouse.dates, products)
    return sketches.estimate_selling_positions(
        OutputFolder(spark, summary_dir).write(POSITION_SKETCHES, sketch_df)
    )


def approx_lead_time_quantiles(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Estimate median and tail lead times per supplier and year to complement the scorecard's averages."""
    warehouse = Warehouse(spark, input_dir)
    return sketches.estimate_lead_time_quantiles(
        warehouse.table("fact_purchase_orders"), warehouse.dates
    )


def approx_linkage_screen(
    spark: SparkSession, input_dir: PathLike, summary_dir: PathLike | None = None
) -> DataFrame:
    """Store a Bloom filter of all order keys and use it to find invoice lines with no matching order.

    Every reported line is definitely unmatched. Bloom filter false positives hide about 1 in 400 unmatched lines.
    """
    orders = Warehouse(spark, input_dir).table("fact_purchase_orders")
    outputs = OutputFolder(spark, summary_dir)
    outputs.write(
        ORDER_KEY_FILTER,
        sketches.order_key_filter(orders, expected_keys=orders.count()),
    )
    return screen_invoices(spark, input_dir, outputs.location)


def screen_invoices(
    spark: SparkSession, input_dir: PathLike, summary_dir: PathLike
) -> DataFrame:
    """Find unmatched invoice lines using a stored Bloom filter of order keys, without scanning the orders."""
    invoices = Warehouse(spark, input_dir).table("fact_supplier_invoices")
    return sketches.find_unmatched_invoice_lines(
        invoices, OutputFolder(spark, summary_dir).read(ORDER_KEY_FILTER)
    )

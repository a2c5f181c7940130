"""Queries upstream and downstream of the marts: intermediate aggregates, extracts and drill-downs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.functions.measures import holds
from stocklane.operators.marts.bridge import compute_monthly_measures
from stocklane.operators.marts.inventory import STORE_ATTRIBUTES
from stocklane.operators.marts.lanes import (
    classify_shipments,
    conform_shipments,
    filter_dc_to_store_lanes,
    summarize_flows,
)
from stocklane.operators.marts.scorecard import with_invoice_dates
from stocklane.plans.marts.access import DerivedMarts, open_marts
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse


def sales_monthly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Aggregate units sold, net sales and gross profit per product, store and month."""
    return _load_monthly_measures(spark, input_dir, "fact_sales")


def returns_monthly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Aggregate returned units per product, store and return month, including months without sales."""
    return _load_monthly_measures(spark, input_dir, "fact_returns")


def inventory_monthly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Aggregate replenishment, shrinkage and maximum closing stock per product, store and month."""
    return _load_monthly_measures(spark, input_dir, "fact_inventory_snapshot")


def po_monthly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Aggregate ordered units, received units and mean lead time per product, store and arrival month."""
    return _load_monthly_measures(spark, input_dir, "fact_purchase_orders")


def supplier_po_yearly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return the scorecard's delivery measures, one row per supplier and order year."""
    return DerivedMarts(Warehouse(spark, input_dir)).order_years()


def supplier_invoice_yearly(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return the scorecard's payment measures, one row per supplier and invoice year."""
    return DerivedMarts(Warehouse(spark, input_dir)).invoice_years()


def invoice_payment_delay(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return each invoice line's dates and computed payment delay, flagging mismatches with the stored delay."""
    warehouse = Warehouse(spark, input_dir)
    invoices = warehouse.table("fact_supplier_invoices", absent_as_null=True)
    return with_invoice_dates(invoices, warehouse.calendar).select(
        "invoice_id",
        "supplier_id",
        "po_id",
        "po_line_id",
        "invoice_date",
        "due_date",
        "paid_date",
        "delay_days",
        "is_payment_late",
        holds(F.col("delay_days") != F.col("payment_delay_days")).alias(
            "stored_differs"
        ),
    )


def flow_classify(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return each shipment with its flow type and its origin and destination attributes."""
    warehouse = Warehouse(spark, input_dir)
    shipments = conform_shipments(warehouse.raw("fact_logistics_events"))
    endpoint_columns = [
        f"{prefix}_{attribute}"
        for prefix in ("from", "to")
        for attribute in STORE_ATTRIBUTES
    ]
    return classify_shipments(shipments, warehouse.table("dim_store")).select(
        "event_id", "from_store_id", "to_store_id", "flow_type", *endpoint_columns
    )


def dc_flows_summary(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize events, units, damage, lateness and transit time by flow type."""
    return summarize_flows(open_marts(spark, input_dir, marts_dir).lanes())


def dc_to_store_flows(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Filter the monthly lane mart to lanes from distribution centres to stores."""
    return filter_dc_to_store_lanes(open_marts(spark, input_dir, marts_dir).lanes())


def _load_monthly_measures(
    spark: SparkSession, input_dir: PathLike, fact_name: str
) -> DataFrame:
    return compute_monthly_measures(
        DerivedMarts(Warehouse(spark, input_dir)).monthly_totals([fact_name])
    )

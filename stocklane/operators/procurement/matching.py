"""Three-way matching of invoices against ordered and received quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.operators.joins import union_tables
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY, has_line_key

_QUANTITY_COLUMNS = ("order_qty", "received_qty")


def union_order_line_records(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the invoice and order rows that have an order line key. Supports batch and streaming inputs."""
    billed = invoices.selectExpr(*ORDER_LINE_KEY, "true AS is_invoice", "invoice_id")
    return union_tables(
        billed,
        orders.selectExpr(*ORDER_LINE_KEY, "false AS is_invoice", *_QUANTITY_COLUMNS),
    ).filter(has_line_key())


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate each order line's records to one row per invoice and one for all versions of the line."""
    return sightings.groupBy(*ORDER_LINE_KEY, "is_invoice", "invoice_id").agg(
        *_max_quantity_exprs()
    )


def match_invoices(merged_sightings: DataFrame) -> DataFrame:
    """Return one row per billed line, with a ``status`` showing whether it was ordered and received in full."""
    status = F.expr("""CASE WHEN bool_and(is_invoice) THEN 'no_order'
                WHEN coalesce(max(received_qty), 0) <= 0 THEN 'not_received'
                WHEN max(received_qty) < max(order_qty) THEN 'short'
                ELSE 'matched' END""")
    return (
        merged_sightings.groupBy(*ORDER_LINE_KEY)
        .agg(
            F.count("invoice_id").alias("invoices"),
            *_max_quantity_exprs(),
            status.alias("status"),
            F.bool_or("is_invoice").alias("is_billed"),
        )
        .filter("is_billed")
        .drop("is_billed")
    )


def _max_quantity_exprs() -> list[Column]:
    return [F.max(name).alias(name) for name in _QUANTITY_COLUMNS]

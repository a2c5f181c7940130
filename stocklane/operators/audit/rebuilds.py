"""Recompute mart metrics from the raw fact tables for reconciliation.

These functions deliberately avoid the mart builders' aggregations, since reusing them would reproduce
their bugs. Where a rebuild uses a different source column than the mart, a mismatch indicates a data
quality issue, such as a ledger whose stored delays disagree with its dates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.errors import MissingColumnsError
from stocklane.functions.measures import coalesce_zero, total
from stocklane.operators.calendar import attach_dates
from stocklane.operators.conform import get_present_columns
from stocklane.operators.grouping import group_by_grain
from stocklane.operators.joins import join_null_safe, union_tables
from stocklane.operators.marts.bridge import BRIDGE_DATE_KEYS, BRIDGE_GRAIN
from stocklane.operators.marts.lanes import (
    LANE_GRAIN,
    ROUTING_COLUMNS,
    classify_shipments,
    conform_shipments,
    resolve_shipment_columns,
)
from stocklane.operators.marts.scorecard import SCORECARD_GRAIN

Aggregates = Mapping[str, tuple[Callable[[str], Column], str]]
"""Maps each mart metric to the aggregate function and raw column used to recompute it."""

_BRIDGE_SOURCES: dict[str, Aggregates] = {
    "fact_sales": {
        "units_sold_month": (total, "units_sold"),
        "net_sales_month": (total, "net_sales"),
        "gross_profit_month": (total, "gross_profit"),
    },
    "fact_returns": {"return_qty_month": (total, "return_qty")},
    "fact_inventory_snapshot": {
        "units_replenished_month": (total, "units_replenished"),
        "units_shrinkage_month": (total, "units_shrinkage"),
        "stock_end_month": (F.max, "stock_end"),
    },
    "fact_purchase_orders": {
        "po_qty_ordered_month": (total, "order_qty"),
        "po_qty_received_month": (total, "received_qty"),
    },
}


def rebuild_bridge(facts: Mapping[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Recompute the bridge mart's keys and additive measures.

    Unlike the mart, this falls back to the stored month and deduplicates calendar rows.
    """
    months = calendar.select("date_id", "yearmonth").distinct()
    fact_dfs, metrics = [], []
    for fact_index, (name, agg_specs) in enumerate(_BRIDGE_SOURCES.items()):
        measure_columns = get_present_columns(
            facts[name], (column for _, column in agg_specs.values())
        )
        keys = ("product_id", "store_id", f"{BRIDGE_DATE_KEYS[name]} AS date_id")
        fact = facts[name].selectExpr(*keys, f"{fact_index} AS fact", *measure_columns)
        fact_dfs.append(attach_dates(fact, months, "date_id", yearmonth="yearmonth"))
        has_rows = F.bool_or(F.col("fact") == fact_index)
        metrics += [
            F.when(has_rows, agg_expr).cast("double").alias(metric)
            for metric, agg_expr in _get_available_aggregates(
                facts[name], agg_specs
            ).items()
        ]
    return (
        group_by_grain(union_tables(*fact_dfs), *BRIDGE_GRAIN)
        .agg(F.bool_or(F.col("fact") == 0).alias("has_sales"), *metrics)
        .filter("has_sales")
        .drop("has_sales")
    )


def rebuild_scorecard(
    orders: DataFrame,
    invoices: DataFrame,
    calendar: DataFrame,
    count_mode: str = "lines",
) -> DataFrame:
    """Recompute the scorecard metrics from the source-provided line IDs, late flags and stored delays."""
    count_specs = {
        "lines": (F.count, "po_line_id"),
        "orders": (F.count_distinct, "po_id"),
    }
    order_metrics = _aggregate_to_grain(
        attach_dates(orders, calendar, "date_id_po", year="year"),
        SCORECARD_GRAIN,
        {
            "po_lines_count": count_specs[count_mode],
            "po_units_ordered_year": (total, "order_qty"),
            "po_units_received_year": (total, "received_qty"),
            "po_lt_planned_avg": (F.avg, "lead_time_days_planned"),
            "po_lt_actual_avg": (F.avg, "lead_time_days_actual"),
            "po_late_count": (
                total,
                "is_late_po" if "is_late_po" in orders.columns else "is_late",
            ),
        },
    )
    invoice_metrics = _aggregate_to_grain(
        attach_dates(invoices, calendar, "date_id_invoice", year="year"),
        SCORECARD_GRAIN,
        {
            "invoices_count": (F.count_distinct, "invoice_id"),
            "invoiced_amount_year": (total, "invoiced_amount"),
            "payment_delay_days_avg": (F.avg, "payment_delay_days"),
            "invoices_late_count": (total, "is_invoice_late"),
        },
    )
    return join_null_safe(order_metrics, invoice_metrics, SCORECARD_GRAIN, "full")


def rebuild_lanes(feed: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Recompute the lane metrics from a raw feed, using the recomputed month and treating null flags as on time.

    The mart may fall back to planned transit days, but the audit cannot use them to validate actual ones.
    """
    column_mapping = resolve_shipment_columns(feed.columns)
    if missing := [
        column for column in ROUTING_COLUMNS if column not in column_mapping
    ]:
        raise MissingColumnsError({"fact_logistics_events": missing})
    shipments = conform_shipments(feed).withColumn("is_late", coalesce_zero("is_late"))
    if column_mapping.get("transit_days", "").lower() == "transit_days_planned":
        shipments = shipments.drop("transit_days")
    dated_shipments = attach_dates(
        shipments, calendar, "date_id_event", yearmonth="yearmonth"
    )
    agg_specs = {
        "events_count": (F.count, "event_id"),
        "units_moved_total": (total, "units_moved"),
        "damage_loss_total": (total, "units_damaged"),
        "transit_days_avg": (F.avg, "transit_days"),
        "late_share": (F.avg, "is_late"),
    }
    return _aggregate_to_grain(
        classify_shipments(dated_shipments, stores), LANE_GRAIN, agg_specs
    )


def _aggregate_to_grain(
    df: DataFrame, grain: Sequence[str], agg_specs: Aggregates
) -> DataFrame:
    metrics = [
        agg_expr.alias(metric)
        for metric, agg_expr in _get_available_aggregates(df, agg_specs).items()
    ]
    return df.groupBy(*grain).agg(*metrics) if metrics else df.select(*grain).distinct()


def _get_available_aggregates(
    df: DataFrame, agg_specs: Aggregates
) -> dict[str, Column]:
    """Return the aggregate expressions whose source column exists. The audit skips the other metrics."""
    return {
        metric: agg_func(column)
        for metric, (agg_func, column) in agg_specs.items()
        if column in df.columns
    }

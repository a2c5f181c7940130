"""Conform purchase order lines and deduplicate them to their current versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import coalesce_zero, safe_divide
from stocklane.operators.calendar import attach_dates
from stocklane.operators.ordered import get_first_per_group
from stocklane.sources.catalog import LOADED_AT, PRIMARY_KEYS

ORDER_LINE_KEY = PRIMARY_KEYS["fact_purchase_orders"]
LINE_MEASURES = (
    "order_qty",
    "received_qty",
    "lead_time_days_planned",
    "lead_time_days_actual",
)
LINE_COLUMNS = (
    "supplier_id",
    "product_id",
    "store_id",
    "date_id_po",
    "date_id_expectedarrival",
    "date_id_actualarrival",
    *LINE_MEASURES,
    "is_late",
)


def conform_orders(orders: DataFrame) -> DataFrame:
    """Return every order row with its measures, nullable and zero-filled late flags, and fill ratio."""
    return orders.select(
        *ORDER_LINE_KEY,
        "supplier_id",
        "date_id_po",
        *LINE_MEASURES,
        F.col("is_late").alias("late_tristate"),
        coalesce_zero("is_late").alias("late_binary"),
        safe_divide("received_qty", "order_qty").alias("fill_ratio"),
    )


def has_line_key() -> Column:
    """Return a predicate that is true when both order line key columns are non-null."""
    return F.isnotnull("po_id") & F.isnotnull("po_line_id")


def winning_versions(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current version of each line with a non-null key, keeping ``loaded_at`` for later merges.

    The feed contains duplicate and out-of-order records, so a delivered version takes precedence over an
    open one regardless of load time. Ties are broken by latest load time, then by column values, which
    makes the result independent of input order.
    """
    columns = (*LINE_COLUMNS, *extra_columns)
    sort_order = [
        F.isnull("date_id_actualarrival"),
        F.desc(LOADED_AT),
        *map(F.asc_nulls_last, columns),
    ]
    versions = orders.filter(has_line_key()).select(
        *ORDER_LINE_KEY, *columns, LOADED_AT
    )
    return get_first_per_group(versions, ORDER_LINE_KEY, sort_order)


def get_current_order_lines(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate orders to one row per line; see :func:`winning_versions` for the precedence rules."""
    return winning_versions(orders, *extra_columns).drop(LOADED_AT)


def with_line_dates(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Add each line's ``ordered``, ``expected`` and ``arrived`` dates and its order ``year``."""
    dated = attach_dates(lines, dates, "date_id_po", ordered="day", year="year")
    dated = attach_dates(dated, dates, "date_id_expectedarrival", expected="day")
    return attach_dates(dated, dates, "date_id_actualarrival", arrived="day")

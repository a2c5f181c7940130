"""The three-way match of goods receipts between purchasing, logistics and the stock ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, coalesce_zero, total
from stocklane.operators.calendar import attach_dates
from stocklane.operators.grouping import group_by_grain
from stocklane.operators.joins import drop_null_rows, lookup_attributes, union_tables
from stocklane.operators.marts.bridge import BRIDGE_GRAIN
from stocklane.policy import TOLERANCE

_UNIT_COLUMNS = ("units_received", "units_delivered", "units_booked")


def find_receipt_mismatches(
    po_lines: DataFrame,
    shipments: DataFrame,
    snapshots: DataFrame,
    dates: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return the products, locations and months where received, delivered and booked units differ.

    ``po_lines`` holds the current purchase order lines. Duplicate events and snapshots count once, with their maximum
    quantity. Distribution centres that are not also stores are pass-through locations and are excluded.
    """
    arrivals = attach_dates(
        po_lines, dates, "date_id_actualarrival", yearmonth="yearmonth"
    )
    received = drop_null_rows(arrivals, "date_id_actualarrival").select(
        *BRIDGE_GRAIN, "received_qty"
    )
    booked = attach_dates(snapshots, dates, "date_id", yearmonth="yearmonth").select(
        *BRIDGE_GRAIN, "units_replenished"
    )
    events = attach_dates(shipments, dates, "date_id_event", yearmonth="yearmonth")
    delivered = group_by_grain(
        events.withColumnRenamed("to_store_id", "store_id"), *BRIDGE_GRAIN, "event_id"
    ).agg(
        F.when(F.isnull("event_id"), F.sum("units_moved"))
        .otherwise(F.max("units_moved"))
        .alias("units_moved")
    )
    agg_exprs = (
        total("received_qty"),
        total("units_moved"),
        coalesce_zero(F.max("units_replenished")),
    )
    mismatches = (
        group_by_grain(union_tables(received, delivered, booked), *BRIDGE_GRAIN)
        .agg(
            *(agg_expr.alias(name) for agg_expr, name in zip(agg_exprs, _UNIT_COLUMNS))
        )
        .withColumn("spread", F.greatest(*_UNIT_COLUMNS) - F.least(*_UNIT_COLUMNS))
        .filter(F.col("spread") > TOLERANCE)
    )
    is_dc_only = holds(F.col("is_dc") == 1) & ~holds(F.col("is_store") == 1)
    return (
        lookup_attributes(mismatches, stores, "store_id", "is_dc", "is_store")
        .filter(~is_dc_only)
        .drop("is_dc", "is_store")
    )

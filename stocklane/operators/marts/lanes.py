"""The lane mart: volume, damage, transit time and lateness per month, origin and destination."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.functions.cells import flag, number, text
from stocklane.functions.measures import coalesce_zero, safe_divide
from stocklane.operators.calendar import attach_dates
from stocklane.operators.conform import get_present_columns, resolve_aliases
from stocklane.operators.joins import lookup
from stocklane.operators.marts.inventory import STORE_ATTRIBUTES

logger = logging.getLogger(__name__)

LANE_GRAIN = ("yearmonth", "from_store_id", "to_store_id", "flow_type")

_PLANNED_UNITS_ALIASES = ("units_planned", "planned_units")

# Carrier column names for each canonical column, in priority order. Planned values are the fallback
# when a feed has no column for the actuals.
SHIPMENT_ALIASES = {
    "event_id": ("event_id", "logistics_event_id"),
    "date_id_event": ("date_id_event",),
    "from_store_id": ("from_store_id",),
    "to_store_id": ("to_store_id",),
    "units_moved": (
        "units_actual",
        "units_moved",
        "qty",
        "quantity",
        *_PLANNED_UNITS_ALIASES,
    ),
    "units_planned": _PLANNED_UNITS_ALIASES,
    "units_damaged": ("damage_qty", "units_damaged", "lost_units", "units_lost"),
    "transit_days": ("transit_days_actual", "transit_days_planned"),
    "is_late": ("is_late", "late_flag", "otif_flag"),
}
ROUTING_COLUMNS = ("date_id_event", "from_store_id", "to_store_id")
OPTIONAL_MEASURES = ("units_planned", "units_damaged", "transit_days")


def resolve_shipment_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map canonical names to feed columns. ``event_id`` falls back to the feed's first column for counting."""
    return {"event_id": columns[0]} | resolve_aliases(columns, SHIPMENT_ALIASES)


def conform_shipments(feed: DataFrame, *, invert_otif: bool = False) -> DataFrame:
    """Conform a raw shipment feed to the canonical schema and log the column mapping.

    Fallbacks apply to missing columns, never to empty values. A missing volume defaults to one unit per row;
    a missing date, endpoint or late flag is null; missing ``OPTIONAL_MEASURES`` are omitted.
    ``otif_flag`` is read as a late flag; set ``invert_otif`` for feeds where it means "on time, in full".
    """
    mapping = resolve_shipment_columns(feed.columns)
    logger.info(
        "shipment columns: %s",
        ", ".join(f"{name}={mapping.get(name)}" for name in SHIPMENT_ALIASES),
    )

    columns = {"event_id": text(mapping["event_id"])}
    for name in ROUTING_COLUMNS:
        if name not in mapping:
            logger.warning(
                "the shipment feed has no %s column; it is read as null", name
            )
        columns[name] = (
            text(mapping[name]) if name in mapping else F.lit(None).cast("string")
        )
    columns["units_moved"] = (
        number(mapping["units_moved"]) if "units_moved" in mapping else F.lit(1.0)
    )
    columns |= {
        name: number(mapping[name]) for name in OPTIONAL_MEASURES if name in mapping
    }
    columns["is_late"] = (
        flag(mapping["is_late"]) if "is_late" in mapping else F.lit(None).cast("int")
    )
    if invert_otif and mapping.get("is_late", "").lower() == "otif_flag":
        columns["is_late"] = 1 - columns["is_late"]
    return feed.select(*(expr.alias(name) for name, expr in columns.items()))


def with_endpoint_attributes(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    """Join origin and destination attributes and store/DC flags as ``from_*`` and ``to_*`` columns."""
    attributes = get_present_columns(stores, (*STORE_ATTRIBUTES, "is_store", "is_dc"))
    for prefix in ("from", "to"):
        endpoint = stores.selectExpr(
            *(f"{name} AS {prefix}_{name}" for name in ("store_id", *attributes))
        )
        shipments = lookup(shipments, endpoint, f"{prefix}_store_id")
    return shipments


def classify_shipments(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    """Add endpoint attributes and ``flow_type``, using the first match since a location can be both store and DC.

    Only a null origin indicates a supplier shipment; an origin with no match in ``stores`` does not.
    """
    flow_type = F.expr(
        """CASE WHEN from_store_id IS NULL AND to_is_dc = 1 THEN 'Supplier_to_DC'
                WHEN from_is_dc = 1 AND to_is_store = 1 THEN 'DC_to_Store'
                WHEN from_is_store = 1 AND to_is_dc = 1 THEN 'Store_to_DC'
                WHEN from_is_store = 1 AND to_is_store = 1 THEN 'Store_to_Store'
                ELSE 'Other' END"""
    )
    return with_endpoint_attributes(shipments, stores).withColumn(
        "flow_type", flow_type
    )


def aggregate_lane_totals(
    shipments: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate conformed shipments into mergeable totals per lane and *stored* calendar month."""
    dated = attach_dates(shipments, calendar, "date_id_event", yearmonth="stored_month")
    null_measure = F.lit(None).cast("double")
    planned = (
        coalesce_zero("units_planned")
        if "units_planned" in shipments.columns
        else null_measure
    )
    damaged = (
        coalesce_zero("units_damaged")
        if "units_damaged" in shipments.columns
        else null_measure
    )
    transit = (
        F.col("transit_days") if "transit_days" in shipments.columns else null_measure
    )
    return (
        classify_shipments(dated, stores)
        .groupBy(*LANE_GRAIN)
        .agg(
            F.count("event_id").alias("events_count"),
            F.sum(coalesce_zero("units_moved")).alias("units_moved_total"),
            F.sum("is_late").alias("late_sum"),
            F.count("is_late").alias("late_count"),
            F.sum(planned).alias("units_planned_total"),
            F.sum(damaged).alias("damage_loss_total"),
            F.sum(transit).alias("transit_sum"),
            F.count(transit).alias("transit_count"),
        )
    )


def merge_lane_totals(totals: DataFrame) -> DataFrame:
    """Merge totals by lane and month."""
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in LANE_GRAIN
    ]
    return totals.groupBy(*LANE_GRAIN).agg(*sums)


def build_lane_mart(totals: DataFrame) -> DataFrame:
    """Build the mart from lane totals. Measures missing from the feed are null, not 0."""
    return totals.select(
        *LANE_GRAIN,
        "events_count",
        "units_moved_total",
        safe_divide("late_sum", "late_count").alias("late_share"),
        "units_planned_total",
        "damage_loss_total",
        safe_divide("transit_sum", "transit_count").alias("transit_days_avg"),
    )


def summarize_flows(lanes: DataFrame) -> DataFrame:
    """Aggregate the lane mart by flow type. Averages are over lane-month rows, not weighted by event count."""
    return lanes.groupBy("flow_type").agg(
        F.sum("events_count").alias("events"),
        F.sum("units_moved_total").alias("units_moved"),
        F.avg("late_share").alias("late_share_avg"),
        F.sum("damage_loss_total").alias("damage_loss_total"),
        F.avg("transit_days_avg").alias("transit_days_avg"),
    )


def filter_dc_to_store_lanes(lanes: DataFrame) -> DataFrame:
    """Filter the lane mart to flows from a distribution centre to a store."""
    return lanes.filter(F.col("flow_type") == "DC_to_Store")

"""Distribution network stability KPIs from the lane mart.

The mart has one row per month and location pair regardless of shipment volume, so the windows
over months or destinations stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide, total, sum_if
from stocklane.functions.months import Period, is_valid_month, month_index
from stocklane.operators.history import previous_month_value
from stocklane.operators.joins import create_placeholder_rows, union_tables

ALL_FLOWS = "All"


def filter_lanes_by_year(lanes: DataFrame, year: int) -> DataFrame:
    """Filter the lane mart to the given year."""
    return lanes.filter(Period.year(year).has_month("yearmonth"))


def event_count_for_measure(measure: str) -> Column:
    """Return an aggregate expression that sums ``events_count`` where ``measure`` is not null."""
    return sum_if(F.isnotnull(measure), "events_count")


def event_weighted_mean(measure: str) -> Column:
    """Return an aggregate expression for the mean of ``measure``, weighted by ``events_count``."""
    return safe_divide(
        F.sum(F.col(measure) * F.col("events_count")), event_count_for_measure(measure)
    )


def average_by_flow_type(lanes: DataFrame, measure: str, alias: str) -> DataFrame:
    """Compute the event-weighted mean as ``alias`` per flow type, plus an ``All`` row even for empty input."""
    lanes_with_rollup = lanes.withColumn(
        "flow_type", F.explode(F.array("flow_type", F.lit(ALL_FLOWS)))
    )
    return (
        union_tables(
            lanes_with_rollup,
            create_placeholder_rows(lanes.sparkSession, "flow_type", [ALL_FLOWS]),
        )
        .groupBy("flow_type")
        .agg(
            event_count_for_measure(measure).alias("events"),
            event_weighted_mean(measure).alias(alias),
        )
    )


def compute_late_shipment_trend(lanes: DataFrame) -> DataFrame:
    """Compute the network's monthly late shipment share and its change from the previous calendar month."""
    monthly_shares = (
        lanes.filter(is_valid_month("yearmonth"))
        .groupBy("yearmonth")
        .agg(
            event_count_for_measure("late_share").alias("events"),
            event_weighted_mean("late_share").alias("late_share"),
        )
    )
    change = F.col("late_share") - previous_month_value(
        "late_share", month_index("yearmonth")
    )
    return monthly_shares.withColumn("late_share_change", F.round(change, 12))


def rank_destinations_by_late_shipments(lanes: DataFrame) -> DataFrame:
    """Rank destinations by the number of late shipments received. Ties share a rank."""
    destinations = lanes.groupBy("to_store_id").agg(
        total("events_count").alias("events"),
        total("units_moved_total").alias("units_moved"),
        total(F.col("late_share") * F.col("events_count")).alias("late_events"),
    )
    global_window = Window.partitionBy()
    return destinations.withColumns(
        {
            "late_event_share": safe_divide(
                "late_events", F.sum("late_events").over(global_window)
            ),
            "exposure_rank": F.rank().over(
                global_window.orderBy(F.round("late_events", 6).desc())
            ),
        }
    )

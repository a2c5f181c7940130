"""Distribution centre analysis: bottleneck detection and shortest routes to other locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import holds, safe_divide, sum_if
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import (
    drop_null_rows,
    lookup,
    deduplicate_dimension,
    lookup_attributes,
    union_tables,
)
from stocklane.operators.network.propagation import iterate_until_converged
from stocklane.sources.scratch import materialize_to_parquet


def find_centre_bottlenecks(
    shipments: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute monthly inflow and outflow per centre, flagging outbound late shares above the all-centre share."""
    dated = attach_dates(
        shipments, calendar, "date_id_event", yearmonth="yearmonth", month="month"
    )
    endpoints = drop_null_rows(dated, "month").selectExpr(
        "yearmonth",
        "units_moved",
        "is_late",
        "stack(2, from_store_id, true, to_store_id, false) AS (store_id, outbound)",
    )
    is_outbound = F.col("outbound")
    outbound_late_flag = F.when(is_outbound, F.col("is_late"))
    centres = (
        lookup_attributes(endpoints, stores, "store_id", "is_dc")
        .filter("is_dc = 1")
        .groupBy("store_id", "yearmonth")
        .agg(
            sum_if(~is_outbound, "units_moved").alias("units_in"),
            sum_if(is_outbound, "units_moved").alias("units_out"),
            F.count_if(is_outbound).alias("events_out"),
            F.sum(outbound_late_flag).alias("late"),
            F.count(outbound_late_flag).alias("flagged"),
        )
    )
    month_window = Window.partitionBy("yearmonth")
    dc_share = safe_divide("late", "flagged")
    network_share = safe_divide(
        F.sum("late").over(month_window), F.sum("flagged").over(month_window)
    )
    shares = {
        "late_share_out": dc_share,
        "network_late_share": network_share,
        "is_bottleneck": holds(dc_share > network_share),
    }
    return centres.withColumns(shares).drop("late", "flagged")


def compute_lane_transit_days(
    shipments: DataFrame, calendar: DataFrame, stores: DataFrame, year: int
) -> DataFrame:
    """Compute the year's mean transit ``days`` per directed lane between two distinct locations in ``stores``."""
    lanes = (
        attach_dates(shipments, calendar, "date_id_event", year="year")
        .filter(
            (F.col("year") == year)
            & F.expr("from_store_id != to_store_id AND transit_days_actual > 0")
        )
        .groupBy("from_store_id", "to_store_id")
        .agg(F.avg("transit_days_actual").alias("days"))
    )
    for join_key in ("from_store_id", "to_store_id"):
        lanes = lanes.join(
            stores.selectExpr(f"store_id AS {join_key}"), join_key, "semi"
        )
    return lanes


def find_fastest_routes(lanes: DataFrame, stores: DataFrame) -> DataFrame:
    """Find the minimum days, minimum hop count and direct-lane days from each centre to each reachable location.

    Routes from all centres are relaxed together, one edge per iteration, until none improves.
    """
    locations = deduplicate_dimension(
        drop_null_rows(stores, "store_id"), "store_id", "is_dc"
    )
    # Zero-cost self-loops let a single join both extend and retain the existing routes.
    self_loops = locations.selectExpr(
        "store_id", "store_id AS next_id", "0D AS days", "0 AS legs"
    )
    lane_edges = lanes.selectExpr(
        "from_store_id AS store_id", "to_store_id AS next_id", "days", "1 AS legs"
    )
    edges = materialize_to_parquet(union_tables(self_loops, lane_edges))

    def relax_routes(routes: DataFrame) -> DataFrame:
        best_days = F.min(F.col("fastest_days") + F.col("days"))
        previous_days = F.min(F.when(F.col("legs") == 0, F.col("fastest_days")))
        return (
            routes.join(edges, "store_id")
            .groupBy("dc_id", F.col("next_id").alias("store_id"))
            .agg(
                best_days.alias("fastest_days"),
                F.min(F.col("fewest_legs") + F.col("legs")).alias("fewest_legs"),
                (~F.equal_null(best_days, previous_days)).alias("moved"),
            )
        )

    initial_routes = locations.filter("is_dc = 1").selectExpr(
        "store_id AS dc_id", "store_id", "0D AS fastest_days", "0 AS fewest_legs"
    )
    routes = iterate_until_converged(
        initial_routes, relax_routes, independent=["dc_id"]
    ).filter("dc_id != store_id")
    direct_routes = edges.selectExpr(
        "store_id AS dc_id", "next_id AS store_id", "days AS direct_days"
    )
    return lookup(routes, direct_routes, "dc_id", "store_id")

"""Per-product network analysis: supply depth, store pools and delay propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.functions.measures import safe_divide
from stocklane.operators.calendar import attach_dates
from stocklane.operators.components import connected_components
from stocklane.operators.joins import drop_null_rows, lookup, union_tables
from stocklane.operators.marts.lanes import classify_shipments
from stocklane.operators.network.propagation import (
    EDGE_KEY,
    compute_shortest_path_costs,
    propagate_weighted_sums,
)
from stocklane.sources.scratch import materialize_to_parquet


def supply_depth(shipments: DataFrame) -> DataFrame:
    """Compute the minimum hop count from a supplier per product and location, or null if unreachable."""
    edges = materialize_to_parquet(
        drop_null_rows(shipments, "product_id", "to_store_id")
        .select(*EDGE_KEY)
        .distinct()
    )
    depths = compute_shortest_path_costs(
        edges.withColumn("weight", F.lit(1).cast("bigint"))
    )
    endpoints = edges.selectExpr(
        "product_id", "explode(array(from_store_id, to_store_id)) AS store_id"
    )
    node_depths = lookup(
        drop_null_rows(endpoints, "store_id").distinct(),
        depths,
        "product_id",
        "store_id",
    )
    return node_depths.selectExpr(
        "product_id", "store_id", "int(value) AS supply_depth"
    )


def find_store_pools(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    """Find the connected components (pools) of each product's store-to-store transfer graph."""
    transfers = classify_shipments(
        drop_null_rows(shipments, "product_id"), stores
    ).filter("flow_type = 'Store_to_Store'")
    node_exprs = (
        f"struct(product_id, {prefix}_store_id AS store_id) AS {prefix}_position"
        for prefix in ("from", "to")
    )
    non_root_nodes = connected_components(transfers.selectExpr(*node_exprs))
    pools = non_root_nodes.groupBy("component").agg(
        (F.count("*") + 1).alias("pool_size")
    )
    members = union_tables(
        lookup(non_root_nodes, pools, "component"),
        pools.withColumn("node", F.col("component")),
    )
    return members.selectExpr("node.*", "component.store_id AS pool_id", "pool_size")


def compute_delay_exposure(
    shipments: DataFrame, calendar: DataFrame, year: int, carry_over: float = 0.5
) -> DataFrame:
    """Compute the year's exposure to direct and upstream delays per product and destination.

    Exposure is the mean score of inbound events: a late event scores 1, and an on-time event scores
    ``carry_over`` times the origin's exposure.
    """
    if not 0 <= carry_over < 1:
        raise InvalidOptionError("carry_over must be at least 0 and below 1")
    dated = attach_dates(shipments, calendar, "date_id_event", year="year").filter(
        F.col("year") == year
    )
    lanes = materialize_to_parquet(
        drop_null_rows(dated, "product_id", "to_store_id", "is_late")
        .groupBy(*EDGE_KEY)
        .agg(F.count("*").alias("events"), F.sum("is_late").alias("late"))
    )
    inbound = lanes.groupBy("product_id", "to_store_id").agg(
        F.sum("events").alias("inbound_events"),
        safe_divide(F.sum("late"), F.sum("events")).alias("direct_late_share"),
    )

    lanes_with_on_time_events = drop_null_rows(lanes, "from_store_id").filter(
        "late < events"
    )
    carry_over_edges = lookup(
        lanes_with_on_time_events, inbound, "product_id", "to_store_id"
    ).select(
        *EDGE_KEY,
        (
            carry_over * safe_divide(F.col("events") - F.col("late"), "inbound_events")
        ).alias("weight"),
    )
    direct_delay_edges = inbound.selectExpr(
        "product_id", "to_store_id", "direct_late_share AS weight"
    )
    exposures = propagate_weighted_sums(
        union_tables(carry_over_edges, direct_delay_edges)
    )
    return inbound.withColumnRenamed("to_store_id", "store_id").join(
        exposures.withColumnRenamed("value", "exposure"), ["product_id", "store_id"]
    )

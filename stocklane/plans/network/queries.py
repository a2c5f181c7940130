"""Network analyses over the raw shipments."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.months import Period
from stocklane.operators.network import centres, product_networks
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

_SHIPMENTS_TABLE = "fact_logistics_events"


def dc_bottlenecks(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return each distribution centre's monthly inflow, outflow and outbound lateness relative to all centres."""
    warehouse = Warehouse(spark, input_dir)
    shipments = warehouse.table(_SHIPMENTS_TABLE)
    stores = warehouse.table("dim_store")
    return centres.find_centre_bottlenecks(shipments, warehouse.dates, stores)


def network_fastest_routes(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Find the fastest route from each DC to each location over the year's lanes and compare it to the direct lane."""
    warehouse = Warehouse(spark, input_dir)
    shipments = warehouse.table(_SHIPMENTS_TABLE, around=Period.year(year))
    stores = warehouse.table("dim_store")
    return centres.find_fastest_routes(
        centres.compute_lane_transit_days(shipments, warehouse.dates, stores, year),
        stores,
    )


def product_supply_depth(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return the hop count from a supplier to each location in a product's network, where reachable."""
    return product_networks.supply_depth(
        Warehouse(spark, input_dir).table(_SHIPMENTS_TABLE)
    )


def transfer_pools(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Find the connected components of each product's store-to-store transfer network."""
    warehouse = Warehouse(spark, input_dir)
    return product_networks.find_store_pools(
        warehouse.table(_SHIPMENTS_TABLE), warehouse.table("dim_store")
    )


def network_delay_exposure(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    carry_over: float = 0.5,
) -> DataFrame:
    """Propagate lateness through each product's network to measure each location's exposure to upstream delays."""
    warehouse = Warehouse(spark, input_dir)
    shipments = warehouse.table(_SHIPMENTS_TABLE, around=Period.year(year))
    return product_networks.compute_delay_exposure(
        shipments, warehouse.dates, year, carry_over
    )

"""Stock analyses over the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.bands import CoverageThresholds
from stocklane.functions.months import Period
from stocklane.operators.procurement.order_lines import get_current_order_lines
from stocklane.operators.stock import capital, classes, losses, positions, reorder
from stocklane.operators.stock.lost_sales import estimate_lost_sales
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse


def stockout_spells(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Find each position's streaks of consecutive month-end stockouts, and flag whether it was restocked."""
    return positions.find_stockout_spells(
        _load_monthly_stock(Warehouse(spark, input_dir))
    )


def lost_sales(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Estimate lost units and gross profit for each month that a position ended out of stock."""
    warehouse = Warehouse(spark, input_dir)
    return estimate_lost_sales(
        _load_monthly_stock(warehouse), warehouse.table("fact_sales"), warehouse.dates
    )


def stock_age_profile(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Break down each position's year-end stock by age since receipt."""
    return capital.compute_age_profile(
        _load_monthly_stock(Warehouse(spark, input_dir)), year
    )


def stock_rebalancing(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Plan year-end product transfers from overstocked to understocked stores, based on days of coverage."""
    stock = _load_monthly_stock(Warehouse(spark, input_dir), Period.year_end(year))
    return capital.plan_rebalancing_transfers(stock, year, limits)


def inventory_turnover(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Compute annual inventory turnover and gross margin return on investment (GMROI) per category."""
    warehouse = Warehouse(spark, input_dir)
    period = Period.year(year)
    sales = warehouse.table("fact_sales", around=period)
    snapshots = warehouse.table("fact_inventory_snapshot", around=period)
    products = warehouse.table("dim_product")
    return capital.compute_turnover_by_category(
        sales, snapshots, warehouse.dates, products, year
    )


def abc_xyz_refresh(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Reclassify products by revenue (ABC) and demand variability (XYZ), and flag stale planner labels."""
    warehouse = Warehouse(spark, input_dir)
    sales = warehouse.table("fact_sales", around=Period.year(year))
    return classes.classify_products(
        sales, warehouse.dates, warehouse.table("dim_product"), year
    )


def reorder_points(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    service_level: float = 0.95,
    forecast_dir: PathLike | None = None,
) -> DataFrame:
    """Compute each position's safety stock and reorder point, and flag year-end stock below that point.

    ``forecast_dir`` holds the ``demand_forecast`` output for the months after ``year``. If omitted, demand is
    assumed to continue at that year's level.
    """
    warehouse = Warehouse(spark, input_dir)
    stock = _load_monthly_stock(warehouse, Period.year(year))
    order_lines = get_current_order_lines(warehouse.table("fact_purchase_orders"))
    forecasts = (
        None
        if forecast_dir is None
        else OutputFolder(spark, forecast_dir).read("demand_forecast")
    )
    return reorder.compute_reorder_points(
        stock, order_lines, warehouse.dates, year, service_level, forecasts
    )


def stock_losses(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Compute return, shrinkage and transit damage rates per category, with the cost of the lost units."""
    warehouse = Warehouse(spark, input_dir)
    facts = {
        name: warehouse.table(name, around=Period.year(year), date_key=date_key)
        for name, (date_key, _) in losses.LOSS_SOURCES.items()
    }
    return losses.compute_losses_by_category(
        facts, warehouse.dates, warehouse.table("dim_product"), year
    )


def _load_monthly_stock(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    return positions.monthly_stock(
        warehouse.table("fact_inventory_snapshot", around=period), warehouse.dates
    )

"""Inventory health KPIs. By default, under 30 days is low coverage and over 180 days is overstock."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.bands import CoverageThresholds
from stocklane.functions.months import Period
from stocklane.operators.kpis import stock
from stocklane.plans.marts.access import open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.storage import PathLike


def kpi_eom_inventory_trend(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Return total month-end stock and its month-over-month change across all years."""
    return stock.compute_stock_trend(
        open_marts(spark, input_dir, marts_dir).inventory()
    )


def kpi_active_positions(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Return active positions per month, the denominator of all stock risk measures."""
    return stock.active_share(
        open_marts(spark, input_dir, marts_dir, Period.year(year)).inventory(), year
    )


def kpi_coverage_bands(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the distribution of active positions and their stock across coverage bands."""
    return stock.compute_band_concentration(
        _positions(spark, input_dir, marts_dir, year, limits)
    )


def kpi_zero_stock_exposure(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Return the monthly share of active positions with zero month-end stock."""
    return stock.compute_monthly_risk(
        _positions(spark, input_dir, marts_dir, year, CoverageThresholds()), "zero"
    )


def kpi_low_coverage(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the monthly share of active positions that are in stock but below the low-coverage threshold."""
    return stock.compute_monthly_risk(
        _positions(spark, input_dir, marts_dir, year, limits), "low"
    )


def kpi_overstock_share(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the monthly share of active positions above the overstock threshold, or with stock and no sales."""
    return stock.compute_monthly_risk(
        _positions(spark, input_dir, marts_dir, year, limits), "overstock"
    )


def kpi_category_risk(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the shares of zero-stock, low-coverage and overstocked positions by category."""
    return stock.compute_category_risk(
        _positions(spark, input_dir, marts_dir, year, limits)
    )


def kpi_capital_trapped(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Return the value of year-end stock that is overstocked or has no demand, by category."""
    marts = open_marts(spark, input_dir, marts_dir, Period.year(year))
    year_end_positions = stock.banded_positions(
        marts.narrowed(Period.year_end(year)).inventory(), year, limits
    )
    return stock.capital_trapped(year_end_positions, marts.bridge(["fact_sales"]), year)


def kpi_slicer_cube(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
    limits: CoverageThresholds = CoverageThresholds(),
) -> DataFrame:
    """Write a cube of stock risk shares over month, category, region and store type."""
    cube = stock.build_slicer_cube(
        _positions(spark, input_dir, marts_dir, year, limits)
    )
    return OutputFolder(spark, output_dir, output_format).write("kpi_slicer_cube", cube)


def _positions(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None,
    year: int,
    limits: CoverageThresholds,
) -> DataFrame:
    inventory = open_marts(spark, input_dir, marts_dir, Period.year(year)).inventory()
    return stock.banded_positions(inventory, year, limits)

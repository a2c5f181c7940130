"""KPI queries for the dashboard's distribution network page."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.months import Period
from stocklane.operators.kpis import distribution
from stocklane.plans.marts.access import open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.storage import PathLike


def kpi_avg_transit_time(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Compute the year's event-weighted average transit time, per flow type and overall."""
    lanes = _load_lanes(spark, input_dir, marts_dir, year)
    return distribution.average_by_flow_type(
        lanes, "transit_days_avg", "avg_transit_days"
    )


def kpi_sla_breach_share(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Compute the year's event-weighted share of late shipments, per flow type and overall."""
    lanes = _load_lanes(spark, input_dir, marts_dir, year)
    return distribution.average_by_flow_type(lanes, "late_share", "sla_breach_share")


def kpi_late_trend(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Compute the network's monthly share of late shipments and its month-over-month change across all years."""
    return distribution.compute_late_shipment_trend(
        open_marts(spark, input_dir, marts_dir).lanes()
    )


def kpi_destination_exposure(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Rank destinations by late shipments received in the year."""
    return distribution.rank_destinations_by_late_shipments(
        _load_lanes(spark, input_dir, marts_dir, year)
    )


def _load_lanes(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None, year: int
) -> DataFrame:
    lanes = open_marts(spark, input_dir, marts_dir, Period.year(year)).lanes()
    return distribution.filter_lanes_by_year(lanes, year)

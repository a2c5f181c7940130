"""Executive overview KPIs and the job that publishes all dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.months import Period
from stocklane.operators.audit.profile import row_counts
from stocklane.operators.kpis import stock as health
from stocklane.operators.kpis.distribution import filter_lanes_by_year
from stocklane.operators.kpis.overview import build_executive_overview
from stocklane.operators.kpis.supplier_risk import filter_by_year
from stocklane.plans.dashboard import distribution, stock, suppliers
from stocklane.plans.marts.access import Marts, open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import PathLike


def kpi_executive_overview(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Compute the year's headline KPIs: trapped capital, zero-stock share, fill rate and late shipment share."""
    marts = open_marts(spark, input_dir, marts_dir, Period.year(year))
    return _build_overview(
        marts, health.banded_positions(marts.inventory(), year), year
    )


def publish_dashboard(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike,
    output_dir: PathLike,
    output_format: str = "parquet",
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Build and write all dashboard tables from the persisted marts and return their row counts."""
    marts = open_marts(spark, input_dir, marts_dir, Period.year(year))
    banded = health.banded_positions(marts.inventory(), year)
    positions = materialize_to_parquet(
        banded.select("product_id", *health.SLICERS, "stock_end", "band")
    )
    position_tables = {
        "kpi_executive_overview": _build_overview(marts, positions, year),
        "kpi_coverage_bands": health.compute_band_concentration(positions),
        "kpi_zero_stock_exposure": health.compute_monthly_risk(positions, "zero"),
        "kpi_low_coverage": health.compute_monthly_risk(positions, "low"),
        "kpi_overstock_share": health.compute_monthly_risk(positions, "overstock"),
        "kpi_category_risk": health.compute_category_risk(positions),
        "kpi_capital_trapped": health.capital_trapped(positions, marts.bridge(), year),
        "kpi_slicer_cube": health.build_slicer_cube(positions),
    }
    annual_queries = (
        stock.kpi_active_positions,
        suppliers.kpi_po_fill_rate,
        suppliers.kpi_supplier_concentration,
        suppliers.kpi_supplier_risk_score,
        suppliers.kpi_high_risk_suppliers,
        suppliers.kpi_reliability_delay_matrix,
        suppliers.kpi_fill_late_distribution,
        distribution.kpi_avg_transit_time,
        distribution.kpi_sla_breach_share,
        distribution.kpi_destination_exposure,
    )
    trend_queries = (stock.kpi_eom_inventory_trend, distribution.kpi_late_trend)
    order_queries = (
        suppliers.kpi_underfill_exposure,
        suppliers.kpi_underfill_by_subcategory,
    )
    tables = {
        **{
            query.__name__: query(spark, input_dir, marts_dir, year)
            for query in annual_queries
        },
        **{
            query.__name__: query(spark, input_dir, marts_dir)
            for query in trend_queries
        },
        **{query.__name__: query(spark, input_dir, year) for query in order_queries},
    }
    return row_counts(
        OutputFolder(spark, output_dir, output_format).write_all(
            position_tables | tables
        )
    )


def _build_overview(marts: Marts, positions: DataFrame, year: int) -> DataFrame:
    exposure = health.compute_stock_exposure(
        positions, marts.bridge(["fact_sales"]), year
    )
    return build_executive_overview(
        exposure,
        filter_by_year(marts.order_years(), year),
        filter_lanes_by_year(marts.lanes(), year),
        year,
    )

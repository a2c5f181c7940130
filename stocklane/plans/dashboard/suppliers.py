"""KPIs for the replenishment and supplier risk dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.months import Period
from stocklane.operators.kpis import replenishment, supplier_risk
from stocklane.operators.kpis.supplier_risk import (
    RiskWeights,
    filter_by_year,
    get_suppliers_for_year,
)
from stocklane.operators.marts.bridge import compute_monthly_measures
from stocklane.plans.marts.access import DerivedMarts, open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse


def kpi_po_fill_rate(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Return the year's fill rate: total units received divided by total units ordered."""
    order_years = open_marts(
        spark, input_dir, marts_dir, Period.year(year)
    ).order_years()
    return replenishment.fill_rate(filter_by_year(order_years, year), year)


def kpi_underfill_exposure(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Return units ordered but not delivered, by arrival month."""
    return replenishment.aggregate_underfill(
        _load_receipt_shortfalls(Warehouse(spark, input_dir), year), "yearmonth"
    )


def kpi_underfill_by_subcategory(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Return units ordered but not delivered, by product subcategory."""
    warehouse = Warehouse(spark, input_dir)
    products = warehouse.table("dim_product")
    return replenishment.aggregate_underfill_by_subcategory(
        _load_receipt_shortfalls(warehouse, year), products
    )


def kpi_supplier_concentration(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Rank suppliers by undelivered units, with cumulative shares for Pareto analysis."""
    order_years = open_marts(
        spark, input_dir, marts_dir, Period.year(year)
    ).order_years()
    return replenishment.compute_underfill_concentration(
        filter_by_year(order_years, year)
    )


def kpi_supplier_risk_score(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    weights: RiskWeights = RiskWeights(),
) -> DataFrame:
    """Score each supplier's risk from 0 to 100 based on fill rate, late share and reliability score."""
    scorecard = open_marts(spark, input_dir, marts_dir, Period.year(year)).scorecard()
    scored = supplier_risk.with_risk_score(
        get_suppliers_for_year(scorecard, year), weights
    )
    return scored.select(
        "supplier_id", "fill_rate", "late_share", "reliability_score", "risk_score"
    )


def kpi_high_risk_suppliers(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    count: int = 10,
    weights: RiskWeights = RiskWeights(),
) -> DataFrame:
    """Return the year's top ``count`` suppliers by risk score."""
    scorecard = open_marts(
        spark, input_dir, marts_dir, Period.year(year)
    ).delivery_scorecard()
    scored = supplier_risk.with_risk_score(
        get_suppliers_for_year(scorecard, year), weights
    )
    return supplier_risk.get_top_risk_suppliers(scored, count)


def kpi_reliability_delay_matrix(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Compare supplier reliability scores with actual delivery delays to identify misleading scores."""
    scorecard = open_marts(spark, input_dir, marts_dir, Period.year(year)).scorecard()
    return supplier_risk.build_reliability_delay_matrix(
        get_suppliers_for_year(scorecard, year)
    )


def kpi_fill_late_distribution(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    year: int = REVIEW_YEAR,
    bins: int = 20,
) -> DataFrame:
    """Return histograms of supplier fill rates and late shares."""
    order_years = open_marts(
        spark, input_dir, marts_dir, Period.year(year)
    ).order_years()
    return supplier_risk.build_delivery_histograms(
        filter_by_year(order_years, year), bins
    )


def _load_receipt_shortfalls(warehouse: Warehouse, year: int) -> DataFrame:
    """Compute shortfalls from raw purchase orders, because the bridge omits receipts in months without sales."""
    receipts = DerivedMarts(warehouse, Period.year(year)).monthly_totals(
        ["fact_purchase_orders"]
    )
    return replenishment.compute_receipt_shortfalls(
        compute_monthly_measures(receipts), year
    )

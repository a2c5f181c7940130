"""Individual diagnostic queries. If ``marts_dir`` is set, they read materialized marts instead of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.operators.diagnostics import demand_supply, suppliers
from stocklane.operators.marts.bridge import BRIDGE_GRAIN, compute_monthly_measures
from stocklane.plans.marts.access import DerivedMarts, Marts, open_marts
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

_GAP_FACTS = ("fact_sales", "fact_inventory_snapshot")


def demand_supply_gap(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Return gap metrics and overbuy/underbuy flags for each product, store and month in the bridge mart."""
    return demand_supply.with_gap_metrics(
        open_marts(spark, input_dir, marts_dir).bridge(_GAP_FACTS)
    ).select(
        *BRIDGE_GRAIN,
        "category",
        "store_type",
        "demand_supply_gap",
        "repl_sales_ratio",
        "overbuy_flag",
        "underbuy_flag",
    )


def demand_supply_by_category(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Compare replenishment with sales by category."""
    return _build_gap_report(open_marts(spark, input_dir, marts_dir), "by_category")


def demand_supply_by_store_type(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Compare replenishment with sales by store type."""
    return _build_gap_report(open_marts(spark, input_dir, marts_dir), "by_store_type")


def demand_supply_abcxyz(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize over- and underbuying by planner-assigned ABC and XYZ class."""
    return _build_gap_report(open_marts(spark, input_dir, marts_dir), "abcxyz")


def demand_supply_heatmap(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize over- and underbuying by category and store type."""
    return _build_gap_report(open_marts(spark, input_dir, marts_dir), "heatmap")


def bridge_dropped_activity(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Summarize the returns, stock and receipts excluded from the bridge because their month had no sales."""
    totals = DerivedMarts(Warehouse(spark, input_dir)).monthly_totals()
    return demand_supply.summarize_excluded_activity(compute_monthly_measures(totals))


def supplier_overall_summary(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Return count, mean, standard deviation and exact quartiles of six scorecard metrics over all supplier-years."""
    return suppliers.overall_summary(
        open_marts(spark, input_dir, marts_dir).scorecard()
    )


def supplier_overall_extra_kpi(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Return the shares of supplier-years that were underfilled, overfilled, often late or often paid late."""
    return suppliers.compute_out_of_bounds_shares(
        open_marts(spark, input_dir, marts_dir).scorecard()
    )


def supplier_by_region(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize delivery and payment performance by supplier region."""
    return suppliers.summarize_by_attribute(
        open_marts(spark, input_dir, marts_dir).scorecard(), "region"
    )


def supplier_by_category(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize delivery and payment performance by supplier category."""
    return suppliers.summarize_by_attribute(
        open_marts(spark, input_dir, marts_dir).scorecard(), "supplier_category"
    )


def supplier_by_reliability_band(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Summarize delivery and payment performance by reliability score band."""
    return suppliers.by_reliability_band(
        open_marts(spark, input_dir, marts_dir).scorecard()
    )


def _build_gap_report(marts: Marts, report_name: str) -> DataFrame:
    totals = demand_supply.aggregate_gap_totals(
        marts.bridge(_GAP_FACTS, with_classes=report_name == "abcxyz")
    )
    return demand_supply.build_gap_report(totals, report_name)

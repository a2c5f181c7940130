"""Procurement analyses over the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklane.functions.months import Period
from stocklane.operators.kpis.supplier_risk import (
    get_suppliers_for_year,
    with_risk_score,
)
from stocklane.operators.procurement import (
    backlog,
    payables,
    penalties,
    performance,
    sourcing,
)
from stocklane.operators.procurement.order_lines import get_current_order_lines
from stocklane.operators.procurement.sourcing import SourcingPolicy
from stocklane.operators.stock.positions import monthly_stock
from stocklane.plans.marts.access import DerivedMarts
from stocklane.policy import (
    FILL_RATE_TARGET,
    FIRST_TRADING_MONTH,
    LAST_TRADING_MONTH,
    REVIEW_YEAR,
)
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

REVIEW_YEAR_END = date(REVIEW_YEAR, 12, 31)


def open_po_backlog(
    spark: SparkSession,
    input_dir: PathLike,
    first_month: int = FIRST_TRADING_MONTH,
    last_month: int = LAST_TRADING_MONTH,
) -> DataFrame:
    """Compute the month-end backlog of open and overdue order lines per supplier."""
    warehouse = Warehouse(spark, input_dir)
    return backlog.compute_order_backlog(
        _lines(warehouse), warehouse.dates, Period.between(first_month, last_month)
    )


def payables_aging(
    spark: SparkSession, input_dir: PathLike, as_of: date = REVIEW_YEAR_END
) -> DataFrame:
    """Compute outstanding payables per supplier at the end of ``as_of``, bucketed by days past due."""
    return payables.compute_payables_aging(
        _load_invoice_lines(Warehouse(spark, input_dir)), as_of
    )


def monthly_cash_flow(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Compare sales and supplier payments per currency and month, with running cash and payables balances."""
    warehouse = Warehouse(spark, input_dir)
    return payables.compute_cash_flow(
        warehouse.table("fact_sales"), _load_invoice_lines(warehouse), warehouse.dates
    )


def overbilled_order_lines(
    spark: SparkSession, input_dir: PathLike, tolerance: float = 0.05
) -> DataFrame:
    """Find order lines billed above the supplier's usual price for the units received, with the excess amount."""
    warehouse = Warehouse(spark, input_dir)
    return payables.find_overbilled_lines(
        _lines(warehouse, "currency_id"), _load_invoice_lines(warehouse), tolerance
    )


def supplier_otif(
    spark: SparkSession, input_dir: PathLike, as_of: date = REVIEW_YEAR_END
) -> DataFrame:
    """Compute the on-time in-full (OTIF) rate per supplier and year. Overdue orders count as failures."""
    warehouse = Warehouse(spark, input_dir)
    return performance.compute_otif(_lines(warehouse), warehouse.dates, as_of)


def chronic_underfill_suppliers(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    target: float = FILL_RATE_TARGET,
) -> DataFrame:
    """Find streaks of two or more years in which a supplier's fill rate was below target, for escalation."""
    return performance.find_chronic_underfill(
        DerivedMarts(Warehouse(spark, input_dir)).order_years(), year, target
    )


def supplier_rolling_12m(
    spark: SparkSession,
    input_dir: PathLike,
    first_month: int = FIRST_TRADING_MONTH,
    last_month: int = LAST_TRADING_MONTH,
) -> DataFrame:
    """Compute rolling 12-month order, product, fill rate and lateness metrics per supplier."""
    warehouse = Warehouse(spark, input_dir)
    period = Period.between(first_month, last_month)
    return performance.compute_rolling_performance(
        warehouse.table("fact_purchase_orders"), warehouse.dates, period
    )


def underfill_stockout_link(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Compare stockout rates after short and full deliveries for each supplier."""
    warehouse = Warehouse(spark, input_dir)
    period = Period.year(year)
    snapshots = warehouse.table(
        "fact_inventory_snapshot", around=Period(period.first, period.last + 1)
    )
    stock = monthly_stock(snapshots, warehouse.dates)
    return performance.compute_post_delivery_stockouts(
        _lines(warehouse), stock, warehouse.dates, year
    )


def supplier_dependency(
    spark: SparkSession, input_dir: PathLike, year: int = REVIEW_YEAR
) -> DataFrame:
    """Measure each product's dependency on a single supplier, along with that supplier's risk."""
    warehouse = Warehouse(spark, input_dir)
    volumes = sourcing.sourced_volumes(_lines(warehouse), warehouse.dates, year)
    return sourcing.compute_product_dependency(
        volumes, _load_risk_scores(warehouse, year)
    )


def contract_penalties(
    spark: SparkSession, input_dir: PathLike, as_of: date = REVIEW_YEAR_END
) -> DataFrame:
    """Compute penalties for late and short deliveries per supplier, currency and year.

    Terms depend on the contract type. Each order line is evaluated at the end of ``as_of``.
    """
    warehouse = Warehouse(spark, input_dir)
    invoices = warehouse.table("fact_supplier_invoices")
    suppliers = warehouse.table("dim_supplier")
    order_lines = _lines(warehouse, "currency_id")
    return penalties.compute_supplier_penalties(
        order_lines, invoices, warehouse.dates, suppliers, as_of
    )


def sourcing_moves(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    policy: SourcingPolicy = SourcingPolicy(),
) -> DataFrame:
    """List the units of each product that buyers should reallocate from one supplier to another."""
    return sourcing.plan_volume_moves(
        _load_enriched_volumes(Warehouse(spark, input_dir), year), policy
    )


def sourcing_reallocation(
    spark: SparkSession,
    input_dir: PathLike,
    year: int = REVIEW_YEAR,
    policy: SourcingPolicy = SourcingPolicy(),
) -> DataFrame:
    """Return annual volume per product and supplier, before and after reallocation to lower-risk suppliers.

    Each product retains its total volume and all its suppliers, and supplier growth is capped by the policy.
    """
    volumes = _load_enriched_volumes(Warehouse(spark, input_dir), year)
    return sourcing.apply_volume_moves(
        volumes, sourcing.plan_volume_moves(volumes, policy)
    )


def _lines(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    return get_current_order_lines(
        warehouse.table("fact_purchase_orders"), *extra_columns
    )


def _load_invoice_lines(warehouse: Warehouse) -> DataFrame:
    return payables.deduplicate_invoice_lines(
        warehouse.table("fact_supplier_invoices"), warehouse.dates
    )


def _load_risk_scores(warehouse: Warehouse, year: int) -> DataFrame:
    scorecard = DerivedMarts(warehouse, Period.year(year)).delivery_scorecard()
    return with_risk_score(get_suppliers_for_year(scorecard, year))


def _load_enriched_volumes(warehouse: Warehouse, year: int) -> DataFrame:
    volumes = sourcing.sourced_volumes(_lines(warehouse), warehouse.dates, year)
    return sourcing.enrich_sourced_volumes(
        volumes, _load_risk_scores(warehouse, year), warehouse.table("dim_product")
    )

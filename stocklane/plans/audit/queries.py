"""Standalone audit checks. Marts are read from ``marts_dir`` if given, otherwise derived from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklane.incremental.loads import filter_by_load_time, utc_midnight
from stocklane.operators.audit import keys
from stocklane.operators.audit.ledger import find_ledger_breaks
from stocklane.operators.audit.marts import (
    BRIDGE_SPEC,
    LANES_SPEC,
    SCORECARD_SPEC,
    compute_bridge_drift,
    check_grain,
)
from stocklane.operators.audit.receipts import find_receipt_mismatches
from stocklane.operators.joins import union_tables
from stocklane.operators.marts.bridge import BRIDGE_FACTS, monthly_totals
from stocklane.operators.marts.inventory import INVENTORY_GRAIN
from stocklane.operators.procurement.order_lines import get_current_order_lines
from stocklane.operators.stock.positions import monthly_demand, monthly_stock
from stocklane.plans.audit.stages import MartAudit
from stocklane.plans.marts.access import DerivedMarts, WrittenMarts, open_marts
from stocklane.policy import REVIEW_YEAR
from stocklane.sources.catalog import INVENTORY_MART, PRIMARY_KEYS, RAW_TABLES
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse


def qa_primary_keys(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Check that the primary keys of dimensions and keyed fact tables are non-null and unique."""
    return keys.check_primary_keys(Warehouse(spark, input_dir).tables(PRIMARY_KEYS))


def qa_foreign_keys(
    spark: SparkSession, input_dir: PathLike, allow_nulls: bool = True
) -> DataFrame:
    """Check every fact-to-dimension relationship for orphan keys. Nulls count as orphans unless ``allow_nulls``."""
    tables = Warehouse(spark, input_dir).tables(RAW_TABLES)
    usage = keys.foreign_key_usage(tables, allow_nulls=allow_nulls)
    return keys.check_foreign_keys(keys.summarise_key_usage(usage), tables)


def qa_orphan_keys(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """List every orphan key with its fact row count, for use in repairing the dimensions."""
    usage = keys.foreign_key_usage(Warehouse(spark, input_dir).tables(RAW_TABLES))
    return usage.filter("is_orphan").selectExpr(
        "subject", "value AS orphan_key", "n_rows"
    )


def qa_orphan_samples(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return the ten smallest orphan keys per violated relationship, with affected row counts."""
    return keys.sample_orphan_keys(
        keys.foreign_key_usage(Warehouse(spark, input_dir).tables(RAW_TABLES))
    )


def qa_po_linkage(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return invoiced order lines with no matching purchase order, with their billed amounts."""
    warehouse = Warehouse(spark, input_dir)
    invoices = warehouse.table("fact_supplier_invoices")
    orders = warehouse.table("fact_purchase_orders")
    return (
        keys.aggregate_billed_order_lines(invoices, orders)
        .filter("is_orphan")
        .drop("is_orphan")
    )


def qa_duplicate_grain(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Count duplicate rows at the grain of each of the four marts."""
    marts = open_marts(spark, input_dir, marts_dir)
    return union_tables(
        check_grain(marts.inventory(), INVENTORY_GRAIN, INVENTORY_MART),
        check_grain(
            marts.bridge(["fact_sales"]), BRIDGE_SPEC.grain, BRIDGE_SPEC.subject
        ),
        check_grain(marts.scorecard(), SCORECARD_SPEC.grain, SCORECARD_SPEC.subject),
        check_grain(marts.lanes(), LANES_SPEC.grain, LANES_SPEC.subject),
    )


def qa_inventory_mart(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Check the inventory mart for duplicate keys, row count mismatches and stock balance equation violations."""
    return _create_mart_audit(spark, input_dir, marts_dir).inventory()


def qa_reconcile_bridge(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Rebuild the bridge from the raw facts and compare its grain, keys and nine metrics with the mart."""
    return _create_mart_audit(spark, input_dir, marts_dir).bridge()


def qa_reconcile_supplier(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None = None,
    count_mode: str = "lines",
) -> DataFrame:
    """Compare ten scorecard metrics with a rebuild from the source-provided line IDs, flags and delays."""
    return _create_mart_audit(spark, input_dir, marts_dir, count_mode).scorecard()


def qa_reconcile_dc_flows(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Reclassify the raw shipments and compare five lane metrics with the mart."""
    return _create_mart_audit(spark, input_dir, marts_dir).lanes()


def qa_key_presence(
    spark: SparkSession, input_dir: PathLike, marts_dir: PathLike | None = None
) -> DataFrame:
    """Count rows and values present in a mart but missing from its rebuild, or vice versa."""
    return _create_mart_audit(spark, input_dir, marts_dir).completeness()


def qa_stale_bridge(
    spark: SparkSession,
    input_dir: PathLike,
    published_on: date = date(REVIEW_YEAR + 1, 1, 1),
) -> DataFrame:
    """Measure monthly drift caused by late-arriving rows for a bridge built at 00:00 UTC on ``published_on``."""
    warehouse = Warehouse(spark, input_dir)
    facts = warehouse.tables(BRIDGE_FACTS)
    cutoff = utc_midnight(published_on)

    def compute_totals(start: int | None, end: int | None) -> DataFrame:
        loaded_facts = {
            name: filter_by_load_time(df, start, end) for name, df in facts.items()
        }
        return monthly_totals(loaded_facts, warehouse.calendar)

    return compute_bridge_drift(
        published=compute_totals(None, cutoff), late=compute_totals(cutoff, None)
    )


def qa_stock_ledger(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Find stock ledger breaks per position: opening balance mismatches, missing months and unmatched sales."""
    warehouse = Warehouse(spark, input_dir)
    stock = monthly_stock(warehouse.table("fact_inventory_snapshot"), warehouse.dates)
    return find_ledger_breaks(
        stock, monthly_demand(warehouse.table("fact_sales"), warehouse.dates)
    )


def qa_receipt_match(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Find goods receipt mismatches between purchasing, logistics and the stock ledger, per position and month."""
    warehouse = Warehouse(spark, input_dir)
    order_lines = get_current_order_lines(warehouse.table("fact_purchase_orders"))
    shipments = warehouse.table("fact_logistics_events")
    snapshots = warehouse.table("fact_inventory_snapshot")
    return find_receipt_mismatches(
        order_lines, shipments, snapshots, warehouse.dates, warehouse.table("dim_store")
    )


def _create_mart_audit(
    spark: SparkSession,
    input_dir: PathLike,
    marts_dir: PathLike | None,
    count_mode: str = "lines",
) -> MartAudit:
    warehouse = Warehouse(spark, input_dir)
    marts = (
        DerivedMarts(warehouse) if marts_dir is None else WrittenMarts(spark, marts_dir)
    )
    return MartAudit(warehouse, marts, count_mode)

"""Queries for inspecting how the raw tables are parsed."""

from pyspark.sql import DataFrame, SparkSession

from stocklane.operators.audit.profile import (
    MEASURE_COLUMNS,
    count_coercion_losses,
    compute_ingestion_delays,
)
from stocklane.operators.calendar import normalize_calendar
from stocklane.operators.procurement.order_lines import conform_orders
from stocklane.sources.catalog import FACTS
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse


def conform_purchase_orders(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return every purchase order row with typed measures, both late flag interpretations and its fill ratio."""
    warehouse = Warehouse(spark, input_dir)
    warehouse.require({"fact_purchase_orders": ("supplier_id", "date_id_po")})
    return conform_orders(warehouse.table("fact_purchase_orders", absent_as_null=True))


def coercion_loss_profile(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Count the values that are missing or fail type coercion in each number, money and flag column."""
    warehouse = Warehouse(spark, input_dir)
    return count_coercion_losses(
        {name: warehouse.raw(name) for name in MEASURE_COLUMNS}
    )


def landing_delay_profile(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Profile each fact table's ingestion delay in days, to help decide when to close a month."""
    warehouse = Warehouse(spark, input_dir)
    return compute_ingestion_delays(warehouse.tables(FACTS), warehouse.dates)


def calendar_normalize(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return the typed, deduplicated date dimension, with months recomputed where possible."""
    return normalize_calendar(Warehouse(spark, input_dir).raw("dim_date"))

"""Jobs that build and write the marts.

Each job validates its input, overwrites its previous output, and returns the mart read back from storage. Input and
output row and column counts are logged and stored with the mart in ``_loaded.json`` and ``_finished.json``.
Raw tables may be Parquet or delimited text. The two large marts, inventory and bridge, are partitioned by year.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.operators.marts.inventory import (
    INVENTORY_GRAIN,
    PRODUCT_ATTRIBUTES,
    STOCK_MEASURES,
    STORE_ATTRIBUTES,
)
from stocklane.operators.marts.lanes import filter_dc_to_store_lanes, summarize_flows
from stocklane.operators.marts.scorecard import SUPPLIER_ATTRIBUTES
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.plans.marts.access import DerivedMarts, WrittenMarts
from stocklane.session import run_concurrently, temporary_settings
from stocklane.sources.catalog import (
    BRIDGE_MART,
    INVENTORY_MART,
    LANE_MART,
    SCORECARD_MART,
)
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.storage import PathLike
from stocklane.sources.warehouse import Warehouse

_POSITION_DIMENSIONS = {
    "dim_product": ("product_id", *PRODUCT_ATTRIBUTES),
    "dim_store": ("store_id", *STORE_ATTRIBUTES),
}

MART_INPUTS: dict[str, Mapping[str, Sequence[str]]] = {
    INVENTORY_MART: {
        "dim_date": ("date_id", "calendar_year", "monthnumber"),
        **_POSITION_DIMENSIONS,
        "fact_inventory_snapshot": (*INVENTORY_GRAIN, *STOCK_MEASURES),
    },
    BRIDGE_MART: {
        "dim_date": ("date_id", "calendar_year", "monthnumber"),
        **_POSITION_DIMENSIONS,
        "fact_sales": (
            "date_id",
            *POSITION_KEY,
            "units_sold",
            "net_sales",
            "gross_profit",
        ),
        "fact_returns": ("date_id_return", *POSITION_KEY, "return_qty"),
        "fact_inventory_snapshot": (
            *INVENTORY_GRAIN,
            "units_replenished",
            "units_shrinkage",
            "stock_end",
        ),
        "fact_purchase_orders": (
            "date_id_actualarrival",
            *POSITION_KEY,
            "order_qty",
            "received_qty",
            "lead_time_days_actual",
        ),
    },
    SCORECARD_MART: {
        "dim_date": ("date_id", "calendar_year", "calendar_date"),
        "dim_supplier": ("supplier_id", *SUPPLIER_ATTRIBUTES),
        "fact_purchase_orders": ("supplier_id", "date_id_po"),
        "fact_supplier_invoices": ("supplier_id", "date_id_invoice"),
    },
    LANE_MART: {
        "dim_date": ("date_id", "yearmonth"),
        "dim_store": ("store_id", *STORE_ATTRIBUTES, "is_store", "is_dc"),
        "fact_logistics_events": (),
    },
}
"""The raw tables and columns required to build each mart."""

_OPEN_YEARS = 16
"""Maximum concurrent file writers per task, one per year partition. Beyond this, the task sorts its rows by year."""


def mart_inventory_monthly(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Build the month-end inventory mart used by the audit and the stock KPIs."""
    marts = open_validated_marts(spark, input_dir, INVENTORY_MART)
    return _write(
        marts,
        INVENTORY_MART,
        marts.inventory(),
        OutputFolder(spark, output_dir, output_format),
    )


def mart_bridge(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_name: str = BRIDGE_MART,
    output_format: str = "parquet",
    with_classes: bool = False,
) -> DataFrame:
    """Build the bridge mart, which combines sales, returns, stock and receipts per product, store and month.

    ``with_classes`` appends the product ABC and XYZ class columns, which the ABC/XYZ diagnostic report groups by.
    """
    marts = open_validated_marts(spark, input_dir, BRIDGE_MART)
    outputs = OutputFolder(spark, output_dir, output_format)
    return _write(
        marts,
        BRIDGE_MART,
        marts.bridge(with_classes=with_classes),
        outputs,
        output_name,
    )


def csv_export(
    spark: SparkSession, input_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Export the bridge mart for reporting tools as CSV files that round-trip losslessly."""
    return mart_bridge(spark, input_dir, output_dir, output_format="csv")


def mart_supplier_scorecard(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
    count_mode: str = "orders",
) -> DataFrame:
    """Build each supplier's yearly delivery and payment scorecard. Missing measure columns are treated as null."""
    marts = open_validated_marts(spark, input_dir, SCORECARD_MART)
    return _write(
        marts,
        SCORECARD_MART,
        marts.scorecard(count_mode),
        OutputFolder(spark, output_dir, output_format),
    )


def mart_dc_flows(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
    invert_otif: bool = False,
) -> DataFrame:
    """Build the monthly lane mart from classified shipments, plus its flow summary and DC-to-store extract."""
    marts = open_validated_marts(spark, input_dir, LANE_MART)
    outputs = OutputFolder(spark, output_dir, output_format)
    lanes = _write(marts, LANE_MART, marts.lanes(invert_otif=invert_otif), outputs)
    write_lane_extracts(lanes, outputs)
    return lanes


def write_marts(
    warehouse: Warehouse,
    outputs: OutputFolder,
    count_mode: str = "orders",
    *,
    by_year: bool = True
) -> dict[str, DataFrame]:
    """Build and write all four marts concurrently. The bridge includes the product classes when available."""
    marts = DerivedMarts(warehouse)
    builders = {
        BRIDGE_MART: partial(marts.bridge, with_classes=True),
        INVENTORY_MART: marts.inventory,
        SCORECARD_MART: partial(marts.scorecard, count_mode),
        LANE_MART: marts.lanes,
    }

    def write_mart(mart: str) -> DataFrame:
        return outputs.write(
            mart, builders[mart](), _get_partition_year_expr(mart) if by_year else None
        )

    with temporary_settings(
        warehouse.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_YEARS)}
    ):
        return run_concurrently(
            warehouse.spark, {mart: partial(write_mart, mart) for mart in builders}
        )


def load_or_write_marts(
    warehouse: Warehouse, marts_dir: PathLike | None
) -> WrittenMarts:
    """Open the marts in ``marts_dir`` if set, otherwise build them in scratch space, unpartitioned for full scans."""
    if marts_dir is None:
        warehouse.require(*MART_INPUTS.values())
        scratch = OutputFolder(warehouse.spark, None)
        write_marts(warehouse, scratch, by_year=False)
        marts_dir = scratch.location
    return WrittenMarts(warehouse.spark, marts_dir)


def write_lane_extracts(
    lanes: DataFrame, outputs: OutputFolder
) -> dict[str, DataFrame]:
    """Write the flow type summary and the DC-to-store extract from the materialized lane mart."""
    extracts = {
        "dc_flows_summary": summarize_flows(lanes),
        "dc_flows_dc_to_store": filter_dc_to_store_lanes(lanes),
    }
    return outputs.write_all(extracts)


def open_validated_marts(
    spark: SparkSession, input_dir: PathLike, mart: str
) -> DerivedMarts:
    """Validate that ``input_dir`` has the tables and columns required by ``mart``, then return the derived marts."""
    warehouse = Warehouse(spark, input_dir)
    warehouse.require(MART_INPUTS[mart])
    return DerivedMarts(warehouse)


def _write(
    marts: DerivedMarts,
    mart: str,
    df: DataFrame,
    outputs: OutputFolder,
    output_name: str | None = None,
) -> DataFrame:
    output_name = mart if output_name is None else output_name
    tasks = {
        "saved": partial(
            outputs.write, output_name, df, _get_partition_year_expr(mart)
        ),
        "loaded": partial(marts.warehouse.shapes, MART_INPUTS[mart]),
    }
    results = run_concurrently(outputs.spark, tasks)
    (outputs.location / output_name / "_loaded.json").create_json(results["loaded"])
    return results["saved"]


def _get_partition_year_expr(mart: str) -> Column | None:
    year_exprs = {
        INVENTORY_MART: F.col("year"),
        BRIDGE_MART: F.substring("yearmonth", 1, 4).try_cast("int"),
    }
    return year_exprs.get(mart)

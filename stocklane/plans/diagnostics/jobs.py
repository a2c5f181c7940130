"""Jobs that read a materialized mart and write its diagnostic reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stocklane.operators.conform import require_columns
from stocklane.operators.diagnostics import demand_supply, suppliers
from stocklane.plans.marts.jobs import open_validated_marts
from stocklane.sources.catalog import BRIDGE_MART, SCORECARD_MART
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize
from stocklane.sources.storage import PathLike
from stocklane.sources.tables import read_mart


def diagnose_bridge(
    spark: SparkSession,
    bridge_path: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Write four over- and underbuying reports from a materialized bridge mart and return their union.

    The ABC/XYZ report is skipped unless the mart has both class columns.
    """
    bridge = read_mart(spark, bridge_path, BRIDGE_MART)
    reports = write_bridge_reports(
        bridge, OutputFolder(spark, output_dir, output_format)
    )
    return demand_supply.combine_gap_reports(
        _strip_name_prefix(reports, "demand_supply_")
    )


def diagnose_scorecard(
    spark: SparkSession,
    scorecard_path: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Write five reports from a materialized supplier scorecard and return the union of the three grouped reports.

    A report or metric is skipped if its column is missing from the scorecard.
    """
    scorecard = read_mart(spark, scorecard_path, SCORECARD_MART)
    reports = write_scorecard_reports(
        scorecard, OutputFolder(spark, output_dir, output_format)
    )
    return suppliers.combine_group_reports(
        spark, _strip_name_prefix(reports, "supplier_")
    )


def demand_supply_diagnostics(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Build the bridge mart in scratch space and write its over- and underbuying reports."""
    scratch = OutputFolder(spark, None)
    scratch.write(
        BRIDGE_MART,
        open_validated_marts(spark, input_dir, BRIDGE_MART).bridge(with_classes=True),
    )
    return diagnose_bridge(
        spark, scratch.location / BRIDGE_MART, output_dir, output_format
    )


def supplier_diagnostics(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Build the supplier scorecard in scratch space and write its delivery and payment reports."""
    scratch = OutputFolder(spark, None)
    scratch.write(
        SCORECARD_MART,
        open_validated_marts(spark, input_dir, SCORECARD_MART).scorecard(),
    )
    return diagnose_scorecard(
        spark, scratch.location / SCORECARD_MART, output_dir, output_format
    )


def write_bridge_reports(
    bridge: DataFrame, outputs: OutputFolder
) -> dict[str, DataFrame]:
    """Write all demand and supply reports from a single scan of the mart."""
    require_columns(bridge, demand_supply.REQUIRED_COLUMNS, BRIDGE_MART)
    reports = demand_supply.build_gap_reports(
        materialize(demand_supply.aggregate_gap_totals(bridge))
    )
    return outputs.write_all(
        {f"demand_supply_{name}": df for name, df in reports.items()}
    )


def write_scorecard_reports(
    scorecard: DataFrame, outputs: OutputFolder
) -> dict[str, DataFrame]:
    """Write the supplier reports."""
    reports = suppliers.build_supplier_reports(scorecard)
    return outputs.write_all({f"supplier_{name}": df for name, df in reports.items()})


def _strip_name_prefix(
    reports: Mapping[str, DataFrame], prefix: str
) -> dict[str, DataFrame]:
    return {name.removeprefix(prefix): df for name, df in reports.items()}

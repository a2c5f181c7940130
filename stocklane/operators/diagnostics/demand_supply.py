"""Reports on gaps between replenishment and sales in the bridge mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import (
    holds,
    safe_divide,
    fraction_where,
    total,
    sum_if,
)
from stocklane.operators.conform import get_missing_columns, get_present_columns
from stocklane.operators.joins import union_tables

REQUIRED_COLUMNS = (
    "product_id",
    "units_sold_month",
    "units_replenished_month",
    "category",
    "store_type",
)

REPORT_DIMENSIONS = {
    "by_category": ("category",),
    "by_store_type": ("store_type",),
    "abcxyz": ("abc_class", "xyz_class"),
    "heatmap": ("category", "store_type"),
}


def with_gap_metrics(bridge: DataFrame) -> DataFrame:
    """Add the gap (replenished minus sold units), the replenishment-to-sales ratio and overbuy/underbuy flags."""
    gap = F.col("units_replenished_month") - F.col("units_sold_month")
    return bridge.withColumns(
        {
            "demand_supply_gap": gap,
            "repl_sales_ratio": safe_divide(
                "units_replenished_month", "units_sold_month"
            ),
            "overbuy_flag": holds(gap > 0),
            "underbuy_flag": holds(gap < 0),
        }
    )


def aggregate_gap_totals(bridge: DataFrame) -> DataFrame:
    """Pre-aggregate by all available report dimensions, so one pass over the mart serves every report."""
    dimensions = get_present_columns(
        bridge, ("category", "store_type", "abc_class", "xyz_class")
    )
    return (
        with_gap_metrics(bridge)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("overbuy_flag").alias("overbought"),
            F.count_if("underbuy_flag").alias("underbought"),
            F.sum("demand_supply_gap").alias("gap_sum"),
            F.count("demand_supply_gap").alias("gap_count"),
            F.sum("repl_sales_ratio").alias("ratio_sum"),
            F.count("repl_sales_ratio").alias("ratio_count"),
        )
    )


def build_gap_report(totals: DataFrame, report_name: str) -> DataFrame:
    """Build a ``REPORT_DIMENSIONS`` report, largest group first. The heatmap is unsorted, without counts or ratios."""
    dimensions = REPORT_DIMENSIONS[report_name]
    row_count = F.sum("row_count")
    report = totals.groupBy(*dimensions).agg(
        row_count.alias("row_count"),
        safe_divide(F.sum("gap_sum"), F.sum("gap_count")).alias("avg_gap"),
        safe_divide(F.sum("overbought"), row_count).alias("overbuy_pct"),
        safe_divide(F.sum("underbought"), row_count).alias("underbuy_pct"),
        safe_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("ratio_avg"),
    )
    if report_name == "heatmap":
        return report.drop("row_count", "ratio_avg")
    return report.orderBy(F.desc("row_count"), *map(F.asc_nulls_last, dimensions))


def build_gap_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """Build every report whose dimension columns are present."""
    available = [
        name
        for name, dimensions in REPORT_DIMENSIONS.items()
        if not get_missing_columns(totals, dimensions)
    ]
    return {name: build_gap_report(totals, name) for name in available}


def combine_gap_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one long-format table, ranking groups by row count within each report."""
    report_dfs = [
        df.withColumnsRenamed(
            dict(zip(REPORT_DIMENSIONS[name], ("key_1", "key_2")))
        ).withColumn("report", F.lit(name))
        for name, df in reports.items()
    ]
    size_rank = F.rank().over(Window.partitionBy("report").orderBy(F.desc("row_count")))
    return union_tables(*report_dfs).select(
        "report",
        "key_1",
        "key_2",
        "row_count",
        "avg_gap",
        "overbuy_pct",
        "underbuy_pct",
        "ratio_avg",
        F.when(F.isnotnull("row_count"), size_rank).alias("size_rank"),
    )


def summarize_excluded_activity(monthly_measures: DataFrame) -> DataFrame:
    """Summarize, per fact and month, the activity the bridge mart excludes for product-store pairs without sales.

    ``monthly_measures`` must cover all four fact tables, including months without sales.
    """
    activity = monthly_measures.selectExpr(
        "yearmonth",
        "units_sold_month IS NULL AS dropped",
        """stack(3,
            'returns', return_qty_month IS NOT NULL, return_qty_month,
            'inventory', units_replenished_month IS NOT NULL, stock_end_month,
            'orders', po_qty_received_month IS NOT NULL, po_qty_received_month
        ) AS (source, has_rows, units)""",
    )
    return (
        activity.filter("has_rows")
        .groupBy("source", "yearmonth")
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if("dropped").alias("n_dropped"),
            total("units").alias("units"),
            sum_if(F.col("dropped"), "units").alias("units_dropped"),
            fraction_where("dropped").alias("dropped_share"),
        )
    )

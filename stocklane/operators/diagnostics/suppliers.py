"""Delivery and payment performance reports from the supplier scorecard.

Every scorecard row has equal weight, so means are over supplier-years and are not weighted by volume.
Reports and metrics are skipped if their source column is missing from the scorecard.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.functions.bands import RELIABILITY_BANDS, UNKNOWN, reliability_band
from stocklane.functions.measures import fraction_where, total
from stocklane.operators.joins import create_placeholder_rows, union_tables
from stocklane.operators.ordered import compute_summary_stats

# Display names of the overall summary metrics. Their column names are the lowercase equivalents.
SUMMARY_METRICS = (
    "PO_FillRate_Year",
    "PO_LT_Actual_Avg",
    "PO_LT_Planned_Avg",
    "PO_Pct_Late",
    "Invoices_Pct_Late",
    "Payment_Delay_Days_Avg",
)

# Maps each reported share of supplier-years to its source column and threshold condition.
_OUT_OF_BOUNDS = {
    "FillRate_lt_0.95_Pct": ("po_fillrate_year", "< 0.95"),
    "FillRate_gt_1.02_Pct": ("po_fillrate_year", "> 1.02"),
    "PO_Pct_Late_gt_0.10_Share": ("po_pct_late", "> 0.10"),
    "Invoices_Pct_Late_gt_0.10_Share": ("invoices_pct_late", "> 0.10"),
}

_GROUP_MEASURES = {
    "suppliers": (F.count_distinct, "supplier_id"),
    "years": (F.count_distinct, "year"),
    "po_lines": (total, "po_lines_count"),
    "avg_fillrate": (F.avg, "po_fillrate_year"),
    "avg_lt_planned": (F.avg, "po_lt_planned_avg"),
    "avg_lt_actual": (F.avg, "po_lt_actual_avg"),
    "avg_po_pct_late": (F.avg, "po_pct_late"),
    "avg_invoices_pct_late": (F.avg, "invoices_pct_late"),
    "avg_payment_delay_days": (F.avg, "payment_delay_days_avg"),
}

_REPORT_DIMENSIONS = {
    "by_region": "region",
    "by_category": "supplier_category",
    "by_reliability_band": "reliability_band",
}


def overall_summary(scorecard: DataFrame) -> DataFrame:
    """Compute summary statistics per metric. A metric without values still gets a row, with a count of 0."""
    metrics = [
        metric for metric in SUMMARY_METRICS if metric.lower() in scorecard.columns
    ]
    metric_values = scorecard.selectExpr(
        *(f"double({metric.lower()}) AS {metric}" for metric in metrics)
    )
    unpivoted = metric_values.unpivot([], metrics, "metric", "value")
    placeholders = create_placeholder_rows(scorecard.sparkSession, "metric", metrics)
    return compute_summary_stats(
        union_tables(unpivoted, placeholders), "metric", "value"
    )


def compute_out_of_bounds_shares(scorecard: DataFrame) -> DataFrame:
    """Compute the share of all supplier-years that breach each threshold. Nulls count as within bounds."""
    shares = [
        F.struct(
            F.lit(metric).alias("metric"),
            fraction_where(F.expr(f"{column} {condition}")).alias("value"),
        )
        for metric, (column, condition) in _OUT_OF_BOUNDS.items()
        if column in scorecard.columns
    ]
    return scorecard.agg(F.array(*shares).alias("shares")).select(F.inline("shares"))


def summarize_by_attribute(scorecard: DataFrame, dimension: str) -> DataFrame:
    """Aggregate performance by a supplier attribute, sorted by descending supplier count."""
    report = _aggregate_group_measures(scorecard, dimension)
    sort_keys = [F.desc("suppliers")] if "suppliers" in report.columns else []
    return report.orderBy(*sort_keys, F.asc_nulls_last(dimension))


def by_reliability_band(scorecard: DataFrame) -> DataFrame:
    """Aggregate performance by the buyer's reliability band, in band order. The three rated bands always appear."""
    dimension = "reliability_band"
    banded = scorecard.withColumn(dimension, reliability_band("reliability_score"))
    placeholders = create_placeholder_rows(
        scorecard.sparkSession, dimension, RELIABILITY_BANDS
    )
    band_order = F.array_position(
        F.lit([*RELIABILITY_BANDS, UNKNOWN]), F.col(dimension)
    )
    return _aggregate_group_measures(
        union_tables(banded, placeholders), dimension
    ).orderBy(band_order)


def build_supplier_reports(scorecard: DataFrame) -> dict[str, DataFrame]:
    """Build every report whose source columns are present in the scorecard."""
    columns = set(scorecard.columns)
    reports = {}
    if columns & {metric.lower() for metric in SUMMARY_METRICS}:
        reports["overall_summary"] = overall_summary(scorecard)
    if columns & {column for column, _ in _OUT_OF_BOUNDS.values()}:
        reports["overall_extra_kpi"] = compute_out_of_bounds_shares(scorecard)
    if "region" in columns:
        reports["by_region"] = summarize_by_attribute(scorecard, "region")
    if "supplier_category" in columns:
        reports["by_category"] = summarize_by_attribute(scorecard, "supplier_category")
    if "reliability_score" in columns:
        reports["by_reliability_band"] = by_reliability_band(scorecard)
    return reports


def combine_group_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the region, category and reliability band reports into one long-format table, empty if there are none."""
    empty_df = spark.range(0).selectExpr(
        "string(NULL) AS report", "string(NULL) AS group_value"
    )
    report_dfs = [
        reports[name]
        .withColumnRenamed(dimension, "group_value")
        .withColumn("report", F.lit(name))
        for name, dimension in _REPORT_DIMENSIONS.items()
        if name in reports
    ]
    return union_tables(empty_df, *report_dfs)


def _aggregate_group_measures(scorecard: DataFrame, dimension: str) -> DataFrame:
    measures = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in _GROUP_MEASURES.items()
        if column in scorecard.columns
    ]
    return (
        scorecard.groupBy(dimension).agg(*measures)
        if measures
        else scorecard.select(dimension).distinct()
    )

"""Supplier risk KPIs for a single year. The measures expect one scorecard row per supplier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.bands import delay_band, reliability_band
from stocklane.functions.measures import clip, safe_divide
from stocklane.operators.joins import drop_null_rows, deduplicate_dimension


@dataclass(frozen=True)
class RiskWeights:
    """Maximum points each component can contribute to the risk score."""

    underfill_weight: float = 40
    lateness_weight: float = 40
    rating_weight: float = 20


def filter_by_year(supplier_years: DataFrame, year: int) -> DataFrame:
    """Filter supplier-year rows to the given year."""
    return supplier_years.filter(F.col("year") == year)


def get_suppliers_for_year(scorecard: DataFrame, year: int) -> DataFrame:
    """Return the year's scorecard rows, deduplicating suppliers that have duplicate dimension keys."""
    value_columns = [
        name for name in scorecard.columns if name not in ("supplier_id", "year")
    ]
    return deduplicate_dimension(
        filter_by_year(scorecard, year), "supplier_id", *value_columns
    )


def compute_delivery_performance(suppliers: DataFrame) -> DataFrame:
    """Drop null supplier ids and add ``fill_rate``, ``late_share`` and ``delay_days`` (mean days behind plan)."""
    return drop_null_rows(suppliers, "supplier_id").withColumns(
        {
            "fill_rate": F.col("po_fillrate_year"),
            "late_share": F.col("po_pct_late"),
            "delay_days": F.col("po_lt_actual_avg") - F.col("po_lt_planned_avg"),
        }
    )


def with_risk_score(
    suppliers: DataFrame, weights: RiskWeights = RiskWeights()
) -> DataFrame:
    """Add a weighted ``risk_score`` from inputs clipped to [0, 1]. The score is null if any input is null."""
    score = (
        weights.underfill_weight * (1 - clip("fill_rate", 0, 1))
        + weights.lateness_weight * clip("late_share", 0, 1)
        + weights.rating_weight * (1 - clip("reliability_score", 0, 1))
    )
    return compute_delivery_performance(suppliers).withColumn("risk_score", score)


def get_top_risk_suppliers(scored_suppliers: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` suppliers by risk score. Ties at nine decimals are broken by ascending supplier id."""
    sort_order = [F.round("risk_score", 9).desc(), F.asc("supplier_id")]
    return (
        drop_null_rows(scored_suppliers, "risk_score")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            "supplier_id",
            F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"),
            "risk_score",
            "supplier_name",
            F.col("po_units_ordered_year").alias("units_ordered"),
        )
    )


def build_reliability_delay_matrix(suppliers: DataFrame) -> DataFrame:
    """Compute supplier count and mean fill rate by buyer-rated reliability band and actual delay band."""
    return (
        compute_delivery_performance(suppliers)
        .groupBy(
            reliability_band("reliability_score").alias("reliability_band"),
            delay_band("delay_days").alias("delay_band"),
        )
        .agg(F.count("*").alias("suppliers"), F.avg("fill_rate").alias("avg_fill_rate"))
    )


def build_delivery_histograms(suppliers: DataFrame, bins: int = 20) -> DataFrame:
    """Build fill rate and late share histograms with ``bins`` equal-width bins below 1, plus one for values >= 1."""
    values = compute_delivery_performance(suppliers).unpivot(
        [], ["fill_rate", "late_share"], "metric", "value"
    )
    bin_number = F.floor(F.round(clip("value", 0, 1) * bins, 9)).cast("int")
    counts = (
        drop_null_rows(values, "value")
        .groupBy("metric", bin_number.alias("bin"))
        .agg(F.count("*").alias("suppliers"))
    )
    metric_total = F.sum("suppliers").over(Window.partitionBy("metric"))
    return counts.withColumn("supplier_share", safe_divide("suppliers", metric_total))

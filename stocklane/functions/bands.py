"""Classifications shared by marts, reports and streams."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklane.functions.measures import as_column
from stocklane.policy import DAYS_PER_MONTH, LOW_COVERAGE_DAYS, OVERSTOCK_DAYS

UNKNOWN = "Unknown"

# Reliability band labels, ordered from worst to best.
RELIABILITY_BANDS = ("<0.80", "0.80–0.90", ">0.90")


@dataclass(frozen=True)
class CoverageThresholds:
    """Inclusive lower and upper bounds for healthy stock coverage, in days."""

    low_days: float = LOW_COVERAGE_DAYS
    overstock_days: float = OVERSTOCK_DAYS

    def least_stock(self, monthly_units_sold: Column) -> Column:
        return monthly_units_sold * (self.low_days / DAYS_PER_MONTH)

    def most_stock(self, monthly_units_sold: Column) -> Column:
        return monthly_units_sold * (self.overstock_days / DAYS_PER_MONTH)


def coverage_band(
    stock: Column | str,
    sold: Column | str,
    limits: CoverageThresholds = CoverageThresholds(),
) -> Column:
    """Classify closing stock by days of coverage at the same month's sales rate."""
    stock, sold = as_column(stock), as_column(sold)
    return (
        F.when(stock.isNull() | sold.isNull(), UNKNOWN)
        .when(stock <= 0, "Zero")
        .when(sold <= 0, "No_Demand")
        .when(stock < limits.least_stock(sold), "Low")
        .when(stock > limits.most_stock(sold), "Overstock")
        .otherwise("Healthy")
    )


def reliability_band(score: Column | str) -> Column:
    """Classify a buyer-assigned supplier score. Lower bounds are inclusive: exactly 0.90 is in the top band."""
    score = as_column(score)
    low, middle, high = RELIABILITY_BANDS
    return (
        F.when(score.isNull(), UNKNOWN)
        .when(score < 0.80, low)
        .when(score < 0.90, middle)
        .otherwise(high)
    )


def delay_band(delay_days: Column | str) -> Column:
    """Classify a mean delivery delay. Rounding keeps floating-point error in the averages from changing the band."""
    delay_days = F.round(delay_days, 9)
    return (
        F.when(delay_days.isNull(), UNKNOWN)
        .when(delay_days <= 0, "On_Time")
        .when(delay_days <= 2, "Up_To_2")
        .otherwise("Over_2")
    )

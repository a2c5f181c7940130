"""Predict the probability that an in-stock position is out of stock at the end of the next month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.months import Period, format_month_index
from stocklane.models.logistic import LogisticModel
from stocklane.operators.history import next_month_value
from stocklane.operators.stock.positions import POSITION_KEY
from stocklane.sources.storage import Location

# To avoid leakage, features use only the current month's snapshot and trailing twelve-month aggregates.
_FEATURES = {
    "stock": "ln(1 + stock_end)",
    "sold": "ln(1 + greatest(units_sold, 0))",
    "usually_sold": "ln(1 + greatest(mean_sold, 0))",
    "usually_stocked": "ln(1 + greatest(mean_stock, 0))",
    "stockout_record": "empty_months / (known_months + 2)",
    "delivery_rhythm": "replenished_months / known_months",
    "newness": "1 / known_months",
}


def build_stockout_features(stock: DataFrame) -> DataFrame:
    """Build the features and ``stocked_out`` label for each position and month with positive closing stock."""
    trailing_year = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("month")
        .rangeBetween(-11, Window.currentRow)
    )
    aggregates = {
        "known_months": F.count("*"),
        "empty_months": F.count_if(F.col("stock_end") <= 0),
        "replenished_months": F.count_if(F.col("units_replenished") > 0),
        "mean_sold": F.avg("units_sold"),
        "mean_stock": F.avg("stock_end"),
    }
    label = (next_month_value("stock_end", "month", POSITION_KEY) <= 0).cast("int")
    columns = {name: agg.over(trailing_year) for name, agg in aggregates.items()} | {
        "stocked_out": label
    }
    features = (f"{formula} AS {name}" for name, formula in _FEATURES.items())
    return (
        stock.withColumns(columns)
        .filter("stock_end > 0")
        .selectExpr(*POSITION_KEY, "month", "stocked_out", *features)
    )


@dataclass(frozen=True)
class StockoutModel:
    """A stockout classifier over the output of :func:`build_stockout_features`."""

    classifier: LogisticModel

    @classmethod
    def fit(cls, features: DataFrame, before_year: int) -> StockoutModel:
        """Train on the rows whose label, observed one month later, was available before ``before_year``."""
        examples = features.filter(F.col("month") + 1 < Period.year(before_year).first)
        return cls(LogisticModel.fit(examples, list(_FEATURES), "stocked_out"))

    @classmethod
    def load(cls, folder: Location) -> StockoutModel:
        return cls(LogisticModel.load(folder / "classifier.json"))

    def save(self, folder: Location) -> None:
        self.classifier.save(folder / "classifier.json")

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``stockout_probability`` for each in-stock position and month, with its label if known."""
        return features.select(
            *POSITION_KEY,
            format_month_index("month").alias("yearmonth"),
            self.classifier.probability().alias("stockout_probability"),
            "stocked_out",
        )

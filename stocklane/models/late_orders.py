"""Predict, at order time, the probability that a purchase order line arrives late."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.models.logistic import LogisticModel
from stocklane.operators.calendar import attach_dates
from stocklane.operators.joins import (
    drop_null_rows,
    lookup,
    lookup_attributes,
    union_tables,
)
from stocklane.operators.ordered import PRECEDING_FRAME
from stocklane.operators.procurement.order_lines import ORDER_LINE_KEY
from stocklane.sources.outputs import OutputFolder
from stocklane.sources.scratch import materialize_to_parquet
from stocklane.sources.storage import Location

_SUPPLIER_COLUMNS = ("reliability_score", "contract_type")
_HISTORY_COLUMNS = ("past_lines", "past_late")

# All features are available at order time. Supplier history is smoothed with a prior of one late line in ten,
# so a short history carries little weight and an unseen supplier needs no special case.
_RATING_SQL = (
    "IF(reliability_score BETWEEN 0 AND 1, (reliability_score - 0.85) * 10, 0)"
)
_FEATURES = {
    "record_odds": "ln((coalesce(past_late, 0) + 1) / (coalesce(past_lines - past_late, 0) + 9))",
    "rating": _RATING_SQL,
    "rating_without_record": f"{_RATING_SQL} * 10 / (coalesce(past_lines, 0) + 10)",
    "order_size": "ln(1 + greatest(order_qty, 0))",
    "size_unknown": "int(order_qty IS NULL)",
    "planned_lead_time": "ln(1 + greatest(lead_time_days_planned, 0))",
    "spot_contract": "int(coalesce(contract_type RLIKE '(?i)spot', false))",
    "framework_contract": "int(coalesce(contract_type RLIKE '(?i)framework', false))",
    **{
        f"ordered_in_month_{month}": f"int(month(order_day) <=> {month})"
        for month in range(2, 13)
    },
}


def prepare_order_lines(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Select the model inputs from current order lines, adding the order day, order year and arrival year."""
    dated_lines = attach_dates(
        lines, dates, "date_id_po", order_day="day", order_year="year"
    )
    return attach_dates(
        dated_lines, dates, "date_id_actualarrival", arrival_year="year"
    ).select(
        *ORDER_LINE_KEY,
        "supplier_id",
        "order_qty",
        "lead_time_days_planned",
        "order_day",
        "order_year",
        "arrival_year",
        "is_late",
    )


@dataclass(frozen=True)
class LateOrderModel:
    """A classifier plus per-supplier delivery history, held as a DataFrame because there are many suppliers."""

    classifier: LogisticModel
    records: DataFrame

    @classmethod
    def fit(
        cls, lines: DataFrame, suppliers: DataFrame, before_year: int
    ) -> LateOrderModel:
        """Train on the prepared order lines that were both ordered and delivered before ``before_year``.

        Each training example uses only its supplier's history from prior years, as at scoring time.
        """
        before_cutoff = (F.col("order_year") < before_year) & (
            F.col("arrival_year") < before_year
        )
        history = drop_null_rows(lines, "is_late").filter(before_cutoff)
        yearly_counts = history.groupBy("supplier_id", "order_year").agg(
            F.count("*").alias("past_lines"), F.sum("is_late").alias("past_late")
        )
        prior_years = (
            Window.partitionBy("supplier_id")
            .orderBy("order_year")
            .rowsBetween(*PRECEDING_FRAME)
        )
        prior_counts = yearly_counts.withColumns(
            {name: F.sum(name).over(prior_years) for name in _HISTORY_COLUMNS}
        )
        examples = lookup(history, prior_counts, "supplier_id", "order_year")
        examples = _with_features(
            lookup_attributes(examples, suppliers, "supplier_id", *_SUPPLIER_COLUMNS)
        )
        # Materialize first, because Spark does not apply skew join optimization to a join whose result it is caching.
        examples = materialize_to_parquet(examples.select("is_late", *_FEATURES))
        return cls(
            LogisticModel.fit(examples, list(_FEATURES), "is_late"),
            yearly_counts.groupBy("supplier_id").agg(
                *(F.sum(name).alias(name) for name in _HISTORY_COLUMNS)
            ),
        )

    @classmethod
    def load(cls, folder: Location) -> LateOrderModel:
        classifier = LogisticModel.load(folder / "classifier.json")
        return cls(
            classifier, OutputFolder(folder.spark, folder).read("supplier_records")
        )

    def save(self, folder: Location) -> None:
        OutputFolder(folder.spark, folder).write("supplier_records", self.records)
        self.classifier.save(folder / "classifier.json")

    def score(self, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
        """Return ``late_probability`` for each prepared order line, with its ``is_late`` label if known."""
        # Consecutive joins on the same key would share a shuffle, preventing Spark from splitting a skewed supplier key.
        attributes = union_tables(
            suppliers.select("supplier_id", *_SUPPLIER_COLUMNS), self.records
        )
        features = _with_features(
            lookup_attributes(
                lines, attributes, "supplier_id", *_SUPPLIER_COLUMNS, *_HISTORY_COLUMNS
            )
        )
        probability = self.classifier.probability().alias("late_probability")
        return features.select(*ORDER_LINE_KEY, probability, "is_late")


def _with_features(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: F.expr(formula) for name, formula in _FEATURES.items()}
    )

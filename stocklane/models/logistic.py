"""Logistic regression: fitted with MLlib, saved as its coefficients and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide, total
from stocklane.operators.joins import drop_null_rows
from stocklane.sources.storage import Location

_L2_PENALTY = 1e-3
_NUM_SCORE_BINS = 100_000


@dataclass(frozen=True)
class LogisticModel:
    """Model log odds as ``intercept`` plus a weighted sum of feature columns. Features must be non-null."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit on rows labelled 0 or 1. Return a smoothed intercept-only model if either class is missing."""
        vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
        train_df = (
            drop_null_rows(examples, label_col)
            .select(label_col, vector.alias("features"))
            .persist()
        )
        try:
            n_rows, n_positives = train_df.agg(F.count("*"), total(label_col)).first()
            if n_positives in (0, n_rows):
                return cls(math.log((n_positives + 1) / (n_rows - n_positives + 1)), {})
            # Iteratively reweighted least squares needs about six passes over the data; gradient methods need dozens.
            model = GeneralizedLinearRegression(
                family="binomial", labelCol=label_col, regParam=_L2_PENALTY
            ).fit(train_df)
        finally:
            train_df.unpersist()
        return cls(
            model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
        )

    @classmethod
    def load(cls, file: Location) -> LogisticModel:
        return cls(**file.read_json())

    def save(self, file: Location) -> None:
        file.create_json(asdict(self))

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the model's feature columns."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {name}" for name, weight in self.weights.items()),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Summarise labelled predictions in one row: row count, positive rate, mean probability and ``auc``.

    ROC AUC is computed over a fixed number of score bins to avoid sorting all rows in a single task.
    """
    bins = (
        drop_null_rows(predictions, label_col)
        .groupBy(F.floor(F.col(probability_col) * _NUM_SCORE_BINS).alias("step"))
        .agg(
            F.sum(label_col).cast("double").alias("positives"),
            F.sum(1 - F.col(label_col)).cast("double").alias("negatives"),
            F.sum(probability_col).alias("expected"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    positives = total("positives")
    negatives = total("negatives")
    return bins.withColumn("pairs_in_order", F.col("positives") * negatives_below).agg(
        (positives + negatives).cast("bigint").alias("n_rows"),
        safe_divide(positives, positives + negatives).alias("outcome_share"),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(F.sum("pairs_in_order"), positives * negatives).alias("auc"),
    )

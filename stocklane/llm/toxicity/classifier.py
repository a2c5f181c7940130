"""Train the toxicity model and score documents with it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.llm.documents import make_sliced_arrow_udf, iter_slices, text_as_utf8
from stocklane.llm.toxicity.boosting import BoostedTrees, IsotonicCalibrator
from stocklane.llm.toxicity.features import build_feature_matrix
from stocklane.llm.toxicity.lexicon import Term, learn_lexicons
from stocklane.operators.ordered import get_first_per_group
from stocklane.sources.scratch import materialize_to_parquet

SAMPLE_SIZE = 20_000
"""Maximum number of labelled documents used for training. Only their ids and features are collected to the driver."""

THRESHOLD = 0.5

_NUM_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees over the features derived from it, and a calibrator. Without trees, every score is 0."""

    lexicon: Sequence[Term] = ()
    trees: BoostedTrees | None = None
    calibration: IsotonicCalibrator | None = None

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        if self.trees is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(
            self.calibration(
                self.trees.margins(build_feature_matrix(texts, self.lexicon))
            )
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ToxicityModel:
    """Fit a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The sample is the ``sample_size`` labelled ids with the smallest hashes, deduplicated by text. To prevent target
    leakage, each text's features come from an out-of-fold lexicon, and the calibrator is fitted on out-of-fold
    predictions.

    Null ids and other label values are ignored. An id or text with conflicting labels counts as toxic, and an id
    with several texts uses the smallest. With no labelled documents the model always scores 0, and with only one
    class it always scores that class's label.
    """
    sample = _sample_training_data(documents, labels, sample_size)
    if sample.isEmpty():
        return ToxicityModel()
    *oof_lexicons, lexicon = learn_lexicons(sample, _NUM_FOLDS)
    feature_table = _extract_features(sample, oof_lexicons).toArrow().sort_by("key")
    matrix = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(len(feature_table), -1)
    )
    targets = feature_table["label"].to_numpy()
    folds = feature_table["fold"].to_numpy()

    oof_margins = np.zeros(len(targets))
    for is_held_out in (folds == fold for fold in np.unique(folds)):
        oof_margins[is_held_out] = BoostedTrees(
            matrix[~is_held_out], targets[~is_held_out]
        ).margins(matrix[is_held_out])
    return ToxicityModel(
        lexicon, BoostedTrees(matrix, targets), IsotonicCalibrator(oof_margins, targets)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Existing columns with those names are overwritten. Only ``text`` is read, without truncation, and null is scored
    as empty. Identical texts get identical scores, duplicate rows are preserved, and empty input gives an empty result.
    """
    scored = documents.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_toxicity` predicts 0, unchanged."""
    return documents.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return make_sliced_arrow_udf(model.score, "double")(text_as_utf8())


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    label = F.col("toxic").try_cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    texts = documents.select("doc_id", text_as_utf8().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = get_first_per_group(texts, ["doc_id"], ["text"])
    distinct = (
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", F.xxhash64("text"))
    )
    return materialize_to_parquet(
        distinct.withColumn("fold", F.pmod("key", F.lit(_NUM_FOLDS)))
    )


def _extract_features(
    sample: DataFrame, lexicons: Sequence[Sequence[Term]]
) -> DataFrame:
    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                for row_slice in iter_slices(fold_rows["text"]):
                    features = pa.array(
                        list(
                            build_feature_matrix(fold_rows["text"][row_slice], lexicon)
                        )
                    )
                    yield fold_rows[row_slice].select(
                        ["key", "fold", "label"]
                    ).append_column("features", features)

    return sample.mapInArrow(
        extract_batch_features, "key long, fold long, label int, features array<double>"
    )

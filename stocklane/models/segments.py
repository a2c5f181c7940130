"""Supplier risk segmentation using k-means instead of fixed thresholds.

Each iteration is a single distributed aggregation over all suppliers. Initial centroids are sampled by hashing and
means use exact sums, so the clusters do not depend on how the input is partitioned.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import MAX_MEASURE_VALUE, clip
from stocklane.operators.joins import drop_null_rows
from stocklane.sources.scratch import materialize

# Risk direction of each feature: 1 if higher values mean more risk, -1 if they mean less.
FEATURES = {"fill_rate": -1, "late_share": 1, "delay_days": 1}

_NUM_INITS = 4
"""Number of k-means initialisations. The runs share each pass over the data, and the lowest-cost result is used."""

Centroids = tuple[tuple[float, ...], ...]


def segment_suppliers(performance: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return the suppliers with no null features, each assigned a ``segment``; 0 is the lowest risk.

    Features are standardised so that none dominates because of its scale.
    """
    suppliers = materialize(
        drop_null_rows(performance, *FEATURES).select("supplier_id", *FEATURES)
    )
    features = [clip(name, -MAX_MEASURE_VALUE, MAX_MEASURE_VALUE) for name in FEATURES]
    count, *moments = suppliers.agg(
        F.count("*"), *(F.struct(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    if not count:
        return suppliers.withColumn("segment", F.lit(0))

    standardised = [
        F.round((feature - mean) / stddev, 6) if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    points = materialize(suppliers.withColumn("point", F.array(*standardised)))
    centroids = _fit_kmeans(points, _init_centroids(points, n_segments))
    by_risk = sorted(
        centroids,
        key=lambda centroid: sum(
            x * sign for x, sign in zip(centroid, FEATURES.values())
        ),
    )
    return points.select(
        "supplier_id",
        *FEATURES,
        _nearest_centroid(_centroids_literal([by_risk])[0])["segment"].alias("segment")
    )


def _init_centroids(points: DataFrame, n_segments: int) -> list[Centroids]:
    """Initialise each run with k-means++, sampling points weighted by squared distance to their nearest centroid."""
    runs: list[Centroids] = [()] * _NUM_INITS
    for segment in range(n_segments):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("fit", F.lit(segment), "supplier_id"), 12)
            + 0.5
        ) / 2.0**52
        sampling_key = F.try_divide(-F.log(uniform), F.coalesce("distance", F.lit(1.0)))
        sampled = dict(
            _assign_segments(points, runs)
            .groupBy("fit")
            .agg(F.min_by("point", sampling_key))
            .collect()
        )
        runs = [
            (*centroids, tuple(sampled[run])) if sampled[run] else centroids
            for run, centroids in enumerate(runs)
        ]
    return runs


def _fit_kmeans(points: DataFrame, runs: list[Centroids]) -> Centroids:
    """Iterate Lloyd's algorithm until no run produces new centroids, then return the lowest-cost centroids."""
    costs: dict[Centroids, float] = {}
    sums = F.array(*(_exact_sum(F.col("point")[axis]) for axis in range(len(FEATURES))))
    while runs:
        clusters = _assign_segments(points, runs).groupBy("fit", "segment")
        totals = clusters.agg(
            F.count("*").alias("size"),
            sums.alias("sums"),
            _exact_sum(F.col("distance")),
        ).collect()
        updated_runs = set()
        for run, centroids in enumerate(runs):
            run_totals = [row for row in totals if row.fit == run]
            costs[centroids] = sum(row[-1] for row in run_totals)
            updated_runs.add(
                tuple(
                    sorted(
                        tuple(float(total) / row.size for total in row.sums)
                        for row in run_totals
                    )
                )
            )
        runs = sorted(updated_runs - costs.keys())
    return min(reversed(costs), key=costs.get)


def _assign_segments(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and run (``fit``), with the nearest ``segment`` and its squared ``distance``."""
    df = points.select(
        "supplier_id",
        "point",
        F.posexplode(_centroids_literal(runs)).alias("fit", "centres"),
    )
    return df.withColumn("nearest", _nearest_centroid(F.col("centres"))).select(
        "supplier_id", "point", "fit", "nearest.*"
    )


def _nearest_centroid(centroids: Column) -> Column:
    def build_candidate(centroid: Column, segment: Column) -> Column:
        distance = sum(
            (F.col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(FEATURES))
        )
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    return F.array_min(F.transform(centroids, build_candidate))


def _centroids_literal(runs: Sequence[Sequence[Sequence[float]]]) -> Column:
    return F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28,12)"))

"""Propagate values through each product's graph until convergence, with no iteration limit.

``legs`` is an edge list with ``product_id``, ``from_store_id`` (null for the external source), ``to_store_id``
and ``weight``. All graphs are processed together using joins, so none has to fit in a single task, and each
iteration processes only the data that has not converged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.operators.joins import drop_null_rows, lookup, union_tables
from stocklane.sources.scratch import materialize, materialize_to_parquet

EDGE_KEY = ("product_id", "from_store_id", "to_store_id")

_STEPS_PER_CHECKPOINT = 4

# Smaller deltas are not propagated. This is about 100 times the floating-point rounding error at 1.0.
_CONVERGENCE_TOLERANCE = 1e-14


def compute_shortest_path_costs(legs: DataFrame) -> DataFrame:
    """Compute the shortest path cost (``value``) from the external source per reachable product and store.

    A node's edge from the external source holds its best known cost, which each iteration propagates to its
    successors. Nodes with a single incoming edge are bypassed instead by joining that edge to their outgoing edges,
    so chain lengths halve every iteration. Products with no improved path have converged and are not processed again.
    """
    converged_edges = []
    active_edges = legs.select(*EDGE_KEY, "weight")
    while True:
        relaxed_edges = materialize_to_parquet(_relax_edges(active_edges))
        improved_products = (
            relaxed_edges.filter("improved").select("product_id").distinct()
        )
        if improved_products.isEmpty():
            source_edges = union_tables(*converged_edges, relaxed_edges).filter(
                F.isnull("from_store_id")
            )
            return source_edges.selectExpr(
                "product_id", "to_store_id AS store_id", "weight AS value"
            )
        converged_edges.append(
            relaxed_edges.join(improved_products, "product_id", "anti")
        )
        active_edges = relaxed_edges.join(improved_products, "product_id", "semi")


def propagate_weighted_sums(legs: DataFrame) -> DataFrame:
    """Compute ``value`` per product and store as the weighted sum of its predecessors (the external source is 1).

    A node's incoming weights from internal nodes must sum to less than 1. Each iteration propagates only the previous
    one's deltas, so it joins just the frontier, which empties along chains and decays along cycles. Each checkpoint
    drops the edges of products with an empty frontier, so a few slow cycles do not force a rescan of every graph.
    """
    legs = materialize_to_parquet(legs.select(*EDGE_KEY, "weight"))
    frontier = legs.filter(F.isnull("from_store_id")).selectExpr(
        "product_id", "to_store_id", "weight AS value"
    )
    deltas = [frontier]
    while not frontier.isEmpty():
        active_products = (
            frontier.filter(F.col("value") > 0).select("product_id").distinct()
        )
        legs = materialize_to_parquet(
            drop_null_rows(legs, *EDGE_KEY).join(active_products, "product_id", "semi")
        )
        step_deltas = []
        for step in range(1, _STEPS_PER_CHECKPOINT + 1):
            frontier = _passed_on(frontier, legs)
            step_deltas.append(
                frontier.withColumn("is_last", F.lit(step == _STEPS_PER_CHECKPOINT))
            )
        deltas.append(materialize_to_parquet(union_tables(*step_deltas)))
        frontier = deltas[-1].filter("is_last")
    grouped_deltas = union_tables(*deltas).groupBy(
        "product_id", F.col("to_store_id").alias("store_id")
    )
    return grouped_deltas.agg(F.sum("value").alias("value"))


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], independent: Sequence[str]
) -> DataFrame:
    """Apply ``step`` repeatedly until no row has its ``moved`` flag set.

    Rows that differ in the ``independent`` columns must never affect each other. The state is repartitioned
    by those columns once per checkpoint, so the steps in between can avoid a shuffle.
    """
    while True:
        state = state.repartition(*independent)
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = step(state.drop("moved"))
        state = materialize(state)
        if state.filter("moved").isEmpty():
            return state.drop("moved")


def _passed_on(frontier: DataFrame, legs: DataFrame) -> DataFrame:
    origins = frontier.withColumnRenamed("to_store_id", "from_store_id")
    by_destination = (
        drop_null_rows(legs, *EDGE_KEY)
        .join(origins, ["product_id", "from_store_id"])
        .groupBy("product_id", "to_store_id")
    )
    return by_destination.agg(
        F.sum(F.col("weight") * F.col("value")).alias("value")
    ).filter(F.col("value") > _CONVERGENCE_TOLERANCE)


def _relax_edges(legs: DataFrame) -> DataFrame:
    is_skipped = F.count("*") == 1
    incoming = legs.groupBy("product_id", "to_store_id").agg(
        is_skipped.alias("is_skipped"),
        F.when(is_skipped, F.max("from_store_id")).alias("source"),
        F.when(is_skipped, F.min("weight"))
        .otherwise(F.min(F.when(F.isnull("from_store_id"), F.col("weight"))))
        .alias("cost"),
    )
    candidates = lookup(
        legs,
        incoming.withColumnRenamed("to_store_id", "from_store_id"),
        "product_id",
        "from_store_id",
    )
    candidates = candidates.selectExpr(
        "product_id",
        "to_store_id",
        """stack(2,
            from_store_id, IF(is_skipped, NULL, weight), true,
            source, cost + weight, false
        ) AS (from_store_id, weight, is_known)""",
    )
    new_cost = F.min("weight")
    old_cost = F.min(F.when(F.col("is_known"), F.col("weight")))
    return (
        drop_null_rows(candidates, "weight")
        .filter("from_store_id IS DISTINCT FROM to_store_id")
        .groupBy(*EDGE_KEY)
        .agg(
            new_cost.alias("weight"),
            (F.isnull("from_store_id") & ~F.equal_null(new_cost, old_cost)).alias(
                "improved"
            ),
        )
    )

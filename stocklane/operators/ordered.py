"""Order-dependent operators: running totals, exact quantiles and FIFO allocation.

A window function sorts each window partition in a single task. Product and supplier counts grow with the
business, so these operators range-partition each group and propagate only the per-partition totals.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.measures import safe_divide
from stocklane.operators.joins import drop_null_rows, union_tables
from stocklane.sources.scratch import materialize

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Each task drops its other rows before the shuffle, even for skewed keys."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    *,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_overall`` for each value.

    ``order`` must have no ties. ``combine`` may be any aggregate that can be reapplied to its partial results,
    such as ``F.max``.
    """
    df = df.withColumns(dict(values))
    # Range boundaries are sampled, so materialize to keep partition IDs stable for all downstream uses.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    # This window reads one row per range partition and computes each partition's starting offset.
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding = {
        name: combine(name).over(group_window.rowsBetween(*PRECEDING_FRAME))
        for name in values
    }
    overall = {
        f"{name}_overall": combine(name).over(
            group_window.rowsBetween(*UNBOUNDED_FRAME)
        )
        for name in values
    }
    partition_offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*(combine(name).alias(name) for name in values))
        .withColumns(preceding | overall | {"_opens": F.lit(True)})
    )

    window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(F.desc("_opens"), *order)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    running_totals = {name: combine(name).over(window) for name in values}
    group_totals = {name: F.first(name).over(window) for name in overall}
    return (
        union_tables(partitioned, partition_offsets)
        .withColumns(running_totals | group_totals)
        .filter(F.isnull("_opens"))
        .drop("_slice", "_opens")
    )


def compute_summary_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group, ignoring nulls.

    Quartiles are interpolated linearly. Spark's ``percentile`` holds a group's values in one buffer;
    this instead counts each distinct value and derives the quartiles from the cumulative frequency.
    """
    value = F.col(value_col)
    frequency = F.col("copies")
    counts = df.groupBy(group_col, value_col).agg(F.count(value_col).alias("copies"))
    ranked = with_running_totals(
        counts, {"seen": frequency, "sum": value * frequency}, [value_col], [group_col]
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("seen") > rank, value))

    def compute_quantile(fraction: float) -> Column:
        rank = (F.col("seen_overall") - 1) * fraction
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank % 1)

    count = F.sum(frequency)
    sum_of_squares = F.sum(
        frequency * (value - safe_divide("sum_overall", "seen_overall")) ** 2
    )
    return ranked.groupBy(group_col).agg(
        count.alias("count"),
        safe_divide(F.max("sum_overall"), count).alias("mean"),
        F.sqrt(safe_divide(sum_of_squares, count - 1)).alias("std"),
        F.min(value_col).alias("min"),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in _QUARTILES.items()
        ),
        F.max(value_col).alias("max"),
    )


def allocate_in_order(
    parties: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Allocate supply to demand within each group, first in, first out according to ``order``.

    ``parties`` has the columns ``party``, ``gives`` (true for supply, false for demand) and ``units``, a
    positive integer. Returns the group columns, ``giver``, ``taker`` and ``units``.

    Running totals map supply and demand to consecutive intervals, and each overlap between the two is an
    allocation. An overlap can only begin at the start of an interval, so no pairwise join is needed.
    """
    is_supply, units = F.col("gives"), F.col("units")
    quantities = {"given": F.when(is_supply, units), "taken": F.when(~is_supply, units)}
    end = F.when(is_supply, F.col("given")).otherwise(F.col("taken"))
    intervals = with_running_totals(parties, quantities, order, group_cols).select(
        *group_cols,
        is_supply,
        (end - units).alias("start"),
        F.struct(end.alias("end"), "party").alias("stretch"),
    )

    interval_exprs = {
        "giver": F.when(is_supply, F.col("stretch")),
        "taker": F.when(~is_supply, F.col("stretch")),
    }
    matched = with_running_totals(
        intervals, interval_exprs, ["start", "gives"], group_cols, combine=F.max
    )
    overlap = F.least("giver.end", "taker.end") - F.col("start")
    return (
        drop_null_rows(matched, "giver", "taker")
        .filter(overlap > 0)
        .select(*group_cols, "giver.party", "taker.party", overlap)
        .toDF(*group_cols, "giver", "taker", "units")
    )

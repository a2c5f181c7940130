"""Grouping by high-cardinality keys."""

from math import ceil

from pyspark.sql import DataFrame, GroupedData

from stocklane.sources.storage import estimate_input_bytes

MIN_TASK_BYTES = 256 * 1024
MAX_TASK_BYTES = 8 * 1024 * 1024
"""Maximum on-disk input per aggregation task. A 6-byte Parquet row takes about 200 bytes in a hash table."""


def group_by_grain(rows: DataFrame, *grain: str) -> GroupedData:
    """Group by a fine grain, such as product, store and month, scaling the partition count with the input size.

    A plain ``groupBy`` starts with a map-side partial aggregation, which at this grain removes few rows and holds
    millions of groups in memory. This function repartitions first, based on the size of the input files.
    All rows of a group go through one task, so prefer ``groupBy`` for low-cardinality keys.
    """
    if not (input_bytes := estimate_input_bytes(rows)):
        return rows.repartition(*grain).groupBy(*grain)
    # Use at least two partitions, so small inputs get the same hash-partitioned plan as large ones.
    parallelism = max(
        2,
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            ceil(input_bytes / MIN_TASK_BYTES),
        ),
    )
    task_waves = ceil(input_bytes / (parallelism * MAX_TASK_BYTES))
    return rows.repartition(parallelism * task_waves, *grain).groupBy(*grain)

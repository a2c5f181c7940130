"""Lookups and joins that apply the warehouse's rules for null and duplicate keys.

No broadcast hints are used. Spark broadcasts a side whose estimated size is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and splits skewed partitions.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup(df: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left join a dimension on ``keys``.

    Unmatched rows are kept with nulls, null keys never match, and duplicate dimension keys fan out rows.
    """
    # Once the dimension's null keys are dropped, null-safe equality is equivalent to plain equality. It is used
    # to force a shuffle on each side, even if the dimension was just grouped by the same key, because
    # AQE only applies skew join optimization to a join whose direct inputs are both shuffles.
    return join_null_safe(df, drop_null_rows(dimension, *keys), keys, "left")


def lookup_attributes(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join dimension attributes without fanning out rows; see :func:`deduplicate_dimension`."""
    return lookup(df, deduplicate_dimension(dimension, key, *attributes), key)


def deduplicate_dimension(
    dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return one row per key, with the minimum non-null value of each attribute."""
    return dimension.groupBy(key).agg(
        *(F.min(attribute).alias(attribute) for attribute in attributes)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.expr(f"{key} <=> {right_key}") for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    A union followed by one aggregation aligns several tables in a single shuffle, with null keys matching.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def create_placeholder_rows(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per value. Union these with a table before grouping so that empty groups appear."""
    values_array = F.lit(list(values)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(values_array).alias(column))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))

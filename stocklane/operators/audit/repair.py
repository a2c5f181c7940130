"""Repair foreign keys misformatted by spreadsheets or source systems."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.measures import coalesce_zero, sum_if
from stocklane.operators.audit.keys import foreign_key_usage, get_dimension_keys
from stocklane.operators.joins import lookup
from stocklane.sources.catalog import FOREIGN_KEYS

OUTCOMES = ("null", "matched", "repairable", "ambiguous", "unknown")


def normalise_key(key: str) -> Column:
    """Trim and uppercase a key, then strip a trailing ``.0`` and leading zeros. Return null if the result is empty."""
    cleaned = F.translate(
        F.btrim(key, F.lit(" \t\n\x0b\x0c\r")), ascii_lowercase, ascii_uppercase
    )
    return F.nullif(
        F.regexp_replace(F.regexp_replace(cleaned, r"\.0\z", ""), r"\A0+", ""),
        F.lit(""),
    )


def classify_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` per ``subject`` and ``outcome``, with orphans broken down by ``old_key`` and ``new_key``.

    An orphan key is repairable if exactly one key in its dimension has the same normalised form.
    """
    candidates = get_dimension_keys(tables).groupBy(
        "dimension", normalise_key("value").alias("loose")
    )
    candidates = candidates.agg(
        F.count("*").alias("candidates"), F.min("value").alias("candidate")
    )
    key_usage = foreign_key_usage(tables).withColumn(
        "old_key", F.when(F.col("is_orphan"), F.col("value"))
    )
    key_usage = key_usage.groupBy("subject", "dimension", "is_key", "old_key").agg(
        F.sum("n_rows").alias("n_rows")
    )
    outcome = (
        F.when(~F.col("is_key"), "null")
        .when(F.isnull("old_key"), "matched")
        .when(coalesce_zero("candidates") == 0, "unknown")
        .when(F.col("candidates") == 1, "repairable")
        .otherwise("ambiguous")
    )
    new_key = F.when(F.col("candidates") == 1, F.col("candidate"))
    joined = lookup(
        key_usage.withColumn("loose", normalise_key("old_key")),
        candidates,
        "dimension",
        "loose",
    )
    return joined.select(
        "subject",
        outcome.alias("outcome"),
        "old_key",
        new_key.alias("new_key"),
        "n_rows",
    )


def count_outcomes(classified_keys: DataFrame) -> DataFrame:
    """Count rows per subject, with one column per outcome."""
    counts = (
        sum_if(F.col("outcome") == outcome, "n_rows").alias(f"n_{outcome}")
        for outcome in OUTCOMES
    )
    return classified_keys.groupBy("subject").agg(*counts)


def repair_fact(
    raw_df: DataFrame, fact_name: str, classified_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with orphan keys repaired, and the quarantined rows unrepaired with ``failed_keys``."""
    df, repaired_keys, failed_keys = raw_df, {}, []
    for key in FOREIGN_KEYS[fact_name]:
        orphans = classified_keys.filter(F.col("subject") == f"{fact_name}.{key}")
        orphans = orphans.selectExpr(
            f"old_key AS {key}", f"struct(new_key) AS _{key}_orphan"
        )
        df = lookup(df.withColumn(key, F.col(key).cast("string")), orphans, key)
        orphan = F.col(f"_{key}_orphan")
        repaired_keys[key] = F.coalesce(orphan["new_key"], key)
        failed_keys.append(F.when(orphan.isNotNull() & orphan["new_key"].isNull(), key))

    temp_columns = [f"_{key}_orphan" for key in repaired_keys]
    is_valid = F.coalesce(*failed_keys).isNull()
    quarantined = df.filter(~is_valid).withColumn(
        "failed_keys", F.array_compact(F.array(*failed_keys))
    )
    return df.filter(is_valid).withColumns(repaired_keys).drop(
        *temp_columns
    ), quarantined.drop(*temp_columns)

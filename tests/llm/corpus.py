"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be bi bo da de di fa fe ga go ka ke la le li ma me mi na ne ra re ri sa se ta té zü ño".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

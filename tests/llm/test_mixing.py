"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.llm.mixing import mix_sources, compute_sampling_rates
from tests.compare import assert_rows
from tests.llm.corpus import get_physical_plan


def create_skewed_corpus(spark, n_docs: int):
    """Create a corpus in which 90% of the documents come from one source."""
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "'text' AS text", "IF(id % 10 = 0, 'rare', 'hot') AS source"
    )


def test_sampling_rates_match_hand_computed_values(spark):
    rows = [
        (1, "aaaaaa", "a"),
        (2, None, "a"),
        (3, "é", None),
        (4, "", "empty"),
        (5, "bb", "unlisted"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rates_df = compute_sampling_rates(
        df, {"a": 3, None: 1, "empty": 5, "absent": 9}, epochs=2
    )
    assert_rows(
        rates_df,
        [
            ("a", 6, 0.75, 2.5),
            (None, 2, 0.25, 2.5),
            ("empty", 0, 0.0, 0.0),
            ("unlisted", 2, 0.0, 0.0),
        ],
    )


def test_counts_follow_poisson_distribution_and_match_weights(spark):
    mixed = mix_sources(
        create_skewed_corpus(spark, 40_000), {"hot": 3, "rare": 1}
    ).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 30_000, "rare": 10_000}, rel=0.03
    )
    counts = Counter(row.doc_id for row in mixed if row.source == "rare")
    assert {(row.doc_id, row["copy"]) for row in mixed} >= {
        (doc, n) for doc in counts for n in range(counts[doc])
    }
    histogram = Counter(counts[doc_id] for doc_id in range(0, 40_000, 10))
    for count in range(8):
        assert histogram[count] / 4000 == pytest.approx(
            math.exp(-2.5) * 2.5**count / math.factorial(count), abs=0.02
        )


def test_large_sampling_rate_does_not_underflow(spark):
    counts_df = (
        mix_sources(
            create_skewed_corpus(spark, 400).withColumn("source", F.lit("one")),
            epochs=3000,
        )
        .groupBy("doc_id")
        .count()
    )
    mean, variance = counts_df.agg(F.avg("count"), F.variance("count")).first()
    assert mean == pytest.approx(3000, rel=0.005) and variance == pytest.approx(
        3000, rel=0.25
    )


def test_row_order_is_shuffled_and_depends_only_on_seed(spark):
    df = create_skewed_corpus(spark, 2000)
    mixed = mix_sources(df).collect()
    assert (
        mixed
        == mix_sources(df.repartition(7)).collect()
        != mix_sources(df, seed=1).collect()
    )
    assert (
        sum(first.doc_id == second.doc_id for first, second in zip(mixed, mixed[1:]))
        < 15
    )
    assert sum(row.source == "rare" for row in mixed[:400]) == pytest.approx(
        200, abs=40
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "twice", None),
        (2, "twice", None),
        (3, "x" * 300_000, None),
    ]
    colliding_columns = dict.fromkeys(
        ["rate", "count", "row", "draw", "copy"], F.lit("mine")
    )
    df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).withColumns(colliding_columns)
    row_counts = Counter(mix_sources(df, epochs=30, copy_column=None).collect())
    assert row_counts.keys() == set(df.collect())
    for row, count in row_counts.items():
        mean = 60 if row.doc_id == 2 else 30
        assert count == pytest.approx(mean, abs=3 * math.sqrt(mean))


@pytest.mark.parametrize("other_column", ["map('same', 1)", "map('differs', id)"])
def test_duplicates_with_null_ids_are_sampled_independently(spark, other_column):
    columns = (
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "'text' AS text",
        "IF(id % 3 = 0, 'copied', 'fresh') AS source",
    )
    df = spark.range(18_000).selectExpr(*columns, f"{other_column} AS other")
    mixed = mix_sources(df).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"copied": 9000, "fresh": 9000}, rel=0.04
    )
    n_sampled = sum(row["copy"] == 0 for row in mixed if row.source == "copied")
    assert n_sampled == pytest.approx(6000 * (1 - math.exp(-1.5)), rel=0.03)
    assert max(len(list(run)) for _, run in groupby(row.source for row in mixed)) < 30
    assert mixed == mix_sources(df.repartition(7)).collect()


def test_handles_empty_input_rejects_negative_weights_and_avoids_python_udfs(spark):
    assert (
        mix_sources(create_skewed_corpus(spark, 0)).collect()
        == mix_sources(create_skewed_corpus(spark, 9), {"other": 1}).collect()
        == []
    )
    with pytest.raises(InvalidOptionError):
        mix_sources(create_skewed_corpus(spark, 9), {"hot": -1})
    plan = get_physical_plan(mix_sources(create_skewed_corpus(spark, 9)))
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan

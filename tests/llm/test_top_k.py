"""Tests for top-k vector search, checked against brute-force scoring."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklane.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from stocklane.llm.top_k import SortedLists, quantize, top_k_search
from tests.compare import assert_rows


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def find_top_k_brute_force(vectors: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        neighbors = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, start=1)
        ]
    return rows


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 12))
def test_pruning_preserves_top_k_and_tie_breaking(seed, size, k):
    vectors, queries = (
        np.random.default_rng(seed).integers(-2, 3, (2, size, 4)).astype(float)
    )
    top_indices, _ = SortedLists(vectors).best(queries, k)
    assert np.array_equal(
        np.sort(top_indices),
        np.sort(np.argsort(-queries @ vectors.T, kind="stable")[:, :k]),
    )


def test_scan_stops_early_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(1, 4, (1000, 8)).astype(float)
    vectors[[5, 50, 500]] *= 100
    top_indices, depths = SortedLists(vectors).best(np.ones((1, 8)), 3)
    assert sorted(top_indices[0]) == [5, 50, 500] and depths[0] == 500


@pytest.mark.parametrize("largest", [2, 2**29])
def test_search_matches_brute_force_across_shards_and_blocks(spark, largest):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-largest, largest + 1, (120, 5)).tolist(),
            start=-10,
        )
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0}
    result_df = top_k_search(
        table(spark, vectors.items()),
        table(spark, queries.items()),
        7,
        shard_size=30,
        block_size=12,
    )
    assert_rows(result_df, find_top_k_brute_force(vectors, queries, 7))


def test_handles_edge_case_rows_and_fewer_than_k_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [9]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7, 7]),
    ]
    vectors_df = table(spark, rows).withColumns(
        dict.fromkeys(["shard", "block", "score", "rank"], F.lit("mine"))
    )
    valid_vectors = {1: [1, 2], 2: [3], 3: []}
    assert_rows(
        top_k_search(vectors_df, vectors_df, 20),
        find_top_k_brute_force(valid_vectors, valid_vectors, 20),
    )
    assert top_k_search(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_k_search(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [1.0, float("-inf")], [None], None, []]
    embeddings_df = spark.createDataFrame(
        [(values,) for values in embeddings], "embedding array<float>"
    )
    actual = [
        vector
        for (vector,) in embeddings_df.select(
            quantize(F.col("embedding"), 64)
        ).collect()
    ]
    assert actual == [[32, -1], None, None, None, None, []]


def test_report_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        assert_rows(
            nearest_vectors(spark, data_dir),
            connection.execute(NEAREST_VECTORS_SQL).fetchall(),
        )

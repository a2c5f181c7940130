"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor, 2001)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.sources.scratch import materialize_to_parquet

SHARD_SIZE = 4096
BLOCK_SIZE = 2048
"""Target numbers of vectors (shard) and queries (block) per task. Neither affects the result."""

_QUERIES_PER_BATCH = 128


def quantize(embedding: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return F.when(
        is_finite,
        F.transform(embedding, lambda value: F.floor(value.cast("double") * scale)),
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Vectors are
    hash-partitioned into shards and queries into blocks. Each task searches one shard for one block, and only its
    top candidates are merged.

    Ties go to the smaller id. A query never matches the vector with its own id, and returns all others if there are
    fewer than ``k``. Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the smallest vector. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    A score that overflows 64 bits fails the job.
    """
    if min(k, shard_size, block_size) < 1:
        raise InvalidOptionError("k, shard_size and block_size must be positive")
    vectors, n_shards = _assign_partitions(vectors, shard_size, "shard")
    queries, n_blocks = _assign_partitions(queries, block_size, "block")
    vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    cogrouped = vectors.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """One list of vector components per dimension, sorted by descending magnitude and only read sequentially."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each query's top ``k`` vectors and its scan depth. Ties go to the earlier row.

        The entries read so far give every vector a partial score. An unread component is no larger in magnitude
        than the next entry of its list, which gives lower and upper bounds on the full score. A query stops once
        every upper bound outside its current top ``k`` is below the smallest lower bound within it.
        """
        n_vectors = len(self._rows)
        n_excluded = max(n_vectors - k, 0)
        top_rows = np.tile(np.arange(n_vectors - n_excluded), (len(queries), 1))
        depths = np.zeros(len(queries), int)
        is_active = np.full(len(queries), n_excluded > 0)
        # Scale the scores so that subtracting the row index breaks ties without reordering distinct scores.
        weights = queries * n_vectors
        tie_breaker = np.arange(n_vectors).astype(queries.dtype)
        for depth, seen, unread, frontier in self._read():
            active = np.flatnonzero(is_active)
            if not len(active):
                break
            for batch in np.array_split(active, -(-len(active) // _QUERIES_PER_BATCH)):
                partial_scores = weights[batch] @ seen.T - tie_breaker
                error_bound = (np.abs(weights[batch]) * frontier) @ unread.T
                lower = partial_scores - error_bound
                upper = partial_scores + error_bound
                candidates = np.argpartition(lower, n_excluded, axis=1)[:, n_excluded:]
                np.put_along_axis(upper, candidates, -np.inf, axis=1)
                is_active[batch] = upper.max(axis=1) >= np.take_along_axis(
                    lower, candidates, axis=1
                ).min(axis=1)
                top_rows[batch], depths[batch] = candidates, depth
        return top_rows, depths

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Advance all lists in lockstep, reading half of the remaining entries at each step."""
        seen = np.zeros_like(self._values)
        unread = np.ones_like(self._values)
        depth, n_vectors = 0, len(self._rows)
        while depth < n_vectors:
            entries = slice(depth, depth := depth + (n_vectors - depth + 1) // 2)
            np.put_along_axis(seen, self._rows[entries], self._values[entries], axis=0)
            np.put_along_axis(unread, self._rows[entries], 0, axis=0)
            yield depth, seen, unread, np.abs(self._values[min(depth, n_vectors - 1)])


def _assign_partitions(
    df: DataFrame, partition_size: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a partition id in ``partition_col``, and the number of partitions."""
    valid = df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    min_vector = F.min(F.col("vector").cast("array<long>")).alias("vector")
    unique = materialize_to_parquet(
        valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(min_vector)
    )
    n_partitions = unique.count() // partition_size + 1
    return (
        unique.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    columns = ["query_id", "vec_id", "score"]
    if not len(shard) or not len(block):
        return pa.table([pa.array([], pa.int64())] * 3, columns)
    shard = shard.sort_by("vec_id")
    vectors, queries = _to_padded_matrices(shard["vector"], block["vector"])
    # Fetch k + 1 candidates because the query's own vector may be among them.
    top_rows, _ = SortedLists(vectors).best(queries, k + 1)
    scores = np.stack(
        [(vectors[rows] * queries).sum(axis=1) for rows in top_rows.T], axis=1
    )
    vec_ids = shard["vec_id"].to_numpy()[top_rows]
    query_ids = np.broadcast_to(block["vec_id"].to_numpy()[:, None], vec_ids.shape)
    return pa.table(
        [
            values[vec_ids != query_ids].astype(np.int64)
            for values in (query_ids, vec_ids, scores)
        ],
        columns,
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return zero-padded matrices, as doubles if those represent every score bound exactly, else as Python integers."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = int(max(length.max() for length in lengths))
    matrices, bound = [], 4 * width * len(lengths[0])
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(length), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [matrix.astype(float if bound < 2**53 else object) for matrix in matrices]

"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.functions.cells import quoted
from stocklane.llm.documents import text_as_bytes
from stocklane.sources.scratch import materialize_to_parquet

_COPIES_PER_CHUNK = 1024


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text size (``n_bytes``), ``target_share`` of the mix and sampling ``rate`` for each ``source``.

    The rate is the expected number of copies of each document in a mix ``epochs`` times the size of the corpus.
    Weights are relative and default to uniform. A null source is treated like any other. A source with no weight
    or no text gets a rate of 0, and the weight of a source missing from the data is redistributed proportionally.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, *(weights or {}).values()]
    ):
        raise InvalidOptionError("weights and epochs must be finite and not negative")
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(value))
        for name, value in (weights or {}).items()
    )
    weight = F.when(
        F.col("n_bytes") > 0, F.coalesce(*weight_cases, F.lit(float(weights is None)))
    ).otherwise(0.0)
    source_sizes = documents.groupBy("source").agg(
        F.sum(F.length(text_as_bytes())).alias("n_bytes")
    )
    sources = materialize_to_parquet(source_sizes.withColumn("weight", weight))

    # This collects only one row per distinct weight. The sum is exact, so it does not depend on row order.
    totals = sources.groupBy("weight").agg(F.count("*"), F.sum("n_bytes")).collect()
    total_weight = math.fsum(value * count for value, count, _ in totals)
    total_bytes = sum(row[2] for row in totals)
    target_share = F.coalesce(F.try_divide("weight", F.lit(total_weight)), F.lit(0.0))
    rate = F.coalesce(
        F.try_divide(target_share * float(epochs * total_bytes), "n_bytes"), F.lit(0.0)
    )
    return sources.select(
        "source", "n_bytes", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of the text, and shuffle the documents.

    A hash of the seed, ``doc_id`` and ``text`` is mapped to a copy count through the inverse Poisson CDF, with the
    rate from :func:`compute_sampling_rates` as its mean. Copies are numbered from 0 in ``copy_column``, which
    overwrites any column of that name. All rows are then sorted by a hash of document and copy number. The same
    input and seed give the same rows in the same order, regardless of partitioning or task retries.

    Target shares are met in expectation. Null and empty texts count as zero bytes but are sampled at their source's
    rate. Null ids are allowed, and empty input gives empty output. Rows that share id and text, including exact
    duplicates, get independent counts and sort keys, so a large group neither skews the shares nor stays clustered.
    """
    cdfs = materialize_to_parquet(
        _build_poisson_cdfs(compute_sampling_rates(documents, weights, epochs))
    )
    draws = _add_random_draws(documents, seed)
    # A tiny source can make up much of the mix, so repartition to avoid generating all its copies in one task.
    high_rate_copies = _replicate_rows(
        _add_copy_counts(draws, cdfs.filter("fewest > 0")), spread=True
    )
    sampled = _replicate_rows(
        _add_copy_counts(draws, cdfs.filter("fewest = 0")), spread=False
    ).union(high_rate_copies)
    row = (
        F.col("row").withField(quoted(copy_column), F.col("copy"))
        if copy_column
        else F.col("row")
    )
    copies = sampled.select(
        row.alias("row"), F.xxhash64("draw", "copy").alias("place"), "draw"
    )
    return copies.orderBy("place", "draw").select("row.*")


def _add_random_draws(documents: DataFrame, seed: int) -> DataFrame:
    """Give each ``row`` an independent hash-based ``draw``. Rows that share id and text are numbered and rehashed."""
    draws = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", text_as_bytes()).alias("draw"),
    )
    duplicate_draws = materialize_to_parquet(
        draws.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_draws.isEmpty():
        return draws
    duplicate_counts = (
        draws.join(duplicate_draws, "draw", "left_semi").groupBy("row", "draw").count()
    )
    duplicate_counts = duplicate_counts.withColumn(
        "draw", F.xxhash64("draw", F.to_json("row", {"timeZone": "UTC"}))
    )
    rehashed = _replicate_rows(duplicate_counts, spread=True).select(
        "row", F.xxhash64("draw", "copy").alias("draw")
    )
    return draws.join(duplicate_draws, "draw", "left_anti").unionByName(rehashed)


def _add_copy_counts(draws: DataFrame, cdfs: DataFrame) -> DataFrame:
    """Map each row's ``draw`` to a copy ``count`` by inverse CDF lookup, keeping only the sources in ``cdfs``."""
    joined = draws.join(cdfs, F.col("row.source").eqNullSafe(F.col("source")))
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    count = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability < uniform)
    )
    return joined.select("row", "draw", count.alias("count"))


def _replicate_rows(df: DataFrame, *, spread: bool) -> DataFrame:
    """Emit ``count`` copies of each ``row`` and ``draw``, numbered in ``copy``. ``spread`` repartitions the work."""
    chunks = df.withColumn(
        "first", F.explode(_range(F.lit(0), F.col("count"), _COPIES_PER_CHUNK))
    )
    if spread:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, "draw", "first")
    chunk_end = F.least(F.col("first") + _COPIES_PER_CHUNK, "count")
    return chunks.select(
        "row", "draw", F.explode(_range(F.col("first"), chunk_end)).alias("copy")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array that starts at the count ``fewest``.

    The counts cover more than ten standard deviations on either side of the mean, which a 52-bit draw cannot exceed.
    Probabilities are accumulated as log ratios to stay numerically stable at large rates.
    """
    rate = F.col("rate")
    half_width = 10 * F.sqrt("rate") + 20
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    df = rates.filter(rate > 0).withColumn("count", F.explode(counts))
    df = df.withColumn(
        "logarithm",
        F.sum(F.log(rate / F.greatest("count", F.lit(1)))).over(cumulative_window),
    )
    df = df.withColumn(
        "mass", F.exp(F.col("logarithm") - F.max("logarithm").over(source_window))
    )
    df = df.withColumn("mass", F.sum("mass").over(cumulative_window))
    df = df.withColumn("cumulative", F.col("mass") / F.max("mass").over(source_window))
    cdf = F.sort_array(F.collect_list("cumulative"))
    return df.groupBy("source").agg(
        F.min("count").alias("fewest"), cdf.alias("cumulative")
    )


def _range(start: Column, end: Column, step: int = 1) -> Column:
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step)))

"""Find the repeated passages in a corpus and report all their occurrences."""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.llm.documents import make_scalar_udf, map_rows, deduplicate_by_key
from stocklane.llm.repeats.index import (
    BUCKET_SIZE,
    MIN_LENGTH,
    build_index,
    get_keyed_texts,
)
from stocklane.llm.repeats.intervals import Repeat, common_prefix
from stocklane.sources.scratch import materialize_to_parquet


def find_maximal_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``repeat_id``, ``doc_id``, ``start`` and ``length`` (in bytes) per occurrence of a repeated passage.

    Each passage is at least ``min_length`` bytes long, is reported with all its occurrences, and is maximal: the
    occurrences do not all share the preceding byte or the following byte. A substring that occurs more often is
    reported as a separate passage. Together the passages cover every repeated byte, but one that only bridges
    passages overlapping by at least ``min_length`` bytes may be omitted.

    Null texts and empty input produce no passages. Duplicate rows count as separate occurrences.
    """
    index = build_index(documents, min_length, bucket_size)
    members = index.scan(
        _iter_repeat_members, "repeat string, digest binary, offset int, length long"
    )
    pieces = members.join(index.places, "digest").selectExpr(
        "repeat", "document", "start + offset AS start", "length"
    )
    passages = _extend_matches(
        _merge_overlapping_pieces(materialize_to_parquet(pieces)),
        get_keyed_texts(documents),
        min_length,
    )

    repeat_key = F.struct(
        F.min(F.struct("document", "start")).alias("first"),
        F.min("length").alias("length"),
    )
    repeat_ids = passages.groupBy("repeat").agg(
        F.md5(F.to_json(repeat_key)).alias("repeat_id")
    )
    unique_repeats = repeat_ids.groupBy("repeat_id").agg(
        F.min("repeat").alias("repeat")
    )
    return passages.join(unique_repeats, "repeat").select(
        "repeat_id", "document.doc_id", "start", "length"
    )


def _iter_repeat_members(
    repeats: Iterable[Repeat],
) -> Iterator[tuple[str, bytes, int, int]]:
    for left, right, members in repeats:
        repeat_key = f"{min(member.digest for member in members).hex()}:{left}:{right}"
        yield from (
            (repeat_key, member.digest, len(member.before) - left, left + right)
            for member in members
        )


def _merge_overlapping_pieces(pieces: DataFrame) -> DataFrame:
    """Reassemble multi-fragment passages by merging pieces that overlap identically in every occurrence."""
    origins = pieces.groupBy("repeat").agg(
        F.min(F.struct("document", "start"))["start"].alias("origin")
    )
    relative_pos = F.struct("document", F.col("start") - F.col("origin"))
    layout_hash = F.struct(
        *(
            F.sum(F.xxhash64(F.lit(seed), relative_pos).cast("decimal(28)"))
            for seed in (1, 2)
        )
    )
    groups = (
        pieces.join(origins, "repeat")
        .groupBy("repeat", "origin", "length")
        .agg(layout_hash.alias("layout"))
    )

    end = F.col("origin") + F.col("length")
    window = Window.partitionBy("layout").orderBy("origin", "repeat")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = groups.withColumn("opens", F.col("origin") > prev_max_end)
    numbered = numbered.withColumn("chain", F.count_if("opens").over(window))
    merged = numbered.groupBy("layout", "chain").agg(
        F.min(F.struct("origin", "repeat"))["repeat"].alias("repeat"),
        (F.max(end) - F.min("origin")).alias("length"),
    )
    return materialize_to_parquet(
        pieces.drop("length").join(merged.select("repeat", "length"), "repeat")
    )


def _extend_matches(
    occurrences: DataFrame, texts: DataFrame, context_size: int
) -> DataFrame:
    """Extend each merged match through regions shared with more occurrences, until it is maximal at both ends."""
    common_prefix_udf = make_scalar_udf(lambda pair: common_prefix(*pair), "int")
    completed = []
    while True:
        # The common prefix of a set of strings equals that of its lexicographic minimum and maximum.
        min_max_cols = (
            F.array(F.min(side), F.max(side)).alias(side) for side in ("left", "right")
        )
        extensions = (
            _get_context_bytes(occurrences, texts, context_size)
            .groupBy("repeat")
            .agg(*min_max_cols)
        )
        extensions = extensions.withColumns(
            {side: common_prefix_udf(F.col(side)) for side in ("left", "right")}
        )
        extended = occurrences.join(extensions, "repeat").select(
            "repeat",
            "document",
            (F.col("start") - F.col("left")).alias("start"),
            (F.col("length") + F.col("left") + F.col("right")).alias("length"),
            (F.greatest("left", "right") == context_size).alias("is_open"),
        )
        extended = materialize_to_parquet(extended)
        completed.append(extended.filter("NOT is_open"))
        occurrences = extended.filter("is_open")
        context_size = context_size * 8
        if occurrences.isEmpty():
            return reduce(DataFrame.union, completed)


def _get_context_bytes(
    occurrences: DataFrame, texts: DataFrame, context_size: int
) -> DataFrame:
    """Return up to ``context_size`` bytes on either side of each occurrence, with the left context reversed."""

    def extract_context(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, spans in rows:
            for repeat, start, end in map(dict.values, spans):
                yield repeat, text[max(start - context_size, 0) : start][::-1], text[
                    end : end + context_size
                ]

    spans = F.collect_set(
        F.struct("repeat", "start", (F.col("start") + F.col("length")).alias("end"))
    )
    requests = deduplicate_by_key(texts, "document").join(
        occurrences.groupBy("document").agg(spans), "document"
    )
    return map_rows(
        requests.drop("document"),
        extract_context,
        "repeat string, left binary, right binary",
    )

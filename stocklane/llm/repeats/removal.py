"""Remove all repeated passages from a corpus."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.llm.documents import document_key, text_as_bytes
from stocklane.llm.repeats.index import (
    BUCKET_SIZE,
    MIN_LENGTH,
    SuffixIndex,
    build_index,
)
from stocklane.llm.repeats.intervals import Repeat


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that also occurs at another position.

    All occurrences are removed, including the first, whether the match is in another document, in the same one, or
    overlapping. Repeats never span documents and are detected in the input, not in the text left after removal.

    Returns every row with two added columns, which overwrite existing columns of the same name:

    * ``removed``: the merged, sorted ranges that were removed, as byte offsets ``start`` and ``end`` (exclusive).
    * ``kept``: the remaining bytes. The type is binary because a repeat may end inside a multi-byte character.

    A null text is treated as empty, so nothing is removed from it. Duplicate rows count as repeats of each other.
    ``doc_id`` may be null or non-unique. Texts are never truncated, and empty input gives an empty result.
    """
    ranges = _get_removal_ranges(build_index(documents, min_length, bucket_size))
    joined = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    ).join(ranges, "document", "left")
    removed = F.coalesce("runs", F.array())
    row = (
        F.col("row")
        .withField("removed", removed)
        .withField("kept", _remove_ranges(text_as_bytes("row.text"), removed))
    )
    return joined.select(row.alias("row")).select("row.*")


def _get_removal_ranges(index: SuffixIndex) -> DataFrame:
    covered = index.scan(_iter_covered_ranges, "digest binary, first int, last int")
    spans = index.places.join(covered, "digest").selectExpr(
        "document", "start + first AS start", "start + last AS end"
    )
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_range = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    numbered = (
        spans.distinct()
        .withColumn("opens", is_new_range)
        .withColumn("run", F.count_if("opens").over(window))
    )
    merged = numbered.groupBy("document", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )


def _iter_covered_ranges(repeats: Iterable[Repeat]) -> Iterator[tuple[bytes, int, int]]:
    """Yield the byte range covered by each fragment's repeats. It is contiguous because they all contain the anchor."""
    ranges: dict[bytes, tuple[int, int]] = {}
    for left, right, members in repeats:
        for member in members:
            pivot = len(member.before)
            start, end = ranges.get(member.digest, (pivot, pivot))
            ranges[member.digest] = min(start, pivot - left), max(end, pivot + right)
    return ((digest, *covered) for digest, covered in ranges.items())


def _remove_ranges(text: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
    ends = F.array_append(ranges["start"], F.length(text).cast("long"))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")

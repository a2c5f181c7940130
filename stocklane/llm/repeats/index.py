"""Build the suffix array of a corpus: find the candidate fragments, record their occurrences and sort them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, starmap
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.llm.documents import (
    document_key,
    map_rows,
    deduplicate_by_key,
    text_as_bytes,
)
from stocklane.llm.repeats.anchors import Fragmenter
from stocklane.llm.repeats.intervals import Repeat, Suffix, find_bucket_repeats
from stocklane.sources.scratch import eager_shuffle_cleanup, materialize_to_parquet

MIN_LENGTH = 400
BUCKET_SIZE = 1024
"""Buckets with more distinct fragments than this are split using longer anchors. Does not affect the result."""

_FRAGMENT_SCHEMA = "start long, length int, pivot int, anchor long, digest binary"


@dataclass(frozen=True)
class SuffixIndex:
    """Distinct ``fragments`` that may contain a repeat, with each digest's (document, start) pairs in ``places``."""

    fragments: DataFrame
    places: DataFrame
    min_length: int

    def scan(
        self, to_rows: Callable[[Iterable[Repeat]], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Sort the suffixes and convert each bucket's maximal repeats to output rows with ``to_rows``."""
        min_length = self.min_length

        def scan_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, bucket in groupby(starmap(Suffix, rows), attrgetter("anchor")):
                yield from to_rows(find_bucket_repeats(list(bucket), min_length))

        split_cols = {
            "before": F.expr("substr(content, 1, pivot)"),
            "after": F.expr("substr(content, pivot + 1)"),
        }
        suffixes = self.fragments.withColumns(split_cols).select(*Suffix._fields)
        return map_rows(
            suffixes.repartition("anchor").sortWithinPartitions("anchor", "after"),
            scan_buckets,
            schema,
        )


def get_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return each row's ``document`` key and its ``text`` as bytes."""
    return documents.select(
        document_key().alias("document"), text_as_bytes().alias("text")
    )


def build_index(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> SuffixIndex:
    """Index ``doc_id`` and ``text`` for repeats of at least ``min_length`` bytes.

    Fragments are first shuffled as 128-bit digests. Text is fetched once per distinct fragment with a repeated
    anchor, so duplicate pages add no fetches. A line shared by many different texts causes a skewed bucket instead.
    Its fragments are split again around longer anchors, up to whole windows, which only identical text can share.
    """
    if min_length < 1 or bucket_size < 1:
        raise InvalidOptionError("min_length and bucket_size must be positive")
    texts = get_keyed_texts(documents)
    initial_length, *longer_lengths = _anchor_lengths(min_length)
    completed = []
    with eager_shuffle_cleanup(documents.sparkSession):
        occurrences = _filter_repeated_anchors(
            _fragment_texts(texts, min_length, initial_length)
        )
        fragments = _fetch_distinct_fragments(texts, occurrences)
        occurrences = occurrences.select("document", "start", "anchor", "digest")
        for anchor_length in longer_lengths:
            bucket_counts = fragments.groupBy("anchor").count()
            skewed_anchors = materialize_to_parquet(
                bucket_counts.filter(F.col("count") > bucket_size).select("anchor")
            )
            if skewed_anchors.isEmpty():
                break
            completed.append(
                [
                    df.join(skewed_anchors, "anchor", "left_anti")
                    for df in (fragments, occurrences)
                ]
            )
            skewed_dfs = (
                df.join(skewed_anchors, "anchor", "left_semi")
                for df in (fragments, occurrences)
            )
            fragments, occurrences = _split_fragments(
                *skewed_dfs, min_length, anchor_length
            )
    fragments, occurrences = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*completed, (fragments, occurrences))
    )
    return SuffixIndex(fragments, occurrences.drop("anchor"), min_length)


def _anchor_lengths(min_length: int) -> Iterator[int]:
    """Yield anchor lengths from a third of a window to a full one, each leaving a fifth as many anchor positions."""
    n_positions = min_length * 2 // 3
    while n_positions > 2:
        yield min_length - n_positions + 1
        n_positions //= 5
    yield min_length


def _fragment_texts(texts: DataFrame, min_length: int, anchor_length: int) -> DataFrame:
    def fragment_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        fragmenter = Fragmenter(min_length, anchor_length)
        return (
            (document, *fragment)
            for document, text in rows
            for fragment in fragmenter.fragments(text)
        )

    key_type = texts.schema["document"].dataType.simpleString()
    return materialize_to_parquet(
        map_rows(texts, fragment_rows, f"document {key_type}, {_FRAGMENT_SCHEMA}")
    )


def _filter_repeated_anchors(occurrences: DataFrame) -> DataFrame:
    anchors = materialize_to_parquet(
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize_to_parquet(occurrences.join(anchors, "anchor", "left_semi"))


def _fetch_distinct_fragments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(
        F.struct("document", "start", "length", "pivot", "anchor")
    ).alias("example")
    distinct = occurrences.groupBy("digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    request = F.struct(
        "digest",
        "copies",
        "example.start",
        "example.length",
        "example.pivot",
        "example.anchor",
    )
    requests = distinct.groupBy("example.document").agg(
        F.collect_list(request).alias("wanted")
    )
    with_content = F.transform(
        "wanted",
        lambda x: x.withField("content", F.substr("text", x.start + 1, x.length)),
    )
    fragments = (
        deduplicate_by_key(texts, "document")
        .join(requests, "document")
        .select(F.inline(with_content))
    )
    return materialize_to_parquet(fragments.drop("start", "length"))


def _split_fragments(
    fragments: DataFrame, occurrences: DataFrame, min_length: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    def split_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        fragmenter = Fragmenter(min_length, anchor_length)
        for parent_digest, copies, content in rows:
            for child in fragmenter.fragments(content):
                yield parent_digest, copies, content[
                    child.start : child.start + child.length
                ], *child

    parents = fragments.select("digest", "copies", "content")
    children = materialize_to_parquet(
        map_rows(
            parents,
            split_rows,
            f"whole binary, copies long, content binary, {_FRAGMENT_SCHEMA}",
        )
    )
    distinct = children.groupBy("digest", "anchor", "pivot", "content").agg(
        F.sum("copies").alias("copies")
    )
    joined = occurrences.selectExpr(
        "document", "start AS offset", "digest AS whole"
    ).join(children, "whole")
    return materialize_to_parquet(distinct), joined.selectExpr(
        "document", "offset + start AS start", "anchor", "digest"
    )

"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison of fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocklane.errors import InvalidOptionError
from stocklane.llm.documents import (
    make_scalar_udf,
    document_key,
    deduplicate_by_key,
    text_as_bytes,
)
from stocklane.operators.components import connected_components
from stocklane.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 1024
"""Target number of fingerprints per tile. Controls the work per tile pair and does not affect the result."""

_HASH_SEED = 42
_TILES_PER_SECTION = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    chunk_size = np.iinfo(np.uint16).max
    for start in range(0, len(hashes), chunk_size):
        bits = np.unpackbits(hashes[start : start + chunk_size].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, including the document's own.

    Null, empty and blank texts have fingerprint 0 and are grouped normally. Duplicate rows are preserved.
    ``component_id`` is null only if every ``doc_id`` in the group is null. Texts are never truncated, other columns
    are ignored, and empty input gives an empty result.
    """
    members, representatives = _assign_components(
        documents, shingle_words, radius, tile_size
    )
    grouped = members.join(representatives, "component")
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicate_groups` group, choosing the smallest ``doc_id``."""
    _, representatives = _assign_components(documents, shingle_words, radius, tile_size)
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return (
        deduplicate_by_key(keyed, "document")
        .join(representatives, F.expr("document = leader"), "left_semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges giving distinct ``fingerprint`` values the same connectivity as all pairs within ``radius`` bits.

    A tile holds fingerprints with the same popcount. Tiles whose popcounts differ by more than the radius cannot
    match, so they are never paired. All other tile pairs in a section are compared exhaustively, using XOR and
    popcount.

    Sections act as blocking keys to avoid a quadratic number of comparisons. Each fingerprint is replicated once per
    mask from :func:`section_masks`, keyed on enough of its bits to limit a section to several tiles of fingerprints.
    """
    key_bits = (
        fingerprints.count() // (tile_size * _TILES_PER_SECTION)
    ).bit_length() + 1
    masks = np.array(section_masks(key_bits, radius), np.uint64).view(np.int64)
    masked = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    section = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    keyed = masked.select(
        "fingerprint",
        section.alias("section"),
        F.bit_count("fingerprint").alias("ones"),
    )

    # Salt by fingerprint hash so tiles stay near the target size, however skewed a (section, popcount) key is.
    tile_counts = materialize_to_parquet(
        keyed.groupBy("section", "ones").agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        )
    )
    tile_key = F.struct("section", "ones", "part")
    salted = keyed.join(tile_counts, ["section", "ones"]).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    tiles = materialize_to_parquet(
        salted.groupBy(tile_key.alias("tile")).agg(
            F.collect_list("fingerprint").alias("values")
        )
    )

    tile_ids = tile_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius))
    pairs = tile_ids.select(
        tile_key.alias("left"), "section", candidate_popcount.alias("ones")
    )
    pairs = pairs.join(
        tile_ids.select(tile_key.alias("right"), "section", "ones"), ["section", "ones"]
    ).filter("left <= right")
    joined = pairs.join(tiles.toDF("left", "rows"), "left").join(
        tiles.toDF("right", "columns"), "right"
    )
    return joined.select("rows", "columns").mapInArrow(
        partial(_compare_tiles, radius=radius), "first long, second long"
    )


def section_masks(key_bits: int, radius: int) -> list[int]:
    """Return masks of up to ``key_bits`` bits such that fingerprints within ``radius`` bits match under at least one.

    The 64 bits are split into bands, of which at most ``radius`` can contain a differing bit. Each combination of
    the remaining bands gives a mask (Manku, Jain and Das Sarma, 2007). More bands allow longer masks but require
    more of them, so the band count is chosen to minimise comparisons. At radius 3 this gives four masks for up to a
    billion fingerprints, and ten for a hundred billion.
    """

    def estimate_cost(n_bands: int) -> float:
        return comb(n_bands, radius) / 2 ** min(
            key_bits, (n_bands - radius) * (64 // n_bands)
        )

    n_bands = min(range(radius + 1, 65), key=estimate_cost)
    width = 64 // n_bands
    bands = [range(band * width, (band + 1) * width) for band in range(n_bands)]
    band_subsets = combinations(bands, n_bands - radius)
    return [
        sum(1 << bit for bit in islice(chain(*zip(*subset)), key_bits))
        for subset in band_subsets
    ]


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key, ``fingerprint`` and ``component``, and each component's ``leader`` key."""
    if shingle_words < 1 or tile_size < 1 or not 0 <= radius < 64:
        raise InvalidOptionError(
            "shingle_words and tile_size must be positive, and radius from 0 to 63"
        )
    simhash_udf = make_scalar_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed = materialize_to_parquet(
        documents.select(
            document_key().alias("document"),
            simhash_udf(text_as_bytes()).alias("fingerprint"),
        )
    )
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("is_unnamed"), "document"
    )
    distinct = materialize_to_parquet(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("order"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct, radius, tile_size)
    ).toDF("fingerprint", "component")
    fingerprint_components, members = (
        df.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        for df in (distinct, hashed)
    )
    representatives = fingerprint_components.groupBy("component").agg(
        F.min("order")["document"].alias("leader")
    )
    return members, materialize_to_parquet(representatives)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            left_idx, right_idx = np.divmod(
                np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
                len(right),
            )
            if len(left_idx):
                edges.append(
                    _build_spanning_forest(np.stack([left[left_idx], right[right_idx]]))
                )
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(edges)).view(np.int64)),
            ["first", "second"],
        )


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return at most one edge per node, preserving connectivity, to avoid emitting every pair of a dense component."""
    nodes, endpoints = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[root[is_child]]])

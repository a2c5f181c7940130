"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocklane.llm import simhash
from stocklane.llm.queries import near_duplicates
from stocklane.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    section_masks,
)
from tests.llm.corpus import documents, generate_text, create_documents_df

UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text: str) -> int:
    normalized = "".join(
        c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c
        for c in text
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_radius(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= radius


@given(st.text("aAÉé \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & UINT64_MASK == compute_reference_fingerprint(
        text
    )


def test_fingerprint_counts_all_shingles_in_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 70_100) == fingerprint(b"b b b")


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("key_bits", [1, 16, 18, 24, 30, 40])
def test_at_least_one_mask_excludes_all_flipped_bits(key_bits, radius):
    masks = section_masks(key_bits, radius)
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert not all(mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    ("key_bits", "n_masks"), [(1, 4), (16, 4), (18, 10), (24, 10), (30, 20)]
)
def test_mask_width_and_count_scale_with_key_bits(key_bits, n_masks):
    assert [mask.bit_count() for mask in set(section_masks(key_bits, 3))] == [
        key_bits
    ] * n_masks


@pytest.mark.parametrize(
    ("radius", "tile_size", "more_bits"),
    [(3, 4, 0), (5, 1024, 0), (3, 1024, 15), (3, 4, 20)],
)
def test_tiled_search_matches_brute_force_components(
    spark, monkeypatch, radius, tile_size, more_bits
):
    # Extra key bits make this small sample use the section masks of a much larger corpus.
    monkeypatch.setattr(
        simhash,
        "section_masks",
        lambda bits, _: section_masks(bits + more_bits, radius),
    )
    rng = random.Random(radius)
    values = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    for _ in range(400):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        values.append(((rng.choice(values) + 2**63) ^ flipped_bits) - 2**63)
    values = set(values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    pairs = [
        (a, b) for a in values for b in values if is_within_hamming_radius(a, b, radius)
    ]
    edges = find_near_duplicate_edges(fingerprints_df, radius, tile_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs
    )


def test_dense_cluster_does_not_emit_all_pairwise_edges(spark):
    edges_df = find_near_duplicate_edges(spark.range(1024).toDF("fingerprint"))
    assert edges_df.count() < 10 * 1024


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (9, text_a),
        (3, text_a.replace(" ", "\n")),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
        (7, None),
        (8, " "),
    ]
    documents_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["fingerprint", "document", "row"], F.lit("mine"))
    )
    assignments = Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(documents_df).collect()
    )
    assert assignments == Counter(
        [(9, 3), (3, 3), (None, 3), (4, 4), (4, 4), (None, None), (7, 7), (8, 7)]
    )
    deduplicated = Counter(map(tuple, drop_near_duplicates(documents_df).collect()))
    assert deduplicated == Counter(
        (*rows[index], "mine", "mine", "mine") for index in (1, 3, 5, 6)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_corpus(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    rows = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_radius(fingerprints[a], fingerprints[b])
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(map(tuple, near_duplicates(spark, data_dir).collect())) == sorted(
        expected
    )

"""Tests for exact substring deduplication, using a brute-force sliding window search as the reference."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklane.llm.queries import repeated_bytes
from stocklane.llm.repeats.anchors import Fragmenter
from stocklane.llm.repeats.index import build_index
from stocklane.llm.repeats.intervals import iter_lcp_intervals
from stocklane.llm.repeats.passages import find_maximal_repeats
from stocklane.llm.repeats.removal import remove_repeats
from tests.llm.corpus import documents, generate_text, create_documents_df


def remove_repeats_brute_force(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for text in encoded_texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for text in encoded_texts:
        covered = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                covered[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        kept_bytes = bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = sorted(
        remove_repeats(documents(spark, texts), min_length, **options).collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == remove_repeats_brute_force(texts, min_length)


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts with random substrings repeated within and across documents."""
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abcé", k=300))]
    for _ in range(25):
        sources = [
            (rng.choice(texts), rng.randrange(250)) for _ in range(rng.randint(1, 4))
        ]
        texts.append(
            "".join(
                text[start : start + rng.randint(5, 150)] + rng.choice(["", "x", "yz"])
                for text, start in sources
            )
        )
    return texts


def test_lcp_intervals_are_yielded_in_post_order():
    sorted_strings = [b"aab", b"aac", b"aacd", b"ab", b"b"]
    assert list(iter_lcp_intervals(sorted_strings)) == [
        (3, 1, 3),
        (2, 0, 3),
        (1, 0, 4),
        (0, 0, 5),
    ]
    assert list(iter_lcp_intervals([b"a"])) == list(iter_lcp_intervals([])) == []


@given(st.text("ab", max_size=120), st.integers(1, 12))
def test_identical_windows_have_same_anchor_and_offset(text, anchor_length):
    anchors_by_window, starts = defaultdict(set), []
    for fragment in Fragmenter(12, anchor_length).fragments(text.encode()):
        for start in range(fragment.start, fragment.start + fragment.length - 11):
            starts.append(start)
            anchors_by_window[text[start : start + 12]].add(
                (fragment.anchor, fragment.start + fragment.pivot - start)
            )
    assert starts == list(range(len(text) - 11))
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(("length", "bucket_size"), [(24, 1024), (30, 2)])
def test_removal_is_exact_with_and_without_bucket_splitting(spark, length, bucket_size):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(length), length, bucket_size=bucket_size
    )


def test_handles_length_boundaries_overlaps_and_edge_case_texts(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 400)
    )
    long_text = generate_text(1, 40_000)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    texts += [
        None,
        "",
        "q" * 400,
        "z" * 401,
        "ab" * 3000,
        long_text,
        long_text[58_000:70_000],
        "é" * 199 + "è",
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_line_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = [
        generate_text(seed, 30) + generate_text(0, 9) + generate_text(seed + 100, 30)
        for seed in range(1, 60)
    ]
    index = build_index(documents(spark, texts), min_length=60, bucket_size=8)
    assert index.fragments.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 8


def test_handles_null_ids_duplicate_ids_duplicate_rows_and_column_collisions(spark):
    shared_text, unique_text, duplicate_text = (
        generate_text(seed, 100) for seed in range(3)
    )
    df = create_documents_df(
        spark,
        [
            (None, shared_text),
            (None, unique_text),
            (5, shared_text),
            (7, duplicate_text),
            (7, duplicate_text),
            (7, "short"),
        ],
    )
    df = df.withColumns(
        dict.fromkeys(["kept", "document", "row", "runs", "start"], F.lit("mine"))
    )
    actual = remove_repeats(df).collect()
    expected = [
        (None, b""),
        (None, unique_text.encode()),
        (5, b""),
        (7, b""),
        (7, b""),
        (7, b"short"),
    ]
    assert Counter((row.doc_id, row.kept) for row in actual) == Counter(expected)
    assert {(row.document, row.row, row.runs, row.start) for row in actual} == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeats(documents(spark, [])).collect()
        == find_maximal_repeats(documents(spark, [])).collect()
        == []
    )


def collect_repeat_groups(spark, texts, min_length) -> set[tuple[int, frozenset]]:
    groups = defaultdict(set)
    for row in find_maximal_repeats(documents(spark, texts), min_length).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    assert len({repeat_id for repeat_id, _ in groups}) == len(groups)
    return {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    }


def test_more_frequent_nested_repeat_forms_separate_group(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=5000))
    texts = [f"1{passage}1", f"22{passage}2", f"333{passage[2000:3000]}3"]
    assert collect_repeat_groups(spark, texts, 400) == {
        (5000, frozenset({(0, 1), (1, 2)})),
        (1000, frozenset({(0, 2001), (1, 2002), (2, 3)})),
    }


def test_groups_are_maximal_have_all_occurrences_and_cover_every_repeat(spark):
    texts = generate_overlapping_texts(3)
    encoded_texts = [text.encode() for text in texts]
    covered = set()
    for length, occurrences in collect_repeat_groups(spark, texts, 24):
        (passage,) = {
            encoded_texts[doc_id][start : start + length]
            for doc_id, start in occurrences
        }
        expected_occurrences = {
            (doc_id, i)
            for doc_id, text in enumerate(encoded_texts)
            for i in range(len(text))
            if text.startswith(passage, i)
        }
        preceding_bytes = {
            encoded_texts[doc_id][:start][-1:] for doc_id, start in occurrences
        }
        following_bytes = {
            encoded_texts[doc_id][start + length :][:1] for doc_id, start in occurrences
        }
        assert (
            length >= 24
            and len(occurrences) > 1
            and occurrences == expected_occurrences
        )
        assert all(
            len(context) > 1 or context == {b""}
            for context in (preceding_bytes, following_bytes)
        )
        covered |= {
            (doc_id, i)
            for doc_id, start in occurrences
            for i in range(start, start + length)
        }
    expected = enumerate(remove_repeats_brute_force(texts, 24))
    assert covered == {
        (doc_id, i)
        for doc_id, (spans, _) in expected
        for span in spans
        for i in range(*span)
    }


def test_repeated_bytes_report_matches_brute_force_on_sample_corpus(spark, sample_root):
    folder = sample_root / "sf0.001"
    ids, texts = zip(
        *sorted(
            spark.read.parquet(str(folder / "documents.parquet"))
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, remove_repeats_brute_force(texts, 400)
        )
    ]
    assert sorted(map(tuple, repeated_bytes(spark, folder).collect())) == expected


def test_report_counts_removed_bytes_and_preserves_original_size(spark, tmp_path):
    # Synthetic passages of over 50 words; one is truncated to a byte below the minimum repeat length.
    repeated_text, short_text, unique_text = (
        " ".join(f"{letter}{n:03d}" for n in range(100))[:400] for letter in "abc"
    )
    texts = [
        f"<{repeated_text}>",
        f"[{repeated_text}]",
        f"<{short_text[:399]}>>",
        f"[{short_text[:399]}]]",
        f"<{unique_text}>",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = [
        (row.n_bytes, row.n_removed, row.n_spans)
        for row in sorted(repeated_bytes(spark, tmp_path).collect())
    ]
    assert report == [(402, 400, 1)] * 2 + [(402, 0, 0)] * 3

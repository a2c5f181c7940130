"""Tests for line-level cleaning and document quality filtering. The low-quality lines are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from stocklane.llm.quality import QualityThresholds, assess_quality, find_failed_rule
from stocklane.llm.queries import document_quality
from tests.llm.corpus import documents, generate_text, create_documents_df

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_metrics_brute_force(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_indices),
    )


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | Our shop | Contact.", "navigation"),
        ("Read more…", "navigation"),
        ("© 2025 Example Ltd. All rights reserved.", "boilerplate"),
        ("buy### now$$$ cheap%%% pills.", "punctuation"),
        ("red green blue shoes sale", "punctuation"),
        ("She said: “It costs 5 $.”", None),
        ("这是一句话。", None),
        ("A whole sentence. And one that breaks", None),
        (generate_text(0, 30) + " The privacy policy was discussed.", None),
    ],
)
def test_line_rules(line, rule):
    assert find_failed_rule(line) == rule


def test_metrics_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b c x a b c",
        "a b\na b\na b \r\n\n",
        "😀\xa0é\x1c\x85 #*|<x>",
    ]
    texts += [generate_text(0, 90), generate_text(0, 40) + " " + generate_text(0, 20)]
    actual = assess_quality(documents(spark, texts)).select(*METRIC_COLUMNS).collect()
    assert list(map(tuple, actual)) == [
        compute_metrics_brute_force(text or "") for text in texts
    ]


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    body = generate_text(1, 60)
    navigation_line = " | ".join(generate_text(2, 60).split())
    texts = [
        f"Home\n{body}\n\nBye.\nBye.\nAll rights reserved.",
        f"{body}\n{navigation_line}",
        generate_text(3, 200_000),
    ]
    cleaned_doc, rejected_doc, long_doc = assess_quality(
        documents(spark, texts)
    ).collect()
    assert cleaned_doc.kept and cleaned_doc.cleaned_text == f"{body}\n\nBye."
    assert (
        cleaned_doc.n_navigation_lines,
        cleaned_doc.n_boilerplate_lines,
        cleaned_doc.n_punctuation_lines,
    ) == (1, 2, 0)
    assert (
        not rejected_doc.base_failed
        and not rejected_doc.kept
        and rejected_doc.cleaned_text == body
    )
    assert long_doc.kept and long_doc.n_words == 200_000


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(words) + "."
        for words in (unique_words, unique_words[1:], ["x"] * 25 + unique_words[:25])
    ]
    texts += [" ".join(["x"] * 26 + unique_words[:25]) + ".", "Yes.\nHome", "No.\nHome"]
    df = documents(spark, texts)
    assert [row.kept for row in assess_quality(df).collect()[:4]] == [
        True,
        False,
        True,
        False,
    ]
    lenient_thresholds = QualityThresholds(min_words=0, max_lost_share=0.5)
    assert [
        row.kept for row in assess_quality(df, lenient_thresholds).collect()[4:]
    ] == [True, False]


def test_handles_null_rows_column_collisions_and_empty_input(spark):
    colliding_columns = dict.fromkeys(["kept", "n_words", "row", "found"], F.lit("x"))
    df = create_documents_df(spark, [(None, None)] * 2).withColumns(colliding_columns)
    actual = (
        assess_quality(df)
        .select("kept", "base_failed", "n_words", "cleaned_text", "row", "found")
        .collect()
    )
    assert list(map(tuple, actual)) == [(False, True, 0, "", "x", "x")] * 2
    assert assess_quality(df.limit(0)).collect() == []


def test_quality_report_agrees_with_sample_labels(spark, sample_root):
    folder = sample_root / "sf0.01"
    labelled_df = document_quality(spark, folder).join(
        spark.read.parquet(str(folder / "labels.parquet")), "doc_id"
    )
    keep_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05

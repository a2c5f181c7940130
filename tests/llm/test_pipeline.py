"""Tests for each stage of the corpus pipeline. The injected email address and insults are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stocklane.llm.queries import load_corpus_tokenizer
from stocklane.sources.scratch import materialize_to_parquet
from tests.llm.corpus import generate_text


def test_each_stage_processes_previous_stage_output(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    sample_df = spark.read.parquet(f"{folder}/documents.parquet")
    original_text = generate_text(1, 3000)
    pii_text = generate_text(2, 80) + " Write to jane [at] example [dot] com today."
    injected_docs = [
        (1000, generate_text(0, 80) + " You stupid idiot, you worthless moron."),
        (1001, original_text),
    ]
    injected_docs += [
        (1002, original_text + " More."),
        (1003, pii_text),
        (1003, pii_text),
        (1004, None),
        (1005, ""),
    ]
    injected_docs += [(None, generate_text(3, 80)), (1006, generate_text(4, 100_000))]
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_docs
    ]
    docs_df = sample_df.union(spark.createDataFrame(rows, sample_df.schema))
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["score", "fingerprint", "pii", "copy", "token_ids"], F.lit("mine")
        )
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        results[name] = docs_df.collect()
        assert docs_df.dtypes == input_dtypes or name == "tokens"

    def get_injected_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id or 9999 for row in results[stage_name] if row.source is None
        )

    assert get_injected_ids("toxicity") == [
        1001,
        1002,
        1003,
        1003,
        1004,
        1005,
        1006,
        9999,
    ]
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("personal_data")
        == [1001, 1003, 1004, 1006, 9999]
    )
    (redacted_row,) = (row for row in results["personal_data"] if row.doc_id == 1003)
    assert redacted_row.text.endswith(
        "Write to [EMAIL] today."
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert set(results["mixing"]) < set(results["personal_data"])
    assert len(set(results["mixing"])) < len(results["mixing"])

    decoded = (
        load_corpus_tokenizer()
        .decode(pa.array([row.token_ids for row in results["tokens"]]))
        .to_pylist()
    )
    assert sorted(decoded) == sorted(
        (row.text or "").encode() for row in results["mixing"]
    )
    assert all(row.round_trips for row in results["tokens"])


def test_empty_corpus_returns_no_rows(spark, sample_root, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(str(sample_root / "sf0.001" / name)).limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Pipeline that turns raw documents into a shuffled, tokenized training dataset.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory. All stages except
the last preserve their input columns. Null and empty texts, null ids, duplicate rows and empty tables are handled
as documented by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.llm.bpe import encode_texts
from stocklane.llm.documents import read_corpus_table, text_as_utf8
from stocklane.llm.mixing import mix_sources
from stocklane.llm.pii.redaction import redact_personal_data
from stocklane.llm.queries import load_corpus_tokenizer, train_corpus_toxicity_model
from stocklane.llm.simhash import drop_near_duplicates
from stocklane.llm.toxicity.classifier import drop_toxic
from stocklane.sources.scratch import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Without labels, no rows are dropped."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources to equal amounts of text, then shuffle. Upsampled copies keep their id."""
    return mix_sources(docs, copy_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and an encode/decode round-trip flag per row."""
    encoded_df = encode_texts(docs, load_corpus_tokenizer(), decode=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    round_trips = (F.col("decoded") == text_as_utf8().cast("binary")).alias(
        "round_trips"
    )
    return encoded_df.select("doc_id", "source", "token_ids", n_tokens, round_trips)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs

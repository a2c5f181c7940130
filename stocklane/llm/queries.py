"""Report queries that run each corpus operator on a directory of tables, with digests in place of long texts."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.llm.bpe import Tokenizer, encode_texts
from stocklane.llm.documents import read_corpus_table, text_as_bytes
from stocklane.llm.mixing import mix_sources
from stocklane.llm.pii.identifiers import KINDS
from stocklane.llm.pii.redaction import find_personal_data
from stocklane.llm.quality import LINE_RULES, assess_quality
from stocklane.llm.repeats.passages import find_maximal_repeats
from stocklane.llm.repeats.removal import remove_repeats
from stocklane.llm.simhash import find_near_duplicate_groups
from stocklane.llm.top_k import quantize, top_k_search
from stocklane.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from stocklane.llm.url_filter import classify_urls
from stocklane.llm.warc.archives import read_archives, write_archives
from stocklane.sources.scratch import resolve_folder_or_scratch
from stocklane.sources.storage import PathLike

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def repeated_bytes(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte passages, with a digest of the rest."""
    deduplicated = remove_repeats(_read_texts(spark, input_dir))
    n_bytes = F.length(text_as_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Return every occurrence of each maximal repeated passage of at least 400 bytes."""
    return find_maximal_repeats(_read_texts(spark, input_dir))


def personal_data(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Report each document's plain PII spans as counts by kind and a digest, and list all spans, obfuscated or not."""
    annotated = find_personal_data(_read_texts(spark, input_dir))
    plain_spans = F.filter("pii", lambda span: span.is_plain)

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_plain_spans, KINDS),
        digest,
        format_spans(F.col("pii")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def archived_pages(
    spark: SparkSession, input_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and list the records."""
    archive_dir = resolve_folder_or_scratch(spark, output_dir, "archives")
    write_archives(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, input_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def listed_pages(
    spark: SparkSession, input_dir: PathLike, list_dir: PathLike
) -> DataFrame:
    """Return the pages whose URL, after normalisation, matches a ``url`` in the ``block_list`` table in ``list_dir``."""
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    return (
        classify_urls(pages, read_corpus_table(spark, list_dir, "block_list"))
        .filter("listed")
        .select(*pages.columns)
    )


def toxicity_scores(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Report each document's toxicity score and whether it was held out for model evaluation."""
    scored = score_toxicity(
        _read_texts(spark, input_dir), train_corpus_toxicity_model(spark, input_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_quality(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Report each document's quality metrics, whether it passes the filters, and its removed line counts by rule."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_count_columns = (f"n_{rule}_lines" for rule in LINE_RULES)
    assessed = assess_quality(_read_texts(spark, input_dir))
    return assessed.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        *rule_count_columns,
        "lost_share",
    )


def token_round_trip(
    spark: SparkSession, input_dir: PathLike, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, input_dir),
        load_corpus_tokenizer(tokenizer_dir),
        packed=True,
        decode=True,
    )
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_mix(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    """Build a shuffled, corpus-sized training mix in which every source contributes an equal share of the text."""
    return mix_sources(read_corpus_table(spark, input_dir, "documents"))


def train_corpus_toxicity_model(
    spark: SparkSession, input_dir: PathLike
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``input_dir``, excluding the 20% holdout set."""
    return train_toxicity(
        _read_texts(spark, input_dir),
        read_corpus_table(spark, input_dir, "labels").filter(~_is_held_out()),
    )


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (vocabulary_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidOptionError(
            f"name the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR"
        )
    return Tokenizer.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def _read_texts(spark: SparkSession, input_dir: PathLike) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

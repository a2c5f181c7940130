"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklane.llm.bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    PreTokenizer,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from stocklane.llm.queries import (
    VOCABULARY_FILE,
    load_corpus_tokenizer,
    token_round_trip,
)
from tests.llm.corpus import generate_text, create_documents_df

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text("aen 's\n\t1.é\x1c\x85")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    matched = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    ).encode_ordinary(text)
    (pieces,) = PreTokenizer(kind)(pa.array([text]))
    assert not set(pieces) ^ set(bytes(matched).decode())


def test_newly_assigned_unicode_letter_is_treated_as_symbol_before_apostrophe(
    tokenizer, expected_ids
):
    texts = ["\ua7ce's", "it's", "a\U000323b0'll do, 1\U00011de0."]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_capture_groups_do_not_truncate_pretokenizer_matches():
    assert list(PreTokenizer(r"'(s|t)|\w+")(pa.array(["it's"]))) == [["it", "'s"]]


def test_encodes_pieces_at_bucket_width_boundaries(tokenizer, expected_ids):
    rng = random.Random(0)
    lengths = [width + offset for width in (*BUCKET_WIDTHS, 5000) for offset in (0, 1)]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in lengths
        for alphabet in ("a", "ab", "etaoin", "-=")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_leftmost_merge_whole_token_lookup_and_vocab_validation():
    small_tokenizer = Tokenizer(BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    assert small_tokenizer.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        [*b"xyzz"],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, tokenizer, expected_ids
):
    texts = [
        None,
        "",
        "<|endoftext|> twice",
        "<|endoftext|> twice",
        generate_text(0, 400_000),
    ]
    df = create_documents_df(spark, [(None, text) for text in texts]).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    actual = decode_tokens(encode_texts(df, tokenizer), tokenizer).collect()
    expected = [(expected_ids(text or ""), (text or "").encode()) for text in texts]
    assert [(row.token_ids, row.decoded) for row in actual] == expected
    assert encode_texts(df, tokenizer, decode=True).collect() == actual
    assert (
        decode_tokens(encode_texts(df.limit(0), tokenizer), tokenizer).collect() == []
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[97, 98], None, [97, None], [256], [-1], []]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded for row in decode_tokens(df, Tokenizer(BYTE_VOCAB)).collect()
    ] == [b"ab", *[None] * 4, b""]


def test_packed_ids_are_little_endian_and_decode_to_null_if_invalid(spark):
    tokenizer = Tokenizer(BYTE_VOCAB)
    encoded_df = encode_texts(
        create_documents_df(spark, [(1, "ab"), (2, None)]), tokenizer, packed=True
    ).select("token_ids")
    invalid_df = spark.createDataFrame(
        [(None,), (b"a\0\0",), (b"\xff" * 4,)], "token_ids binary"
    )
    actual = decode_tokens(
        encoded_df.union(invalid_df), tokenizer, packed=True
    ).collect()
    assert dict(actual) == {
        b"a\0\0\0b\0\0\0": b"ab",
        b"": b"",
        None: None,
        b"a\0\0": None,
        b"\xff" * 4: None,
    }


def test_round_trip_report_matches_tiktoken_on_sample_corpus(
    spark, sample_root, expected_ids
):
    folder = sample_root / "sf0.001"
    expected = []
    for row in spark.read.parquet(str(folder / "documents.parquet")).collect():
        ids = expected_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(map(tuple, token_round_trip(spark, folder).collect())) == sorted(
        expected
    )

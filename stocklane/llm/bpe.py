"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices."""

import base64
import heapq
import os
import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.llm.documents import make_sliced_arrow_udf, text_as_utf8

# Pre-tokenization regex for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
"""Matrix width for each length bucket. A matrix needs one pass per merge, so the rare longer pieces use a heap."""

_NO_MERGE = np.iinfo(np.int32).max
_UNASSIGNED_CHAR = "\uffff"


class PreTokenizer:
    """Splits texts into regex matches, using the same Unicode letter and number classes as tiktoken.

    The ``regex`` module uses a newer Unicode version than Arrow and tiktoken, which treat its newest letters as
    unassigned. These are replaced with a placeholder during matching so that the token ids match tiktoken's.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._too_new = regex.compile(f"[{_get_regex_only_ranges()}{_UNASSIGNED_CHAR}]")

    def __call__(self, texts: pa.Array) -> Iterator[list[str]]:
        placeholder_mask = pc.match_substring_regex(
            texts, self._too_new.pattern
        ).to_pylist()
        for text, needs_placeholder in zip(texts.to_pylist(), placeholder_mask):
            if needs_placeholder or self._pattern.groups:
                matches = self._pattern.finditer(
                    self._too_new.sub(_UNASSIGNED_CHAR, text)
                )
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)


class MergeTable:
    """An open-addressing hash table that maps a pair of token ids to the id of their concatenation."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        splits = (
            (ranks.get(left), ranks.get(right), rank) for left, right, rank in splits
        )
        pairs = [
            (left << 32 | right, rank)
            for left, right, rank in splits
            if None not in (left, right)
        ]
        keys, merged_ids = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged_ids[is_inserted]
            keys = keys[~is_inserted]
            merged_ids = merged_ids[~is_inserted]
            slots = self._next(slots[~is_inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, which is also its rank, or ``_NO_MERGE`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = self._next(slots[probing])
        return self._merged[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class Tokenizer:
    """A byte-level BPE tokenizer. A token's rank is its id, and the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._split = PreTokenizer(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokenized pieces are deduplicated, then encoded independently."""
        pieces = [pa.array(matches, pa.string()) for matches in self._split(texts)]
        dict_encoded = (
            pa.concat_arrays([pa.array([], pa.string()), *pieces])
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        piece_offsets = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Return null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = _lengths_to_offsets(ids.value_lengths().fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces))
        )
        # Pieces already in the vocabulary skip merging, even if merging would produce different tokens.
        results = [
            pa.ListArray.from_arrays(
                np.arange(np.sum(vocab_ids >= 0) + 1), vocab_ids[vocab_ids >= 0]
            )
        ]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            results.append(self._merge_matrix(pieces.filter(buckets == bucket), width))
        oversized_pieces = pieces.filter(buckets == len(BUCKET_WIDTHS)).to_pylist()
        results.append(
            pa.array(map(self._merge_with_heap, oversized_pieces), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _merge_matrix(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        """Apply vectorized BPE: each pass merges every row's leftmost lowest-ranked pair and shifts the rest left.

        Rows with no mergeable pair are removed, and the matrix shrinks by one column. Only the two pairs adjacent
        to a merge are looked up again.
        """
        result = np.full((len(pieces), width + 2), _NO_MERGE, np.int32)
        byte_mask = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        # Pad one column on each side so that every merge has two neighbours.
        result[:, 1:-1][byte_mask] = self._byte_ids[
            np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        ]
        rows, tokens = np.arange(len(pieces)), result.copy()
        ranks = self._pairs.lookup(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), pos]
            is_done = merged_ids == _NO_MERGE
            result[rows[is_done]] = _NO_MERGE
            result[rows[is_done], : tokens.shape[1]] = tokens[is_done]
            rows, tokens, ranks, pos, merged_ids = (
                arr[~is_done] for arr in (rows, tokens, ranks, pos, merged_ids)
            )

            prefix_mask = np.arange(tokens.shape[1] - 1) <= pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            tokens[row_idx, pos] = merged_ids
            ranks[row_idx, pos - 1] = self._pairs.lookup(
                tokens[row_idx, pos - 1], merged_ids
            )
            ranks[row_idx, pos] = self._pairs.lookup(
                merged_ids, tokens[row_idx, pos + 1]
            )
        is_token = result != _NO_MERGE
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(is_token.sum(axis=1)), result[is_token]
        )

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Encode one long piece in near-linear time, with the same merge order as ``_merge_matrix``."""
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start, end = starts[boundary], ends[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends.get(start) == boundary and ends.get(boundary) == end:
                del ends[boundary], starts[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]


def encode_texts(
    df: DataFrame, tokenizer: Tokenizer, *, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, replacing any existing one. No special tokens are used.

    The ids are an array or, if ``packed``, contiguous little-endian 32-bit integers that a data loader can memory-map.
    With ``decode``, the same Python worker also decodes them like :func:`decode_tokens`, for round-trip validation.

    Null and empty texts produce no ids. Ties between pairs are merged leftmost first. Each row is encoded in full
    and independently, so duplicate rows are preserved and empty input produces empty output.
    """
    fields = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        columns = [_pack_token_ids(ids) if packed else ids] + (
            [tokenizer.decode(ids)] if decode else []
        )
        return pa.StructArray.from_arrays(columns, list(fields))

    encoded = make_sliced_arrow_udf(
        encode_batch, ", ".join(map(" ".join, fields.items()))
    )(text_as_utf8())
    return df.withColumn("token_ids", encoded).withColumns(
        {name: F.col("token_ids")[name] for name in fields}
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    The result is null if ``token_ids`` is null, or if any id is null, truncated or out of vocabulary.
    """
    decode_udf = make_sliced_arrow_udf(
        lambda ids: tokenizer.decode(_unpack_token_ids(ids) if packed else ids),
        "binary",
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


@cache
def _get_regex_only_ranges() -> str:
    """Return character class ranges for the letters and numbers that ``regex`` recognizes but Arrow does not."""
    regex_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    regex_only = regex_chars.filter(
        pc.invert(
            pc.or_(pc.utf8_is_alpha(regex_chars), pc.utf8_is_numeric(regex_chars))
        )
    )
    code_points = set(map(ord, regex_only.to_pylist()))
    starts, ends = (
        sorted(code for code in code_points if code + step not in code_points)
        for step in (-1, 1)
    )
    return "".join(f"{start:c}-{end:c}" for start, end in zip(starts, ends))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    id_lists = [
        None if ids is None or len(ids) % 4 else np.frombuffer(ids, "<i4")
        for ids in packed.to_pylist()
    ]
    return pa.array(id_lists, pa.list_(pa.int32()))


def _lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)

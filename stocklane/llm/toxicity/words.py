"""Batch text tokenization. Tokens are dictionary-encoded, so each distinct token is processed only once."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocklane.llm.homoglyphs import plain_forms

STEM_LENGTHS = (4, 5, 6, 7)

_EDGE_PUNCTUATION = "\"'`.,;:!?¡¿…()[]{}<>«»“”‘’*#%&|_-"
# Map leetspeak digits and symbols to letters, and remove separators inserted to break up a word.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_OBFUSCATED_PATTERN = rf"^\pL*([013457@$!*]{{1,2}}\pL+){{1,3}}[013457@$]?$|^(\pL[*._-]){{2,}}\pL$|{_ELONGATED_PATTERN}"
# Match Latin letters next to another script, invisible characters in a word, and fullwidth, circled or styled letters.
_CONFUSABLE_SCRIPT_PATTERN = r"[\p{Cyrillic}\p{Greek}]"
_UNICODE_OBFUSCATION_PATTERN = rf"[A-Za-z](\p{{Cf}}+[A-Za-z]|{_CONFUSABLE_SCRIPT_PATTERN})|{_CONFUSABLE_SCRIPT_PATTERN}[A-Za-z]|[Ａ-Ｚａ-ｚⒶ-ⓩ𝐀-𝚣]"


class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``row`` is the index of its text and ``spelling`` is its vocabulary index.

    For each distinct token, ``plain`` is the normalised form: lowercased, trimmed of punctuation and deobfuscated.
    ``terms`` holds that form and its stems (a prefix followed by ``*``), which match inflections and compounds.
    Elongated letters collapse to one character, or to two if that produces a word in ``known``.
    """

    def __init__(self, texts: pa.Array, known: Iterable[str] = ()):
        token_lists = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.n_texts = len(texts)
        self.row = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        self.spelling = encoded.indices.to_numpy()
        self.written = encoded.dictionary

        known_by_collapsed = {_collapse_repeated_chars(word): word for word in known}
        normalised, is_unicode_obfuscated = _rewrite_matching_words(
            self.written,
            _UNICODE_OBFUSCATION_PATTERN,
            lambda word: word.translate(plain_forms()),
        )
        trimmed = pc.utf8_trim(pc.utf8_lower(normalised), _EDGE_PUNCTUATION)
        self.plain, is_spelling_obfuscated = _rewrite_matching_words(
            trimmed,
            _OBFUSCATED_PATTERN,
            lambda word: _deobfuscate_word(word, known_by_collapsed),
        )
        self.is_disguised = is_unicode_obfuscated | is_spelling_obfuscated
        self.terms = [
            self.plain,
            *(
                pc.utf8_replace_slice(self.plain, length, 2**31 - 1, "*")
                for length in STEM_LENGTHS
            ),
        ]

    def is_among(self, words: Collection[str]) -> np.ndarray:
        """Return a mask of the distinct tokens whose normalised form is in ``words``."""
        return pc.is_in(self.plain, pa.array(words, self.plain.type)).to_numpy(
            zero_copy_only=False
        )

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per distinct token) over the tokens of each text."""
        nonzero_idx = np.flatnonzero(vocab_values.astype(bool)[self.spelling])
        return np.bincount(
            self.row[nonzero_idx],
            vocab_values[self.spelling[nonzero_idx]],
            self.n_texts,
        )


def _rewrite_matching_words(
    words: pa.Array, pattern: str, rewrite: Callable[[str], str]
) -> tuple[pa.Array, np.ndarray]:
    """Apply ``rewrite`` to words matching ``pattern`` and return the updated array and the match mask."""
    matches = pc.match_substring_regex(words, pattern)
    replacements = pa.array(map(rewrite, words.filter(matches).to_pylist()), words.type)
    return pc.replace_with_mask(words, matches, replacements), matches.to_numpy(
        zero_copy_only=False
    )


def _deobfuscate_word(word: str, known_by_collapsed: Mapping[str, str]) -> str:
    normalised, n_elongations = re.subn(
        r"(.)\1{2,}+", r"\1", word.translate(_LEETSPEAK_TABLE)
    )
    return (
        known_by_collapsed.get(_collapse_repeated_chars(normalised), normalised)
        if n_elongations
        else normalised
    )


def _collapse_repeated_chars(word: str) -> str:
    return re.sub(r"(.)(?=\1)", "", word)

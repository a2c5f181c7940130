"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.llm.documents import make_scalar_udf, text_as_utf8

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END_PATTERN = re.compile(r"[.!?…؟।][\"'”’»)\]]*(?:\s|$)|[。！？]|:$")
_MENU_SEPARATOR_PATTERN = re.compile(r"\s[|>»›·•/]\s")
# Link and button labels, and phrases from legal and technical notices, in lowercase.
_MENU_ITEM_PATTERN = re.compile(
    r"home|menu|search|log ?in|log ?out|sign (?:in|up|out)|register|next(?: page)?|previous(?: page)?|read more"
    r"|back to top|skip to (?:main )?content|about us|contact us|share this(?: page)?|click here"
)
_BOILERPLATE_PATTERN = re.compile(
    r"all rights reserved|copyright (?:\(c\)|\d{4})|©|(?:licensed|released) under|privacy policy|cookie policy"
    r"|terms of (?:use|service)|uses? cookies|accept (?:all )?cookies|enable javascript|javascript is disabled"
    r"|subscribe to our newsletter|lorem ipsum|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados"
)
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _MEASURES),
        *(f"n_{rule}_lines long" for rule in LINE_RULES),
    ]
    + ["lost_share double", "cleaned_text string"]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words that may be covered by repeated word trigrams."""
    max_lost_share: float = 0.4
    """Maximum fraction of a document's characters that may be in removed lines."""
    max_symbols_per_word: float = 0.5
    max_sentence_words: int = 40
    """Maximum average sentence length, in words, for a line that ends mid-sentence to count as prose."""
    max_menu_item_words: int = 4
    max_notice_words: int = 25
    """Maximum words in a boilerplate notice. Longer lines are treated as paragraphs that merely mention one."""


def assess_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Clean each ``text`` line by line and flag whether the document passes the quality filters.

    A removed line is attributed to the first rule it fails:

    * navigation: a list of short items between separators, or a link label;
    * boilerplate: a short legal or technical notice, or a duplicate of an earlier line;
    * punctuation: a high symbol-to-word ratio, or no sentence structure.

    The following columns are added, overwriting any of the same name. Words are split on ASCII whitespace.

    * Original text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier one) and ``n_repeat_words`` (words in trigrams that occur more than once).
    * Cleaning results: ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``, ``lost_share`` and
      ``cleaned_text``. Blank lines are preserved and excluded from the share's numerator and denominator.
    * Flags: ``base_failed`` if the text is too short or too repetitive, and ``kept`` if it is neither and
      ``lost_share`` is within its threshold.

    A value exactly at a threshold passes. Null and empty texts get zero counts and are not kept. Each row is
    assessed in full and independently, so duplicate rows are preserved and empty input gives empty output.
    """
    assess_udf = make_scalar_udf(partial(_assess_text, limits=limits), _RESULT_SCHEMA)
    assessed = documents.select(
        F.struct("*").alias("row"), assess_udf(text_as_utf8()).alias("found")
    )
    row = F.col("row")
    for field_name in assessed.schema["found"].dataType.names:
        row = row.withField(field_name, F.col("found")[field_name])
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= limits.max_lost_share),
    }
    return assessed.select(row.alias("row")).select("row.*").withColumns(flags)


def find_failed_rule(
    line: str, limits: QualityThresholds = QualityThresholds()
) -> str | None:
    """Return the first rule that a trimmed line fails when checked in isolation, or None if it passes."""
    line_bytes = line.encode()
    n_words = len(line_bytes.split())
    short_line = line.lower() if n_words <= limits.max_notice_words else ""
    n_separators = len(_MENU_SEPARATOR_PATTERN.findall(line))
    is_menu = (
        n_separators >= 2
        and n_words - n_separators <= limits.max_menu_item_words * (n_separators + 1)
    )
    if is_menu or _MENU_ITEM_PATTERN.fullmatch(short_line.strip(" .…!<>«»")):
        return "navigation"
    if _BOILERPLATE_PATTERN.search(short_line):
        return "boilerplate"
    if _count_symbols(line_bytes) > limits.max_symbols_per_word * n_words:
        return "punctuation"
    ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(line)]
    return (
        None
        if ends
        and (ends[-1] == len(line) or n_words <= limits.max_sentence_words * len(ends))
        else "punctuation"
    )


def _assess_text(text: str, limits: QualityThresholds) -> tuple:
    seen_lines = set()
    rule_counts = Counter()
    kept_lines = []
    total_chars = 0
    removed_chars = 0
    n_dup_lines = 0
    for line in text.split("\n"):
        if trimmed := line.strip(_WHITESPACE):
            is_duplicate = line in seen_lines
            seen_lines.add(line)
            n_dup_lines += is_duplicate
            total_chars += len(trimmed)
            if rule := find_failed_rule(trimmed, limits) or (
                is_duplicate and "boilerplate"
            ):
                rule_counts[rule] += 1
                removed_chars += len(trimmed)
                continue
        kept_lines.append(line)

    text_bytes = text.encode()
    words = text_bytes.split()
    word_chars = len(text) - (len(text_bytes) - sum(map(len, words)))
    metrics = (
        len(words),
        word_chars,
        _count_symbols(text_bytes),
        n_dup_lines,
        _count_repeat_words(words),
    )
    return (
        *metrics,
        *(rule_counts[rule] for rule in LINE_RULES),
        removed_chars / max(total_chars, 1),
        "\n".join(kept_lines),
    )


def _count_symbols(data: bytes) -> int:
    return len(data) - len(data.translate(None, _SYMBOLS))


def _count_repeat_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64)
    bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )[1]
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, np.ones(3, bool))))

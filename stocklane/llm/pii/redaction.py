"""Detect and redact PII in a DataFrame of documents. Neither operation needs a shuffle."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.llm.documents import make_scalar_udf, text_as_utf8
from stocklane.llm.pii.identifiers import Span, find_spans
from stocklane.llm.pii.transducers import build_deobfuscators


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the identifier spans found in ``text``, overwriting any column of that name.

    Each span has a ``kind`` (email, ip, card or phone), a ``start`` and an exclusive ``end`` as code point offsets
    into the original text, and an ``is_plain`` flag. The flag is false if the span was detected only after
    normalising HTML entities, homoglyphs, invisible characters, spelled-out digits, "at" and "dot", or after
    separating it from an adjacent number. Spans are sorted by kind, start and end, and may overlap.

    Null and empty texts have no spans. Each row is scanned in full and independently, so duplicate rows are
    preserved and empty input gives empty output.
    """
    spans_type = "array<struct<kind: string, start: int, end: int, is_plain: boolean>>"
    find_spans_udf = make_scalar_udf(
        partial(find_spans, transducers=build_deobfuscators()), spans_type
    )
    return documents.withColumn("pii", find_spans_udf(text_as_utf8()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All other characters and columns are
    unchanged, and a null text stays null.
    """
    transducers = build_deobfuscators()
    redact_udf = make_scalar_udf(
        lambda text: text and _mask_spans(text, find_spans(text, transducers)), "string"
    )
    return documents.withColumn(
        "text", redact_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])

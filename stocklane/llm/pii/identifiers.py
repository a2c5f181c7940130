"""Detect PII identifiers in a single text. Every search runs in linear time, even on adversarial input."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

from stocklane.llm.pii.transducers import NormalisedText, Transducer

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Common formats, to catch numbers whose greedy match includes an adjacent number and fails validation.
_EMBEDDED_NUMBER_PATTERNS = {
    "card": re.compile(
        r"[0-9](?<![0-9]{2})(?:[0-9]{15,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
    ),
    "phone": re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])"),
}
# Without a country code, digits count as a phone number only if spelled out, which suggests deliberate obfuscation.
_NATIONAL_NUMBER_PATTERN = re.compile(
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){9,14}(?![ -]?[0-9])"
)


class Span(NamedTuple):
    """An identifier's code point range, end exclusive. ``is_plain`` is true if it was matched directly as written."""

    kind: str
    start: int
    end: int
    is_plain: bool = True


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return plain spans, plus spans from the normalised text that they do not cover, sorted by kind and start."""
    normalised = NormalisedText(text, transducers)
    normalised_spans = list(_find_numbers(normalised.text, _EMBEDDED_NUMBER_PATTERNS))
    if normalised.text != text:
        normalised_spans += find_plain_spans(normalised.text)
        normalised_spans += _find_spelled_numbers(text, normalised)
    mapped = (
        Span(kind, *normalised.source_span(start, end), is_plain=False)
        for kind, start, end, _ in normalised_spans
    )
    candidates = sorted(
        [*find_plain_spans(text), *mapped],
        key=lambda span: (KINDS.index(span.kind), span.start, -span.end),
    )

    spans = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for span in candidates:
        if span.is_plain or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    return [*_find_emails(text), *_find_numbers(text, _NUMBER_PATTERNS)]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matching from the ``@`` rather than from every letter avoids rescanning long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_numbers(text: str, patterns: Mapping[str, re.Pattern]) -> Iterator[Span]:
    for kind, pattern in patterns.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if _VALIDATORS[kind](match[0])
        )


def _find_spelled_numbers(text: str, normalised: NormalisedText) -> Iterator[Span]:
    for match in _NATIONAL_NUMBER_PATTERN.finditer(normalised.text):
        source_text = text[slice(*normalised.source_span(*match.span()))]
        if sum(map(str.isalpha, source_text)) > sum(map(str.isdigit, source_text)):
            yield Span("phone", *match.span())


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    reversed_digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        16 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone_number(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": _is_phone_number,
}

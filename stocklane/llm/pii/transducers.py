"""Text deobfuscation rewrites, with offset mappings from the rewritten text back to the source."""

import html
import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

from stocklane.llm.homoglyphs import plain_forms

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Domains used mostly for email, without their top-level domains.
_MAIL_PROVIDERS = "gmail|googlemail|hotmail|outlook|yahoo|icloud|aol|protonmail|gmx"

_HTML_ENTITY_PATTERN = (
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);"
)
_UNUSUAL_CHAR_PATTERN = r"[^\x00-\x7f\xc0-\xff]"
_BRACKETED_TEMPLATE = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_BARE_DOT_PATTERN = r" (?<=[a-z0-9] )(?:(?:dot|punkt|punto) (?=[a-z0-9])|\. (?=(?-i:com|org|net|edu|gov)\b))|_dot_"
_DOT_PATTERN = (
    _BRACKETED_TEMPLATE.format(r"dot|punkt|point|punto|\.") + f"|{_BARE_DOT_PATTERN}"
)
# A bare "at" is a common word, so treat it as "@" only before an email provider, before a domain with an obfuscated
# dot, or when uppercase between lowercase letters. An "@" surrounded by spaces may denote a price instead.
_LIKELY_DOMAIN_PATTERN = (
    rf"(?:{_MAIL_PROVIDERS})\.[a-z]|[a-z0-9.-]{{1,255}}+(?:{_DOT_PATTERN})"
)
_BARE_AT_PATTERN = rf"[ _](?:at|arroba)[ _](?={_LIKELY_DOMAIN_PATTERN})|(?-i: (?<=[a-z0-9] )(?:AT|@) (?=[a-z]))"
_AT_PATTERN = (
    _BRACKETED_TEMPLATE.format("at|arroba|@") + f"|{_BARE_AT_PATTERN}|%40(?=[a-z])"
)


class Edit(NamedTuple):
    """A length-changing replacement, with its output range and the source range it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of a pattern, and reports the edits that shift offsets."""

    pattern: re.Pattern
    replace: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.replace(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


class NormalisedText:
    """The result of applying a chain of transducers to a text."""

    def __init__(self, text: str, transducers: Sequence[Transducer]):
        self.text, self._steps = text, []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a range in the normalised text back to its range in the source text."""
        for edits in reversed(self._steps):
            start = _map_to_source_range(start, edits)[0]
            end = _map_to_source_range(end - 1, edits)[1]
        return start, end


def build_deobfuscators() -> list[Transducer]:
    """Build transducers for HTML entities, homoglyphs, invisible characters, spelled digits and obfuscated symbols."""
    ascii_map = plain_forms()
    single_char_map = {
        code_point: replacement
        for code_point, replacement in ascii_map.items()
        if len(replacement) == 1
    }
    length_changing_chars = re.escape(
        "".join(map(chr, sorted(ascii_map.keys() - single_char_map.keys())))
    )
    initials = "".join(sorted({name[0] for name in _DIGITS | _REPEAT_COUNTS}))
    digit_pattern = rf"(?=[{initials}])(?:(?:{'|'.join(_REPEAT_COUNTS)})[ -])?(?:{'|'.join(_DIGITS)})\b"
    rewrites = {
        _HTML_ENTITY_PATTERN: html.unescape,
        f"{_UNUSUAL_CHAR_PATTERN}{_UNUSUAL_CHAR_PATTERN}*": lambda run: run.translate(
            single_char_map
        ),
        f"{_UNUSUAL_CHAR_PATTERN}(?<=[{length_changing_chars}])": lambda character: character.translate(
            ascii_map
        ),
        rf"(?i)\b{digit_pattern}(?:(?:, |[ -]){digit_pattern})*+": _parse_spelled_digits,
        r"(?i)\bplus ?(?=[0-9]++(?!\.[0-9]))": lambda _: "+",
        f"(?i)(?=[ \\[({{<_%])(?:{_AT_PATTERN})": lambda _: "@",
        f"(?i)(?=[ \\[({{<_])(?:{_DOT_PATTERN})": lambda _: ".",
    }
    return [
        Transducer(re.compile(pattern), replace)
        for pattern, replace in rewrites.items()
    ]


def _parse_spelled_digits(run: str) -> str:
    """Convert a run of digit words to digits. A run of only "un" (article) or "oh" (exclamation) is left unchanged."""
    tokens = re.findall(rf"(?:({'|'.join(_REPEAT_COUNTS)})[ -])?(\w+)", run.casefold())
    if set(tokens) <= {("", "un"), ("", "oh")}:
        return run
    return "".join(
        _DIGITS.get(word, word) * _REPEAT_COUNTS.get(multiplier, 1)
        for multiplier, word in tokens
    )


def _map_to_source_range(position: int, edits: Sequence[Edit]) -> tuple[int, int]:
    n_preceding_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    if not n_preceding_edits:
        return position, position + 1
    edit = edits[n_preceding_edits - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1

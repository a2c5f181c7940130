"""ASCII mappings for homoglyphs and invisible characters that can be used to evade word filters."""

import unicodedata
from functools import cache

# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    "асԁеһіјорԛѕԝху": "acdehijopqswxy",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}


@cache
def plain_forms() -> dict[int, str]:
    """Return an ASCII translation table for homoglyphs, digits, dashes, compatibility forms and invisible characters."""
    table = {
        ord(glyph): letter
        for glyphs, latin in _HOMOGLYPHS.items()
        for glyph, letter in zip(glyphs, latin, strict=True)
    }
    for code_point in range(0x80, 0x20000):
        category = unicodedata.category(character := chr(code_point))
        if category == "Nd":
            table[code_point] = str(unicodedata.digit(character))
        elif category in ("Cf", "Pd"):
            table[code_point] = "-" if category == "Pd" else ""
        elif (normalised := unicodedata.normalize("NFKC", character)).isascii():
            table[code_point] = normalised
    return table

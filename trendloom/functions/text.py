"""Tokenise and normalise titles in Latin and Chinese script."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class for common Chinese characters (CJK Unified Ideographs).
HAN = r"[\x{4E00}-\x{9FFF}]"

_FULL_WIDTH_OFFSET = 0xFEE0
_TRIM_CHARS = "# \t\r\n\N{IDEOGRAPHIC SPACE}"


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of `pattern`, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_overlapping_matches(text: Column | str, pattern: str) -> Column:
    """Return the matches of `pattern` at every start position, including overlapping ones."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=({pattern}))"), 1)


def tokenize(title: Column | str) -> Column:
    """Split the lowercased title into tokens of ASCII letters, digits and underscores, in order."""
    return extract_matches(F.lower(title), r"\w+")


def terms(title: Column | str) -> Column:
    """Return a title's distinct terms: lowercased ASCII words and Chinese character bigrams."""
    # Strip other characters first, because lowercasing maps a few of them to ASCII letters.
    words = tokenize(F.array_join(extract_matches(title, r"\w+"), " "))
    return F.array_union(words, extract_overlapping_matches(title, HAN + "{2}"))


def has_ideograph(text: Column | str) -> Column:
    """Return whether the text contains a Unicode ideograph."""
    return F.regexp_like(text, F.lit(r"\p{IsIdeographic}"))


def plain_form(title: Column | str) -> Column:
    """Normalise the title's character width and ASCII case, and remove `#` and whitespace."""
    char_map = {
        chr(code + _FULL_WIDTH_OFFSET): chr(code).lower() for code in range(0x21, 0x7F)
    }
    char_map |= {char: char.lower() for char in string.ascii_uppercase + _TRIM_CHARS}
    replacements = {old: new for old, new in char_map.items() if new not in _TRIM_CHARS}
    deletions = [old for old in char_map if old not in replacements]
    return F.translate(
        title, "".join([*replacements, *deletions]), "".join(replacements.values())
    )


def stringify_null(text: Column | str) -> Column:
    """Replace null with the literal string `null`."""
    return F.coalesce(text, F.lit("null"))

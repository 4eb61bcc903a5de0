"""String expressions with Unicode-aware handling of whitespace and letters.

Scraped text often contains non-breaking spaces and Cyrillic, which Spark's built-in ``trim``, ``initcap`` and
``\\s`` don't handle.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
)

# The characters with the Unicode White_Space property, and the equivalent regex character class.
_LATIN_1_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_WIDER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_1_SPACES + _WIDER_SPACES))
SPACE = r"\p{IsWhite_Space}"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text, the normalization used for most vocabulary lookups."""
    return lower(trim(text))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace into a single ASCII space and trim the result."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def remove_each(text: Column, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each substring, in order."""
    return replace_each(text, dict.fromkeys(substrings, ""))


def transliterate(text: Column, char_map: Mapping[str, str]) -> Column:
    """Transliterate text using ``char_map``, where each letter maps to zero or more characters."""
    one_to_one = {
        source: target
        for source, target in char_map.items()
        if len(source) == len(target) == 1
    }
    replacements = {
        source: target
        for source, target in char_map.items()
        if source not in one_to_one
    }
    return translate(
        replace_each(text, replacements),
        "".join(one_to_one),
        "".join(one_to_one.values()),
    )


def title_case(text: Column) -> Column:
    """Uppercase each letter not preceded by another letter, including after a hyphen or an apostrophe."""

    def capitalize(token: Column) -> Column:
        capitalized = overlay(token, upper(substring(token, 1, 1)), 1, 1)
        return when(token.rlike(r"^\p{L}"), capitalized).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def comma_items(text: Column | str) -> Column:
    """Split on commas and trim each item, keeping empty items."""
    return transform(split(text, ","), trim)

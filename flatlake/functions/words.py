"""Ordered word lists, compiled into column expressions to avoid lookup joins."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    contains,
    lit,
    map_contains_key,
    size,
    when,
)

from flatlake.functions.arrays import any_of, typed_literal


class Term(NamedTuple):
    """A word list entry. Requires an exact match unless ``substring`` is set."""

    text: str
    maps_to: str | None = None
    substring: bool = False

    def matches(self, text: Column) -> Column:
        """Return whether the text matches this term. Matching is literal and case-sensitive."""
        return contains(text, lit(self.text)) if self.substring else text == self.text


@dataclass(frozen=True)
class WordList:
    """Terms in order of precedence.

    The generated expressions reference their argument several times, so pass a plain column or a bound value.
    """

    terms: tuple[Term, ...] = ()

    def as_dict(self) -> dict[str, str | None]:
        """Return a term-to-value mapping in order of precedence, keeping the first entry for duplicate terms."""
        mapping: dict[str, str | None] = {}
        for term in self.terms:
            mapping.setdefault(term.text, term.maps_to)
        return mapping

    def matches(self, text: Column) -> Column:
        """Return whether any term matches the text."""
        exact_terms = typed_literal(
            [term.text for term in self.terms if not term.substring], "array<string>"
        )
        substring_matches = (
            term.matches(text) for term in self.terms if term.substring
        )
        return any_of([array_contains(exact_terms, text), *substring_matches])

    def lookup(self, text: Column, default: Column | None = None) -> Column:
        """Return the value of the first matching term, which may be null, or ``default`` if none matches."""
        if not any(term.substring for term in self.terms):
            mapping = typed_literal(self.as_dict(), "map<string,string>")
            return when(map_contains_key(mapping, text), mapping[text]).otherwise(
                default
            )
        first, *rest = self.terms
        result = when(first.matches(text), lit(first.maps_to).cast("string"))
        for term in rest:
            result = result.when(term.matches(text), term.maps_to)
        return result.otherwise(default)

    def count_in(self, text: Column) -> Column:
        """Count the distinct terms that occur as substrings of the text. Returns 0 for null."""
        terms = typed_literal(list(self.as_dict()), "array<string>")
        return size(F.filter(terms, lambda term: contains(text, term)))


class Vocabulary(dict[str, WordList]):
    """Word lists keyed by name. A missing key returns an empty list, which matches nothing."""

    def __missing__(self, name: str) -> WordList:
        return WordList()

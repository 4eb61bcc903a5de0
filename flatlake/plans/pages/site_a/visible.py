"""Extract fields that are visible on a site A page but not labelled in its markup.

The site's class names are generated, so these heuristics match on an element's tag, text length and content.
"""

from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    date_sub,
    exists,
    get,
    lit,
    lower,
    regexp_extract,
    struct,
    substring,
    transform,
    when,
)

from flatlake.functions.arrays import bind, first_non_null_result, find_first
from flatlake.functions.dates import format_day_first, normalize_text_date
from flatlake.functions.numbers import parse_localized_number
from flatlake.functions.outline import Outline
from flatlake.functions.text import SPACE, comma_items, trim
from flatlake.functions.words import Vocabulary
from flatlake.plans.pages.fields import translate_items
from flatlake.plans.pages.site_a.embedded import DEFAULT_CURRENCY

# HTML attributes that can identify the description element.
DESCRIPTION_ATTRIBUTES = ("data-cy", "itemprop", "id", "class")

# Patterns for an amount next to a currency symbol or name, and for each currency in order of precedence.
_MONEY_PATTERN = (
    rf"(?iu)[$€£][\d{SPACE}.,]|[\d{SPACE}.,](?:у\.е\.|сум|UZS|USD|EUR|RUB|руб|[$€£])"
)
_CURRENCY_PATTERNS = {
    "UZS": "сум|uzs",
    "RUB": "rub|руб",
    "EUR": "eur|€",
    "GBP": "gbp|£",
}

# Patterns for each seller type in order of precedence, followed by patterns and labels for the other fields.
_SELLER_PATTERNS = {"private": "пользователь|частное лицо", "business": "бизнес|агент"}
_NEGOTIABLE_PATTERN = "(?iu)договорн"
_PUBLISHED_PATTERN = r"(?iu)(?:Опубликовано|Published)([^\n]*)"
_TODAY_PATTERN = "сегодня|today"
_YESTERDAY_PATTERN = "вчера|yesterday"
_LIST_LABELS = {
    "amenities": ("В квартире есть:", "a_amenity"),
    "nearby": ("Рядом есть:", "a_nearby"),
}

# Elements with longer text are containers of several fields rather than a single price or badge.
_MAX_PRICE_TEXT_LENGTH = 39
_MAX_SELLER_TEXT_LENGTH = 60
_MAX_NEGOTIABLE_TEXT_LENGTH = 59

_MIN_DESCRIPTION_LENGTH = 21
_PLAIN_BLOCK_LENGTH_RANGE = (61, 4999)
_PRICE_PREFIX_PATTERN = r"\d{5}|USD|UZS|у\.е\."
_PREFIX_LENGTH = 50
_MAX_DESCRIPTION_LENGTH = 2000


def extract_price(page: Outline) -> Column:
    """Return a struct of ``price_text``, ``price`` and ``currency`` from the first short text containing a price."""

    def parse_price(text: Column) -> Column:
        amount = regexp_extract(text, rf"[\d{SPACE}]+(?:[.,]\d+)?", 0)
        return struct(
            text.alias("price_text"),
            parse_localized_number(trim(amount)).alias("price"),
            coalesce(
                _first_matching_key(text, _CURRENCY_PATTERNS), lit(DEFAULT_CURRENCY)
            ).alias("currency"),
        )

    texts = page.short_texts(("strong", "span", "div", "p"), _MAX_PRICE_TEXT_LENGTH)
    return bind(find_first(texts, lambda text: text.rlike(_MONEY_PATTERN)), parse_price)


def seller_type(page: Outline) -> Column:
    """Return ``private`` or ``business`` based on the first short text that matches a seller pattern."""
    texts = page.short_texts(
        ("span", "p", "div", "strong", "h3", "h4"), _MAX_SELLER_TEXT_LENGTH
    )
    return first_non_null_result(
        texts, lambda text: _first_matching_key(text, _SELLER_PATTERNS)
    )


def negotiable(page: Outline) -> Column:
    """Return 1 if any short text marks the price as negotiable, otherwise 0."""
    texts = page.short_texts(
        ("span", "p", "div", "strong"), _MAX_NEGOTIABLE_TEXT_LENGTH
    )
    return exists(texts, lambda text: text.rlike(_NEGOTIABLE_PATTERN)).cast("int")


def extract_published_date(
    page: Outline, fetch_date: Column, vocabulary: Vocabulary
) -> Column:
    """Return a struct of the publication line's ``raw_text`` and ``published_date``.

    "Today" and "yesterday" are resolved relative to the fetch date. An unknown month defaults to January,
    and a line without a date is returned unchanged.
    """

    def normalize_date(line: Column) -> Column:
        return (
            when(line.rlike(_TODAY_PATTERN), format_day_first(fetch_date))
            .when(
                line.rlike(_YESTERDAY_PATTERN),
                format_day_first(date_sub(fetch_date, 1)),
            )
            .otherwise(
                normalize_text_date(
                    line,
                    "[а-яa-z]+",
                    lambda name: coalesce(vocabulary["a_month"].lookup(name), lit("1")),
                )
            )
        )

    date_element = page.first_containing(("span", "div", "p"), _PUBLISHED_PATTERN)
    return bind(
        trim(regexp_extract(bind(date_element, page.text), _PUBLISHED_PATTERN, 1)),
        lambda line: struct(
            line.alias("raw_text"),
            coalesce(bind(lower(line), normalize_date), line).alias("published_date"),
        ),
    )


def extract_tag_lists(page: Outline, vocabulary: Vocabulary) -> dict[str, Column]:
    """Extract ``amenities`` and ``nearby`` by translating the comma-separated items after each list's label."""

    def extract_tags(label: str, list_name: str) -> Column:
        pattern = rf"(?isu)^{label}(?=.)([^\n]*)"

        def starts_with_label(element: Column) -> Column:
            first_char_matches = page.initial(element).isin(label[0], label[0].lower())
            return first_char_matches & page.opening(element, len(label) + 1).rlike(
                pattern
            )

        list_element = find_first(
            page.tagged("li", "p", "span", "div"), starts_with_label
        )
        items = comma_items(regexp_extract(bind(list_element, page.text), pattern, 1))
        return translate_items(items, vocabulary[list_name])

    return {column: extract_tags(*spec) for column, spec in _LIST_LABELS.items()}


def description(page: Outline) -> Column:
    """Return a struct of ``description`` and its extraction ``strategy``, from 1 (most reliable) to 5 (least)."""

    def has_min_length(element: Column) -> Column:
        return page.spaced_length(element) >= _MIN_DESCRIPTION_LENGTH

    def find_by_attribute(attribute: str, value: str) -> Column:
        return find_first(
            page.elements, lambda element: element["attributes"][attribute] == value
        )

    def find_by_description_substring(elements: Column, attribute: str) -> Column:
        return find_first(
            elements,
            lambda element: has_min_length(element)
            & lower(element["attributes"][attribute]).contains("description"),
        )

    def validate_candidate(strategy: int, candidate: Column) -> Column:
        def to_match(element: Column) -> Column:
            return when(
                has_min_length(element),
                struct(lit(strategy).alias("strategy"), element.alias("element")),
            )

        return bind(candidate, to_match)

    def to_result(match: Column) -> Column:
        text = substring(page.spaced_text(match["element"]), 1, _MAX_DESCRIPTION_LENGTH)
        return when(
            match.isNotNull(),
            struct(match["strategy"].alias("strategy"), text.alias("description")),
        )

    candidates = (
        find_by_attribute("data-cy", "ad_description"),
        find_by_attribute("itemprop", "description"),
        find_by_description_substring(page.elements, "id"),
        find_by_description_substring(
            page.tagged("div", "section", "article"), "class"
        ),
        _longest_plain_block(page),
    )
    return bind(
        coalesce(*starmap(validate_candidate, enumerate(candidates, 1))), to_result
    )


def _longest_plain_block(page: Outline) -> Column:
    """Return the longest block with no list, table or leading price, breaking ties by document order."""

    def is_plain(block: Column) -> Column:
        return (
            page.spaced_length(block).between(*_PLAIN_BLOCK_LENGTH_RANGE)
            & ~exists(
                page.descendants(block),
                lambda descendant: descendant["tag"].isin("nav", "ul", "ol", "table"),
            )
            & ~substring(page.spaced_text(block), 1, _PREFIX_LENGTH).rlike(
                _PRICE_PREFIX_PATTERN
            )
        )

    blocks = F.filter(page.tagged("div", "section", "article", "p"), is_plain)
    sort_keys = transform(
        blocks, lambda block: array(-page.spaced_length(block), block["index"])
    )
    return get(page.elements, array_min(sort_keys)[1])


def _first_matching_key(text: Column, patterns: dict[str, str]) -> Column:
    return coalesce(
        *(
            when(text.rlike(f"(?iu){pattern}"), name)
            for name, pattern in patterns.items()
        )
    )

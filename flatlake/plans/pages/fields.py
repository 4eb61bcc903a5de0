"""Parse text extracted from a page into typed and translated listing columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    lower,
    transform,
    when,
)

from flatlake.functions.arrays import bind, typed_literal, first_non_null_result
from flatlake.functions.dates import utc_date
from flatlake.functions.numbers import first_decimal, round_half_even
from flatlake.functions.words import WordList
from flatlake.schema import LISTING

FieldParser = Callable[[Column], Column]

# Raw values that mean "furnished" and "no commission", respectively.
_FURNISHED_VALUES = ("да", "yes", "есть", "мебелирована")
_NO_COMMISSION_VALUES = ("нет", "no", "без комиссии", "0")

_CEILING_RANGE_M = (2.0, 6.0)


def ceiling_height(text: Column) -> Column:
    """Convert a height in metres, decimetres or centimetres to metres, or null if it is out of range."""
    metres = bind(
        first_decimal(text),
        lambda value: value
        / when(value >= 100, 100).when(value >= 10, 10).otherwise(1),
    )
    return bind(
        metres,
        lambda height: when(
            height.between(*_CEILING_RANGE_M), round_half_even(height, 2)
        ),
    )


def furnished_flag(text: Column) -> Column:
    """Return 1 for an explicit "furnished" value and 0 for any other text."""
    return lower(text).isin(*_FURNISHED_VALUES).cast("int")


def commission_flag(text: Column) -> Column:
    """Return 0 for an explicit "no commission" value and 1 for any other text, as sellers often enter a rate."""
    return (~lower(text).isin(*_NO_COMMISSION_VALUES)).cast("int")


def make_translator(translations: WordList) -> FieldParser:
    """Build a parser that looks up the lowercased text, falling back to the original if no term matches."""
    return lambda text: bind(
        lower(text), lambda key: translations.lookup(key, default=text)
    )


def translate_items(items: Column, translations: WordList) -> Column:
    """Translate each item, deduplicate the results and join them into a comma-separated string."""
    return array_join(
        array_distinct(transform(items, make_translator(translations))), ", "
    )


def labels_by_precedence(labels: WordList) -> Column:
    """Return the page labels as a literal array of (label, field) structs, in order of precedence."""
    entries = [
        {"label": label, "field": field} for label, field in labels.as_dict().items()
    ]
    return typed_literal(entries, "array<struct<label:string,field:string>>")


def parse_facts(facts: Column, parsers: Mapping[str, FieldParser]) -> dict[str, Column]:
    """Return each field's first non-null parsed value from an array of (field, raw_value) structs."""

    def parse_field(field: str, parser: FieldParser) -> Column:
        return first_non_null_result(
            F.filter(facts, lambda fact: fact["field"] == field)["raw_value"], parser
        )

    return {field: parse_field(field, parser) for field, parser in parsers.items()}


def build_listing_columns(parsed_fields: Mapping[str, Column]) -> list[Column]:
    """Return ``page_id``, ``fetched_at`` and the listing columns, filled from parsed fields, fetch metadata or null."""
    values = {
        "source": col("source"),
        "url": col("url"),
        "date_scraped": utc_date("fetched_at"),
        **parsed_fields,
    }
    columns = (
        (
            values[field.name]
            if field.name in values
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in LISTING
    )
    return [col("page_id"), col("fetched_at"), *columns]

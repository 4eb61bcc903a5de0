"""Extract listing data from the JSON that site A embeds in many of its pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    size,
    struct,
    substring,
    transform,
    try_variant_get,
    when,
)

from flatlake.functions.arrays import bind, find_last
from flatlake.functions.markup import (
    extract_json_text,
    parse_json,
    extract_script_texts,
)
from flatlake.functions.numbers import to_double
from flatlake.functions.text import null_if_empty, trim
from flatlake.functions.words import Vocabulary
from flatlake.operators.reshape import with_non_null_column
from flatlake.plans.pages.site_a.places import normalize_place_name
from flatlake.plans.pages.sites import SITE_A, filter_usable_pages

DEFAULT_CURRENCY = "USD"

_SCRIPT_ID = "__NEXT_DATA__"
_AD_PATH = "$.props.pageProps.ad"
_MAX_DESCRIPTION_LENGTH = 1000


def extract_ad(html: Column) -> Column:
    """Return the page's ad object as a variant, or null if the JSON is missing, malformed or has no ad."""
    payload = bind(get(extract_script_texts(html, "id", _SCRIPT_ID), 0), parse_json)
    return bind(
        try_variant_get(payload, _AD_PATH, "variant"),
        lambda ad: when(isnotnull(_members(ad, "$")), ad),
    )


def extract_ad_fields(ad: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``ad_id``, ``price``, ``currency``, ``description``, ``region`` and ``district``."""
    price_fields = _members(ad, "$.price")
    currency = when(
        map_contains_key(price_fields, "currency"),
        extract_json_text(ad, "price.currency"),
    ).when(size(price_fields) > 0, DEFAULT_CURRENCY)
    description = substring(
        trim(extract_json_text(ad, "description")), 1, _MAX_DESCRIPTION_LENGTH
    )
    district = coalesce(
        null_if_empty(extract_json_text(ad, "location.district.name")),
        extract_json_text(ad, "location.city.name"),
    )
    return struct(
        extract_json_text(ad, "id").alias("ad_id"),
        to_double(extract_json_text(ad, "price.value")).alias("price"),
        currency.alias("currency"),
        null_if_empty(description).alias("description"),
        normalize_place_name(
            extract_json_text(ad, "location.region.name"), vocabulary
        ).alias("region"),
        normalize_place_name(district, vocabulary).alias("district"),
    )


def extract_ad_facts(ad: Column, vocabulary: Vocabulary) -> Column:
    """Return a (field, raw_value) array from parameters keyed by a known label, keeping the last per field."""
    labels = vocabulary["a_label"]

    def to_fact(parameter: Column) -> Column:
        value = coalesce(trim(extract_json_text(parameter, "value.label")), lit(""))
        return bind(
            extract_json_text(parameter, "key"),
            lambda key: when(
                labels.matches(key),
                struct(labels.lookup(key).alias("field"), value.alias("raw_value")),
            ),
        )

    def deduplicate_by_field(facts: Column) -> Column:
        return transform(
            array_distinct(facts["field"]),
            lambda field: find_last(
                facts, lambda fact: fact["field"].eqNullSafe(field)
            ),
        )

    parameters = try_variant_get(ad, "$.params", "array<variant>")
    return bind(array_compact(transform(parameters, to_fact)), deduplicate_by_field)


def extract_embedded_ads(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``page_id`` and the ad fields for each usable site A page with an embedded ad."""
    ads = with_non_null_column(
        filter_usable_pages(pages, SITE_A), "ad", extract_ad(col("html"))
    )
    return ads.select(
        "page_id", inline(array(extract_ad_fields(col("ad"), vocabulary)))
    )


def extract_embedded_facts(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode the embedded ad parameters of usable site A pages into one row per page and listing field."""
    facts = bind(extract_ad(col("html")), lambda ad: extract_ad_facts(ad, vocabulary))
    return filter_usable_pages(pages, SITE_A).select("page_id", inline(facts))


def _members(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "map<string,variant>")

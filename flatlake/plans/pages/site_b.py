"""Parse the Uzbek-language listing pages of site B."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    sequence,
    split,
    struct,
    transform,
    when,
)

from flatlake.functions.arrays import bind, find_first, find_last
from flatlake.functions.dates import (
    format_day_first,
    normalize_text_date,
    written_iso_date,
)
from flatlake.functions.markup import (
    extract_attribute,
    extract_json_text,
    parse_json,
    extract_raw_attribute,
    extract_script_texts,
    extract_start_tags,
)
from flatlake.functions.numbers import first_grouped_number, first_int
from flatlake.functions.outline import Outline
from flatlake.functions.text import (
    SPACE,
    collapse_spaces,
    null_if_empty,
    remove_each,
    trim,
)
from flatlake.functions.words import Vocabulary
from flatlake.operators.reshape import with_non_null_column
from flatlake.plans.pages import fields
from flatlake.plans.pages.sites import (
    PAGE,
    SITE_B,
    parse_page_outlines,
    filter_usable_pages,
)

FACT_ATTRIBUTES = ("class",)

# CSS class of a fact row, substrings to strip from its label, and the headings of the two tag lists.
_FACT_CLASS_PATTERN = r"(?<![\p{L}\d_])flex(?![\p{L}\d_])"
_LABEL_NOISE = (":", "(m²)")
_LIST_HEADINGS = {
    "amenities": ("Sharoitlari", "b_amenity"),
    "nearby": ("Yaqin manzillar", "b_nearby"),
}
_MAX_HEADING_WRAPPERS = 3

# Patterns for an amount followed by a currency name, and for the names of the local currency.
_MONEY_PATTERN = rf"(?iu)[\d{SPACE}](?:sh\.b|so'm|сум|USD|UZS)"
_LOCAL_CURRENCY_PATTERN = "(?iu)so'm|сум"
_MAX_PRICE_TEXT_LENGTH = 79


def is_apartment() -> Column:
    """Check for both an area and a floor, which distinguishes apartments from the site's houses and land."""
    return isnotnull("total_area_m2") & isnotnull("floor")


def extract_json_ld(html: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of listing columns from the first valid JSON-LD listing block, or null if there is none."""

    def normalize_date(text: Column) -> Column:
        text_date = normalize_text_date(
            text, "[A-Za-z']+", lambda name: vocabulary["b_month"].lookup(lower(name))
        )
        return coalesce(format_day_first(written_iso_date(text)), text_date)

    def translate_location(text: Column, list_name: str) -> Column:
        return bind(
            null_if_empty(collapse_spaces(text)),
            fields.make_translator(vocabulary[list_name]),
        )

    def parse_block(block: Column) -> Column:
        columns = struct(
            null_if_empty(extract_json_text(block, "description")).alias("description"),
            first_grouped_number(extract_json_text(block, "offers.price")).alias(
                "price"
            ),
            null_if_empty(extract_json_text(block, "offers.priceCurrency")).alias(
                "currency"
            ),
            bind(extract_json_text(block, "datePosted"), normalize_date).alias(
                "published_date"
            ),
            translate_location(
                extract_json_text(block, "address.addressRegion"), "b_region"
            ).alias("region"),
            translate_location(
                extract_json_text(block, "address.addressLocality"), "b_district"
            ).alias("district"),
        )
        return when(block.isNotNull(), columns)

    blocks = transform(
        extract_script_texts(html, "type", "application/ld+json"), parse_json
    )
    return bind(
        find_first(
            blocks,
            lambda block: extract_json_text(block, "@type") == "RealEstateListing",
        ),
        parse_block,
    )


def linked_listings(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``page_id`` and the JSON-LD columns for each usable site B page that has a listing block."""
    json_ld_pages = with_non_null_column(
        filter_usable_pages(pages, SITE_B),
        "block",
        extract_json_ld(col("html"), vocabulary),
    )
    return json_ld_pages.select("page_id", "block.*")


def extract_fact_rows(page: Outline, vocabulary: Vocabulary) -> Column:
    """Extract fact rows as an array of (label, field, raw_value), keeping the last non-empty value per label."""

    def get_first_text(row: Column, tag: str) -> Column:
        return bind(
            find_first(page.descendants(row), lambda element: element["tag"] == tag),
            page.spaced_text,
        )

    def to_pair(row: Column) -> Column:
        label = trim(remove_each(get_first_text(row, "p"), _LABEL_NOISE))
        return struct(label.alias("label"), get_first_text(row, "span").alias("value"))

    def to_fact(entry: Column, pairs: Column) -> Column:
        pair = find_last(
            pairs,
            lambda pair: (pair["label"] == entry["label"]) & (pair["value"] != ""),
        )
        return entry.withField("raw_value", pair["value"])

    fact_rows = F.filter(
        page.tagged("div"),
        lambda div: div["attributes"]["class"].rlike(_FACT_CLASS_PATTERN),
    )
    labels = fields.labels_by_precedence(vocabulary["b_label"])
    return bind(
        transform(fact_rows, to_pair),
        lambda pairs: transform(labels, lambda entry: to_fact(entry, pairs)),
    )


def characteristics(facts: Column, vocabulary: Vocabulary) -> dict[str, Column]:
    """Parse the fact rows into six typed listing fields."""
    return fields.parse_facts(
        facts,
        {
            "rooms": first_int,
            "total_area_m2": first_grouped_number,
            "floor": first_int,
            "total_floors": first_int,
            "building_type": fields.make_translator(vocabulary["b_building_type"]),
            "renovation": fields.make_translator(vocabulary["b_renovation"]),
        },
    )


def tag_lists(page: Outline, vocabulary: Vocabulary) -> dict[str, Column]:
    """Extract and translate the ``amenities`` and ``nearby`` items from the element enclosing each heading."""

    def skip_wrapper(element: Column, _step: Column) -> Column:
        return when(element["node_count"] > 1, element).otherwise(page.parent(element))

    def extract_list(heading: str, list_name: str) -> Column:
        section_text = aggregate(
            sequence(lit(1), lit(_MAX_HEADING_WRAPPERS)),
            page.node_parent(page.find_node(heading)),
            skip_wrapper,
            page.spaced_text,
        )
        body = array_join(split(section_text, heading, 2), "")
        items = array_remove(transform(split(body, ","), lambda item: F.trim(item)), "")
        return null_if_empty(fields.translate_items(items, vocabulary[list_name]))

    return {column: extract_list(*source) for column, source in _LIST_HEADINGS.items()}


def offer(page: Outline) -> Column:
    """Return a struct of ``price_text``, ``price`` and ``currency`` from the first short text containing a price."""
    short_elements = F.filter(
        page.tagged("h1", "h2", "h3", "p", "span", "div"),
        lambda element: page.spaced_length(element) <= _MAX_PRICE_TEXT_LENGTH,
    )
    return bind(
        find_first(
            transform(short_elements, page.spaced_text),
            lambda text: text.rlike(_MONEY_PATTERN),
        ),
        lambda text: struct(
            text.alias("price_text"),
            first_grouped_number(text).alias("price"),
            when(text.rlike(_LOCAL_CURRENCY_PATTERN), "UZS")
            .when(text.isNotNull(), "USD")
            .alias("currency"),
        ),
    )


def meta_description(html: Column) -> Column:
    """Extract the content of the page's first description meta tag."""
    tag = find_first(
        extract_start_tags(html, "meta"),
        lambda meta: extract_raw_attribute(meta, "name") == "description",
    )
    return bind(tag, lambda meta: extract_attribute(meta, "content"))


def parse_site_b(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse each usable site B page into one listing row, including ``page_id`` and ``fetched_at``.

    JSON-LD takes precedence. The visible price and the meta description are used as fallbacks.
    """
    html, block = col("html"), col("block")
    is_price_missing = isnull(block["price"])
    parsed_pages = (
        parse_page_outlines(pages, SITE_B, FACT_ATTRIBUTES)
        .withColumns(
            {
                "block": extract_json_ld(html, vocabulary),
                "facts": extract_fact_rows(PAGE, vocabulary),
            }
        )
        .withColumn("shown_offer", when(is_price_missing, offer(PAGE)))
    )
    columns = fields.build_listing_columns(
        {
            **characteristics(col("facts"), vocabulary),
            **tag_lists(PAGE, vocabulary),
            **{name: block[name] for name in ("region", "district", "published_date")},
            "listing_id": SITE_B.url_id(col("url")),
            "price": coalesce(block["price"], "shown_offer.price"),
            "currency": when(is_price_missing, col("shown_offer.currency")).otherwise(
                block["currency"]
            ),
            "description": coalesce(block["description"], meta_description(html)),
        }
    )
    return parsed_pages.select(*columns)

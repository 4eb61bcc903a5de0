"""Build complete site A listings from the embedded JSON, falling back to visible content for missing fields."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, isnull, transform, when

from flatlake.functions.dates import utc_date
from flatlake.functions.words import Vocabulary
from flatlake.plans.pages.fields import build_listing_columns
from flatlake.plans.pages.site_a import embedded, facts, places, visible
from flatlake.plans.pages.sites import PAGE, SITE_A, parse_page_outlines


def parse_site_a(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one listing row per usable site A page, with ``page_id`` and ``fetched_at``.

    Each page is scanned once, with no shuffle. The visible price, location and description are
    extracted only when they are missing from the embedded ad.
    """
    return make_site_a_parser(vocabulary)(pages)


def make_site_a_parser(vocabulary: Vocabulary) -> Callable[[DataFrame], DataFrame]:
    """Build the ``parse_site_a`` expressions once and return a parser to reuse across streaming micro-batches."""
    ad_json, ad = col("ad_json"), col("ad")
    visible_facts = transform(
        facts.extract_labelled_facts(PAGE, vocabulary),
        lambda fact: fact.dropFields("label"),
    )
    is_location_incomplete = isnull(ad["region"]) | isnull(ad["district"])
    projections = [
        {"ad_json": embedded.extract_ad(col("html"))},
        {"ad": embedded.extract_ad_fields(ad_json, vocabulary)},
        {
            "facts": concat(
                coalesce(embedded.extract_ad_facts(ad_json, vocabulary), array()),
                visible_facts,
            ),
            "shown_offer": when(isnull(ad["price"]), visible.extract_price(PAGE)),
            "shown_place": when(
                is_location_incomplete, places.location(PAGE, vocabulary)
            ),
        },
    ]
    columns = build_listing_columns(_coalesce_fields(ad, vocabulary))

    def parse(pages: DataFrame) -> DataFrame:
        df = parse_page_outlines(pages, SITE_A, visible.DESCRIPTION_ATTRIBUTES)
        for projection in projections:
            df = df.withColumns(projection)
        return df.select(*columns)

    return parse


def _coalesce_fields(ad: Column, vocabulary: Vocabulary) -> dict[str, Column]:
    characteristics = facts.parse_characteristics(col("facts"), vocabulary)
    return {
        **characteristics,
        **visible.extract_tag_lists(PAGE, vocabulary),
        "listing_id": coalesce(ad["ad_id"], SITE_A.url_id(col("url"))),
        "seller_type": coalesce(
            characteristics["seller_type"], visible.seller_type(PAGE)
        ),
        "region": coalesce("shown_place.region", ad["region"]),
        "district": coalesce("shown_place.district", ad["district"]),
        "price": coalesce("shown_offer.price", ad["price"]),
        "currency": coalesce("shown_offer.currency", ad["currency"]),
        "negotiable": visible.negotiable(PAGE),
        "published_date": visible.extract_published_date(
            PAGE, utc_date("fetched_at"), vocabulary
        )["published_date"],
        "description": coalesce(
            ad["description"], visible.description(PAGE)["description"]
        ),
    }

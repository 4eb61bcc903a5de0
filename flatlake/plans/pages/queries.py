"""Queries that extract full listings or individual fields from the fetched detail pages in a data directory.

The field-level queries each show one extraction rule's output, which helps debug site layout changes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from flatlake.functions.dates import utc_date
from flatlake.operators.partitioning import spread
from flatlake.plans.pages import site_b
from flatlake.plans.pages.site_a import embedded, facts, places, visible
from flatlake.plans.pages.site_a.listing import parse_site_a
from flatlake.plans.pages.sites import PAGE, SITE_A, SITE_B, parse_page_outlines
from flatlake.plans.profiling.columns import null_counts_by_group
from flatlake.schema import LISTING
from flatlake.sources.tables import read_table, read_vocabulary


def _read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "detail_pages"))


def _select_page_columns(pages: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return pages.select(
        "page_id", *(column.alias(name) for name, column in columns.items())
    )


def _flatten_struct(
    pages: DataFrame, struct: Column, *extra_columns: Column
) -> DataFrame:
    return pages.withColumn("found", struct).select(
        "page_id", "found.*", *extra_columns
    )


def assemble_site_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing row per usable site A page."""
    return parse_site_a(
        _read_detail_pages(spark, data_dir), read_vocabulary(spark, data_dir)
    ).drop("fetched_at")


def assemble_site_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing row per usable site B page, with an ``is_apartment`` flag."""
    listings = site_b.parse_site_b(
        _read_detail_pages(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return listings.drop("fetched_at").withColumn("is_apartment", site_b.is_apartment())


def page_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per site and listing column across usable pages. A spike indicates a layout change."""
    pages = _read_detail_pages(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    listings = parse_site_a(pages, vocabulary).unionByName(
        site_b.parse_site_b(pages, vocabulary)
    )
    null_counts = null_counts_by_group(listings, LISTING.names, ["source"]).drop(
        "group_column"
    )
    return null_counts.toDF(
        "source", "column_name", "pages", "pages_without_value", "missing_pct"
    )


def parse_embedded_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, price, description and location from the JSON embedded in site A pages."""
    return embedded.extract_embedded_ads(
        _read_detail_pages(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def embedded_ad_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing fields from the ad parameters in site A's embedded JSON."""
    return embedded.extract_embedded_facts(
        _read_detail_pages(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def page_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw label-value pairs from site A pages."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return pages.select(
        "page_id",
        inline(facts.extract_labelled_facts(PAGE, read_vocabulary(spark, data_dir))),
    )


def page_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label-value pairs on site A pages into typed and translated listing fields."""
    vocabulary = read_vocabulary(spark, data_dir)
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    pages_with_facts = pages.withColumn(
        "facts", facts.extract_labelled_facts(PAGE, vocabulary)
    )
    return _select_page_columns(
        pages_with_facts, facts.parse_characteristics(col("facts"), vocabulary)
    )


def page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible price from site A pages as raw text, amount and currency."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return _flatten_struct(pages, visible.extract_price(PAGE))


def page_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region and district from the breadcrumbs of site A pages."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return _flatten_struct(
        pages, places.location(PAGE, read_vocabulary(spark, data_dir))
    )


def page_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from site A pages, along with the strategy that matched."""
    pages = parse_page_outlines(
        _read_detail_pages(spark, data_dir), SITE_A, visible.DESCRIPTION_ATTRIBUTES
    )
    return _flatten_struct(pages, visible.description(PAGE))


def page_seller_negotiable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seller type and negotiable flag from site A pages."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return _select_page_columns(
        pages,
        {
            "seller_type": visible.seller_type(PAGE),
            "negotiable": visible.negotiable(PAGE),
        },
    )


def page_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication date from site A pages as raw text and a normalised date string."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return _flatten_struct(
        pages,
        visible.extract_published_date(
            PAGE, utc_date("fetched_at"), read_vocabulary(spark, data_dir)
        ),
    )


def page_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amenity and neighbourhood lists from site A pages as English tags."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_A)
    return _select_page_columns(
        pages, visible.extract_tag_lists(PAGE, read_vocabulary(spark, data_dir))
    )


def parse_jsonld_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description, offer, date and address from the JSON-LD of site B pages."""
    return site_b.linked_listings(
        _read_detail_pages(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def page_flex_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the area, floors, rooms, material and renovation from the label-value rows of site B pages."""
    vocabulary = read_vocabulary(spark, data_dir)
    pages = parse_page_outlines(
        _read_detail_pages(spark, data_dir), SITE_B, site_b.FACT_ATTRIBUTES
    )
    pages_with_facts = pages.withColumn(
        "facts", site_b.extract_fact_rows(PAGE, vocabulary)
    )
    return _select_page_columns(
        pages_with_facts, site_b.characteristics(col("facts"), vocabulary)
    )


def page_heading_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amenity and neighbourhood lists from site B pages as English tags."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_B)
    return _select_page_columns(
        pages, site_b.tag_lists(PAGE, read_vocabulary(spark, data_dir))
    )


def page_visible_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible price and meta description from site B pages."""
    pages = parse_page_outlines(_read_detail_pages(spark, data_dir), SITE_B)
    return _flatten_struct(
        pages,
        site_b.offer(PAGE),
        site_b.meta_description(col("html")).alias("meta_description"),
    )

"""Extract listing links from fetched search pages and apply each crawl's stop conditions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    dense_rank,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)

from flatlake.functions.markup import extract_attribute, extract_start_tags
from flatlake.functions.urls import resolve_url, strip_query
from flatlake.operators.dedup import keep_first
from flatlake.plans.pages.sites import SITE_A, SITE_B, filter_usable_pages

_CRAWL_KEY = ("run_id", "source")


@dataclass(frozen=True)
class CrawlLimits:
    """Per-crawl limits: the maximum number of pages for site A and of links for site B."""

    site_a_pages: int = 25
    site_b_links: int = 500


DEFAULT_LIMITS = CrawlLimits()


def extract_listing_links(search_pages: DataFrame) -> DataFrame:
    """Return one row per usable page and distinct listing ``link``, with its on-page ``position`` and ``url_id``."""
    link = col("link")
    url_id = when(SITE_A.is_source(), SITE_A.url_id(link)).otherwise(
        SITE_B.url_id(link)
    )
    return (
        filter_usable_pages(search_pages, SITE_A, SITE_B)
        .select(
            "page_id",
            "source",
            posexplode(_extract_page_links()).alias("index", "link"),
        )
        .select(
            "page_id",
            link,
            "source",
            (col("index") + 1).alias("position"),
            url_id.alias("url_id"),
        )
    )


def get_crawled_links(
    search_pages: DataFrame, limits: CrawlLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the distinct links each crawl reaches, with their ``page_no`` and their order as ``candidate_no``.

    A crawl paginates from page 1 and stops at its limit or at a page with no links (on site B, no new
    links). A page is therefore reached if its number equals its dense rank among the qualifying pages.
    Each such page contributes at least one link, so the limits bound the number of pages in a crawl's
    window partition, regardless of how often the crawl was fetched.
    """
    crawl_window = Window.partitionBy(*_CRAWL_KEY)
    is_contiguous = dense_rank().over(crawl_window.orderBy("page_no")) == col("page_no")
    occurrence_no = row_number().over(
        Window.partitionBy(*_CRAWL_KEY, "link").orderBy("page_no", "index")
    )
    max_page_no = when(SITE_A.is_source(), limits.site_a_pages).otherwise(
        limits.site_b_links
    )

    pages = filter_usable_pages(search_pages, SITE_A, SITE_B).filter(
        col("page_no").between(1, max_page_no)
    )
    pages = pages.select(
        *_CRAWL_KEY, "page_no", "page_id", _extract_page_links().alias("links")
    )
    return (
        keep_first(pages, [*_CRAWL_KEY, "page_no"], ["page_id"])
        .select(*_CRAWL_KEY, "page_no", posexplode("links").alias("index", "link"))
        .withColumn("no_empty_page_before", is_contiguous)
        .filter("no_empty_page_before")
        .withColumn("is_new", occurrence_no == 1)
        .filter("is_new")
        .withColumn("no_stale_page_before", is_contiguous)
        .withColumn(
            "candidate_no", row_number().over(crawl_window.orderBy("page_no", "index"))
        )
        .filter(
            SITE_A.is_source()
            | col("no_stale_page_before") & (col("candidate_no") <= limits.site_b_links)
        )
        .select(*_CRAWL_KEY, "link", "page_no", "candidate_no")
    )


def _extract_page_links() -> Column:
    """Extract a search page's distinct listing links as absolute URLs without query strings, in first-seen order."""

    def normalize_site_a_link(href: Column) -> Column:
        absolute_url = when(
            href.startswith("/"), concat(lit(SITE_A.origin), href)
        ).otherwise(href)
        return when(href.contains(SITE_A.listing_path), strip_query(absolute_url))

    def normalize_site_b_link(href: Column) -> Column:
        stripped_href = strip_query(href)
        return when(
            stripped_href.contains(SITE_B.listing_path),
            resolve_url(stripped_href, SITE_B.origin),
        )

    hrefs = transform(
        extract_start_tags(col("html"), "a"), lambda tag: extract_attribute(tag, "href")
    )
    links = transform(
        hrefs,
        lambda href: when(SITE_A.is_source(), normalize_site_a_link(href)).otherwise(
            normalize_site_b_link(href)
        ),
    )
    return array_distinct(array_compact(links))

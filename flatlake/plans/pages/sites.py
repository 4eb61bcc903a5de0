"""Definitions of the two classified-ad sites, and helpers for selecting their usable pages."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from flatlake.functions.markup import allow_duplicate_json_keys
from flatlake.functions.outline import Outline, outline
from flatlake.functions.urls import slug_id, token_id

_HTTP_OK = 200
_OUTLINE_COLUMN = "outline"

# Accessor for the outline column added by ``parse_page_outlines``.
PAGE = Outline(_OUTLINE_COLUMN)


@dataclass(frozen=True)
class Site:
    """A site's ``source`` name, base URL, listing URL path and function for extracting a listing id from a URL."""

    name: str
    origin: str
    listing_path: str
    url_id: Callable[[Column], Column]

    def is_source(self) -> Column:
        """Check whether a page or listing comes from this site."""
        return col("source") == self.name


SITE_A = Site("site_a", "https://site-a.example", "/d/obyavlenie/", token_id)
SITE_B = Site("site_b", "https://site-b.example", "/property-info/", slug_id)


def filter_usable_pages(pages: DataFrame, *sites: Site) -> DataFrame:
    """Return the given sites' successfully fetched pages, and configure the session to allow duplicate JSON keys."""
    allow_duplicate_json_keys(pages.sparkSession)
    source_filter = col("source").isin([site.name for site in sites])
    return pages.filter(
        source_filter & (col("http_status") == _HTTP_OK) & isnotnull("html")
    )


def parse_page_outlines(
    pages: DataFrame, site: Site, attributes: Collection[str] = ()
) -> DataFrame:
    """Return a site's usable pages with an HTML outline column, accessible through ``PAGE``."""
    return filter_usable_pages(pages, site).withColumn(
        _OUTLINE_COLUMN, outline(col("html"), attributes)
    )

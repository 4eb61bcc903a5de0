"""Collection jobs that load new listings from fetched search and detail pages into the raw store.

Parsing is the expensive step, so both jobs first identify new pages from a narrow projection and parse
only those.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import keep_first
from flatlake.operators.joins import lookup, anti_join_known
from flatlake.operators.partitioning import spread
from flatlake.plans.collection.known import LINK_KEY, get_known_links
from flatlake.plans.collection.links import (
    DEFAULT_LIMITS,
    CrawlLimits,
    get_crawled_links,
)
from flatlake.plans.pages.site_a.listing import parse_site_a
from flatlake.plans.pages.site_b import is_apartment, parse_site_b
from flatlake.plans.pages.sites import SITE_A, SITE_B, Site, filter_usable_pages
from flatlake.schema import LISTING
from flatlake.sources.scratch import materialize
from flatlake.sources.store import ListingStore, select_listing_keys
from flatlake.sources.tables import read_table

log = logging.getLogger(__name__)


class FetchedPages(NamedTuple):
    """The search and detail pages fetched from both sites."""

    search: DataFrame
    detail: DataFrame


def read_fetched_pages(spark: SparkSession, data_dir: str) -> FetchedPages:
    """Read the search and detail page tables from a data directory."""
    return FetchedPages(
        *(
            spread(read_table(spark, data_dir, name))
            for name in ("search_pages", "detail_pages")
        )
    )


def collect_site_a(
    pages: FetchedPages,
    vocabulary: Vocabulary,
    store: ListingStore,
    limits: CrawlLimits = DEFAULT_LIMITS,
    max_listings: int | None = None,
) -> DataFrame:
    """Append site A's new listings to the store and return the inserted rows. Reruns skip stored listings."""
    added = store.append(
        new_site_a_listings(pages, vocabulary, store.read(), limits, max_listings),
        SITE_A.name,
    )
    log.info("%s: %d new listings", SITE_A.name, added.count())
    return added


def collect_site_b(
    pages: FetchedPages,
    vocabulary: Vocabulary,
    store: ListingStore,
    limits: CrawlLimits = DEFAULT_LIMITS,
    url: str | None = None,
    apartments_only: bool = True,
    fresh: bool = False,
) -> DataFrame:
    """Merge site B's new listings into its store and return the inserted rows. Existing rows take precedence.

    ``url`` ingests that single page, regardless of property type, instead of the crawl candidates. ``fresh``
    runs a full refresh: already stored listings are not skipped, and the result overwrites the store.
    """
    if url is None:
        stored = store.read().limit(0) if fresh else store.read()
        batch = new_site_b_listings(pages, vocabulary, stored, limits, apartments_only)
    else:
        batch = _to_deduplicated_batch(
            parse_site_b(pages.detail.filter(col("url") == url), vocabulary)
        )
    added = (
        store.replace(batch, SITE_B.name) if fresh else store.merge(batch, SITE_B.name)
    )
    log.info("%s: %d new listings", SITE_B.name, added.count())
    return added


def new_site_a_listings(
    pages: FetchedPages,
    vocabulary: Vocabulary,
    stored: DataFrame,
    limits: CrawlLimits = DEFAULT_LIMITS,
    max_listings: int | None = None,
) -> DataFrame:
    """Build a batch of crawled site A listings not in ``stored``, each parsed from its earliest page.

    ``max_listings`` limits the batch to the first N listings in crawl order, for trial runs.
    """
    candidate_fetches = get_earliest_fetches(pages.detail, SITE_A).join(
        _find_new_candidates(pages.search, stored, SITE_A, limits), "url"
    )
    earliest_pages = candidate_fetches.groupBy("url_id").agg(
        F.min("fetch")["page_id"].alias("page_id"),
        F.min("crawl_order").alias("crawl_order"),
    )
    if max_listings is not None:
        earliest_pages = earliest_pages.orderBy("crawl_order").limit(max_listings)
    page_ids = materialize(earliest_pages.select("page_id"), "chosen-pages")
    return to_batch(
        parse_site_a(pages.detail.join(page_ids, "page_id", "left_semi"), vocabulary)
    )


def new_site_b_listings(
    pages: FetchedPages,
    vocabulary: Vocabulary,
    stored: DataFrame,
    limits: CrawlLimits = DEFAULT_LIMITS,
    apartments_only: bool = True,
) -> DataFrame:
    """Build a batch of crawled site B listings not in ``stored``.

    All fetches of a new listing are parsed, as an early one may be too truncated to identify it as an apartment.
    """
    urls = materialize(
        _find_new_candidates(pages.search, stored, SITE_B, limits).select("url"),
        "unseen-urls",
    )
    candidate_pages = lookup(
        filter_usable_pages(pages.detail, SITE_B),
        urls,
        ["url"],
        "left_semi",
        row_key=["page_id"],
    )
    listings = parse_site_b(candidate_pages, vocabulary)
    return _to_deduplicated_batch(
        listings.filter(is_apartment()) if apartments_only else listings
    )


def get_earliest_fetches(detail_pages: DataFrame, site: Site) -> DataFrame:
    """Return the time and id of the earliest usable page per ``url`` as ``fetch``. Unique keys avoid join skew."""
    fetches = filter_usable_pages(detail_pages, site).select(
        "url", struct("fetched_at", "page_id").alias("fetch")
    )
    return keep_first(fetches, ["url"], ["fetch"])


def to_batch(listings: DataFrame) -> DataFrame:
    """Materialize parsed listings as a store batch sequenced by page id, so parsing runs only once."""
    return materialize(
        listings.select(col("page_id").alias("seq"), *LISTING.names), "parsed-listings"
    )


def _find_new_candidates(
    search_pages: DataFrame, stored: DataFrame, site: Site, limits: CrawlLimits
) -> DataFrame:
    """Return one row per crawled ``url`` of the site that matches no stored listing."""
    candidates = (
        get_crawled_links(search_pages.filter(site.is_source()), limits)
        .groupBy("source", col("link").alias("url"))
        .agg(F.min(struct("run_id", "candidate_no")).alias("crawl_order"))
        .withColumn("url_id", site.url_id(col("url")))
    )
    return anti_join_known(
        materialize(candidates, "candidates"),
        get_known_links(select_listing_keys(stored)),
        LINK_KEY,
    )


def _to_deduplicated_batch(listings: DataFrame) -> DataFrame:
    return to_batch(keep_first(listings, ["listing_id"], ["fetched_at", "page_id"]))

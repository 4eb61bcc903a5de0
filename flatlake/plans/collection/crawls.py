"""Plan the incremental ingestion of a sequence of site A crawls.

No loop over crawls is needed: each new listing is attributed to the first crawl that links to one of its fetched pages.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from flatlake.operators.joins import lookup, anti_join_known
from flatlake.operators.ranking import with_running_total
from flatlake.plans.collection.jobs import get_earliest_fetches
from flatlake.plans.collection.known import LINK_KEY
from flatlake.plans.collection.links import get_crawled_links
from flatlake.plans.pages.sites import SITE_A
from flatlake.sources.scratch import materialize


class CrawlPlan(NamedTuple):
    """Per-crawl ``counts`` and the ``page_ids`` of the detail pages to parse and store."""

    counts: DataFrame
    page_ids: DataFrame


def plan_crawls(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    known_links: DataFrame,
    stored_count: int,
) -> CrawlPlan:
    """Classify and count each crawl's ``candidates`` without parsing any listings.

    An id is ``skipped`` if it is in ``known_links`` or an earlier crawl added it, ``added`` if the crawl links to
    a usable page for it, and ``unfetched`` otherwise. ``store_rows`` is the store's row count after the crawl.
    """
    site_pages = search_pages.filter(SITE_A.is_source())
    links = get_crawled_links(site_pages).select(
        "run_id", "source", col("link").alias("url")
    )
    links = materialize(
        links.withColumn("url_id", SITE_A.url_id(col("url"))), "crawl-links"
    )
    new_ids = materialize(_find_new_ids(links, detail_pages, known_links), "new-ids")

    first_run_id = col("first.run_id")
    outcome = (
        when(isnull("is_new") | (first_run_id < col("run_id")), "skipped")
        .when(first_run_id == col("run_id"), "added")
        .otherwise("unfetched")
    )
    counts = (
        lookup(links.select("run_id", "url_id").distinct(), new_ids, ["url_id"], "left")
        .select("run_id", outcome.alias("outcome"))
        .unionByName(site_pages.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count("outcome").alias("candidates"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("skipped", "added", "unfetched")
            ),
        )
    )
    running_totals = with_running_total(counts, "run_id", "added", "store_rows")
    return CrawlPlan(
        running_totals.withColumn("store_rows", col("store_rows") + stored_count),
        new_ids.select("first.fetch.page_id").dropna(),
    )


def _find_new_ids(
    links: DataFrame, detail_pages: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Return each new ``url_id`` with ``first``: the earliest crawl that can add it and the fetch used, or null."""
    urls = materialize(
        links.groupBy(*LINK_KEY, "url").agg(F.min("run_id").alias("run_id")),
        "crawl-urls",
    )
    first_crawl = F.min(when(isnotnull("fetch"), struct("run_id", "fetch")))
    return (
        anti_join_known(urls, known_links, LINK_KEY)
        .join(get_earliest_fetches(detail_pages, SITE_A), "url", "left")
        .groupBy("url_id")
        .agg(first_crawl.alias("first"), lit(True).alias("is_new"))
    )

"""Queries that run the collection jobs and their steps on a data directory, using a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.operators.partitioning import spread
from flatlake.plans.collection import jobs, known, links
from flatlake.plans.pages.sites import SITE_B
from flatlake.schema import LISTING
from flatlake.sources.store import create_scratch_store
from flatlake.sources.tables import read_table, read_vocabulary


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "search_pages"))


def _select_with_page_id(added: DataFrame) -> DataFrame:
    return added.select(col("batch_seq").alias("page_id"), *LISTING.names)


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing links from every usable search page."""
    return links.extract_listing_links(_read_search_pages(spark, data_dir))


def crawl_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links each crawl reaches before it stops, numbered in crawl order."""
    return links.get_crawled_links(_read_search_pages(spark, data_dir))


def seen_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing id and URL id of the stored listings."""
    return known.get_seen_ids(read_table(spark, data_dir, "raw_listings"))


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch queue: listings linked from search pages but not yet stored."""
    return known.build_fetch_queue(
        _read_search_pages(spark, data_dir), read_table(spark, data_dir, "raw_listings")
    )


def ingest_site_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append site A's new listings to the raw listings and return them with their page ids."""
    store = create_scratch_store(spark, data_dir)
    pages = jobs.read_fetched_pages(spark, data_dir)
    return _select_with_page_id(
        jobs.collect_site_a(pages, read_vocabulary(spark, data_dir), store)
    )


def ingest_site_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge site B's new apartments into that site's raw listings and return them with their page ids."""
    store = create_scratch_store(spark, data_dir, SITE_B.name)
    pages = jobs.read_fetched_pages(spark, data_dir)
    return _select_with_page_id(
        jobs.collect_site_b(pages, read_vocabulary(spark, data_dir), store)
    )

"""Queries that replay an input table through a streaming job and return its output from scratch storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.plans.pages.sites import SITE_A
from flatlake.schema import LISTING
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import scratch_path
from flatlake.sources.store import create_scratch_store
from flatlake.sources.tables import read_table, read_vocabulary
from flatlake.streaming import jobs
from flatlake.streaming.replay import replay


def stream_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending batch into the raw listings and return the inserted rows."""
    store = create_scratch_store(spark, data_dir)
    replay(
        read_table(spark, data_dir, "new_listings"),
        "seq",
        lambda stream: jobs.ingest_listing_stream(stream, store),
    )
    inserted_df = store.read().filter(col("batch") == jobs.LISTING_STREAM)
    return inserted_df.select(col("batch_seq").alias("seq"), *LISTING.names)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream detail pages into the raw listings and return the inserted rows with their page ids."""
    vocabulary = read_vocabulary(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    replay(
        read_table(spark, data_dir, "detail_pages"),
        "page_id",
        lambda stream: jobs.ingest_page_stream(stream, vocabulary, store),
    )
    inserted_df = store.read().filter(col("batch") == jobs.PAGE_STREAM)
    url_id = SITE_A.url_id(col("url")).alias("url_id")
    return inserted_df.select(url_id, col("batch_seq").alias("page_id"), *LISTING.names)


def scheduled_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest site A crawls into the store in order and return the skipped and added counts for each."""
    vocabulary = read_vocabulary(spark, data_dir)
    read_detail_pages = partial(read_table, spark, data_dir, "detail_pages")
    store = create_scratch_store(spark, data_dir)
    crawls_table = jobs.open_crawls_table(spark, scratch_path(spark, "crawls"))
    replay(
        read_table(spark, data_dir, "search_pages"),
        "run_id",
        lambda stream: jobs.ingest_crawl_stream(
            stream, read_detail_pages, vocabulary, store, crawls_table
        ),
    )
    return crawls_table.read()


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw listings through the cleaning job and return the clean table."""
    vocabulary = read_vocabulary(spark, data_dir)
    clean_table, rejected_table = (
        jobs.open_listings_table(spark, scratch_path(spark, name))
        for name in ("clean", "refused")
    )
    replay(
        read_table(spark, data_dir, "raw_listings"),
        "seq",
        lambda stream: jobs.clean_listing_stream(
            spark, stream, vocabulary, clean_table, rejected_table
        ),
    )
    return clean_table.read()


def stream_region_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw listings and return the latest snapshot of daily metrics per region."""
    vocabulary = read_vocabulary(spark, data_dir)
    metrics_dir = Parts(spark, scratch_path(spark, "region-market"))
    replay(
        read_table(spark, data_dir, "raw_listings"),
        "seq",
        lambda stream: jobs.publish_region_market_metrics(
            spark, stream, vocabulary, metrics_dir
        ),
    )
    return spark.read.parquet(metrics_dir.newest())

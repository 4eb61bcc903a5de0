"""Structured Streaming jobs.

Duplicates must be detected however late they arrive, so no watermark could ever expire a listing id. The
deduplication jobs therefore keep no ids in Spark's state store, where they would accumulate in executor
memory. They check each micro-batch against a compacted table of previously written keys, which also
makes batch replays idempotent. Rows must arrive in order for the first occurrence to be retained.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, when

from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import first_unseen
from flatlake.operators.partitioning import spread
from flatlake.plans.cleaning.basic import clean_deduplicated_rows, passes_basic_checks
from flatlake.plans.cleaning.prices import with_price_columns
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.collection.crawls import plan_crawls
from flatlake.plans.collection.jobs import to_batch
from flatlake.plans.collection.known import LINK_KEY, get_known_links
from flatlake.plans.pages.site_a.listing import make_site_a_parser
from flatlake.plans.pages.sites import SITE_A, filter_usable_pages
from flatlake.schema import (
    BIGINT,
    DETAIL_PAGE,
    RAW_LISTING,
    SEARCH_PAGE,
    TEXT,
    struct_of,
)
from flatlake.session import run_concurrently, shuffle_partitions
from flatlake.sources.parts import AppendOnlyTable, Parts
from flatlake.sources.store import ListingStore
from flatlake.streaming.runner import Feed

log = logging.getLogger(__name__)

# The batch names under which the streams write to the raw store.
LISTING_STREAM = "listing-stream"
PAGE_STREAM = "page-stream"
CRAWL_STREAM = "crawl-stream"

# Each shuffle partition of a stateful stream commits a state file per batch, however little state it holds.
DEFAULT_STATE_PARTITIONS = 16

# A concurrent reader may still be using the previous version.
_RETAINED_VERSIONS = 2


def open_listings_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open an output table of the cleaning stream, with one row per listing id."""
    return AppendOnlyTable(spark, path, struct_of(listing_id=TEXT))


def open_crawls_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the crawl stream's metrics table, with one row per crawl."""
    return AppendOnlyTable(spark, path, struct_of(run_id=BIGINT))


def ingest_listing_stream(stream: Feed, store: ListingStore) -> None:
    """Append new listings to the raw store, keeping the first row per site and listing."""
    stream.run(
        stream.read(store.spark, RAW_LISTING),
        lambda batch_df: store.append_unseen(batch_df, LISTING_STREAM),
    )


def ingest_page_stream(
    stream: Feed, vocabulary: Vocabulary, store: ListingStore
) -> None:
    """Parse the first usable site A page of each listing not yet in the store, and append the result."""
    parse = make_site_a_parser(vocabulary)

    def process_batch(pages: DataFrame) -> None:
        usable_pages = filter_usable_pages(spread(pages), SITE_A).withColumn(
            "url_id", SITE_A.url_id(col("url"))
        )
        new_pages = first_unseen(
            usable_pages,
            _get_known_link_keys(PAGE_STREAM, store.keys()),
            LINK_KEY,
            order="page_id",
        )
        store.append(to_batch(parse(new_pages)), PAGE_STREAM)

    stream.run(stream.read(store.spark, DETAIL_PAGE), process_batch)


def ingest_crawl_stream(
    stream: Feed,
    read_detail_pages: Callable[[], DataFrame],
    vocabulary: Vocabulary,
    store: ListingStore,
    crawls_table: AppendOnlyTable,
) -> None:
    """Ingest site A crawls in order as their search pages arrive, and record and log per-crawl counts.

    Each batch must contain complete crawls. ``read_detail_pages`` returns all listing pages fetched so far.
    Counts are recorded before the rows are stored; otherwise a retry would count those rows as pre-existing.
    """
    parse = make_site_a_parser(vocabulary)

    def process_batch(search_pages: DataFrame) -> None:
        keys = store.keys()
        detail_pages = read_detail_pages()
        plan = plan_crawls(
            spread(search_pages),
            detail_pages,
            _get_known_link_keys(CRAWL_STREAM, keys),
            keys.count(),
        )
        new_crawls = crawls_table.append(
            plan.counts.join(crawls_table.keys(), "run_id", "left_anti")
        )
        for counts in new_crawls.orderBy("run_id").toLocalIterator():
            log.info(
                "crawl %d: %d candidates, %d skipped, %d added, %d unfetched, %d rows in the store",
                *counts
            )
        store.append(
            to_batch(
                parse(spread(detail_pages).join(plan.page_ids, "page_id", "left_semi"))
            ),
            CRAWL_STREAM,
        )

    stream.run(stream.read(store.spark, SEARCH_PAGE), process_batch)


def clean_listing_stream(
    spark: SparkSession,
    stream: Feed,
    vocabulary: Vocabulary,
    clean_table: AppendOnlyTable,
    rejected_table: AppendOnlyTable,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Incrementally build the same table as the basic cleaning job.

    A first row that fails validation must still suppress later duplicates, so its id goes to ``rejected_table``.
    Each id is written to exactly one of the two tables, and the writes are independent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        accepted_ids, rejected_ids = run_concurrently(
            spark, clean_table.keys, rejected_table.keys
        )
        new_listings = first_unseen(
            batch_df, accepted_ids.union(rejected_ids), ["listing_id"]
        )
        run_concurrently(
            spark,
            lambda: clean_table.append(
                clean_deduplicated_rows(new_listings, vocabulary, rules)
            ),
            lambda: rejected_table.append(
                new_listings.filter(~passes_basic_checks(rules)).select("listing_id")
            ),
        )

    stream.run(stream.read(spark, RAW_LISTING), process_batch)


def publish_region_market_metrics(
    spark: SparkSession,
    stream: Feed,
    vocabulary: Vocabulary,
    metrics_dir: Parts,
    rules: CleaningRules = DEFAULT_RULES,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> None:
    """Publish daily listing counts and mean prices by region and listing type, as a full snapshot per batch.

    There is no watermark, so late rows always count towards their own date. The state is one sum and
    count per output row, so it grows with the number of days rather than the number of listings.
    The checkpoint fixes ``state_partitions`` on the first run.
    """
    listings = stream.read(spark, RAW_LISTING).filter(
        isnotnull("price") & isnotnull("region")
    )
    daily_metrics = (
        with_price_columns(listings, vocabulary, rules)
        .groupBy("date_scraped", "region", "listing_type")
        .agg(count("*").alias("listings"), avg("price_usd").alias("mean_price_usd"))
    )
    initial_version_count = len(metrics_dir.complete())

    def publish_snapshot(snapshot_df: DataFrame) -> None:
        metrics_dir.write(snapshot_df)
        metrics_dir.discard(
            metrics_dir.complete()[initial_version_count:-_RETAINED_VERSIONS]
        )

    with shuffle_partitions(spark, state_partitions):
        stream.run(daily_metrics, publish_snapshot, output_mode="complete")


def _get_known_link_keys(stream_name: str, keys: DataFrame) -> DataFrame:
    """Return the known link keys, identifying rows written by this stream by URL only.

    Embedded ids are unknown until pages are parsed, so matching on them would make the result depend on
    batch boundaries.
    """
    return get_known_links(
        keys.withColumn(
            "listing_id", when(col("batch") != stream_name, col("listing_id"))
        )
    )

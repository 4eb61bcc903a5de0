"""Daily refresh pipeline: ingest both sites, clean the updated store and rebuild the star schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flatlake.functions.words import Vocabulary
from flatlake.plans.cleaning.full import read_clean_table, run_full_cleaning
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.collection import jobs as collection
from flatlake.plans.pages.sites import SITE_A, SITE_B
from flatlake.plans.warehouse.loading import build_warehouse
from flatlake.plans.warehouse.tables import LISTING_FACT, LOCATION_DIM, Warehouse
from flatlake.plans.warehouse.views import with_dimensions
from flatlake.session import run_concurrently
from flatlake.sources import filesystem
from flatlake.sources.scratch import scratch_path
from flatlake.sources.store import ListingStore, create_scratch_store
from flatlake.sources.tables import read_vocabulary

log = logging.getLogger(__name__)

# Collector for each site. New listings are appended to the store in this order.
_COLLECTORS = {
    SITE_A.name: collection.new_site_a_listings,
    SITE_B.name: collection.new_site_b_listings,
}


def run_refresh(
    pages: collection.FetchedPages,
    vocabulary: Vocabulary,
    store: ListingStore,
    output_dir: str,
    run_name: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run all stages, writing the extracts and the warehouse under ``output_dir``.

    ``run_name`` uniquely identifies a refresh, for example by date. To resume an interrupted run, call again
    with the same name: completed stages are skipped and the incomplete stage restarts. Returns the
    warehouse totals per region and listing type, including the number of listings this refresh collected.
    """
    spark = store.spark
    batches = {site: f"{run_name}-{site}" for site in _COLLECTORS}

    def collect() -> int:
        _ingest_sites(pages, vocabulary, store, batches)
        return store.read().count()

    def clean() -> int:
        return run_full_cleaning(
            store.read(), vocabulary, output_dir, rules
        ).listings.count()

    def load() -> int:
        build_warehouse(read_clean_table(spark, output_dir), output_dir)
        return Warehouse.in_folder(spark, output_dir).read(LISTING_FACT).count()

    log.info("refresh %s started", run_name)
    for stage in (collect, clean, load):
        marker_path = f"{output_dir}/_finished/{run_name}/{stage.__name__}"
        if filesystem.exists(spark, marker_path):
            log.info("stage %s was finished before", stage.__name__)
            continue
        row_count = stage()
        filesystem.make_folder(spark, marker_path)
        log.info("stage %s left %d rows", stage.__name__, row_count)
    log.info("refresh %s finished", run_name)

    collected_seqs = (
        store.read().filter(col("batch").isin(*batches.values())).select("seq")
    )
    new_clean_listings = read_clean_table(spark, output_dir).join(
        collected_seqs, "seq", "left_semi"
    )
    return _summarize_refresh(
        Warehouse.in_folder(spark, output_dir), new_clean_listings
    )


def refresh_pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh in scratch space from a data directory's pages and raw listings, and return the totals."""
    return run_refresh(
        collection.read_fetched_pages(spark, data_dir),
        read_vocabulary(spark, data_dir),
        create_scratch_store(spark, data_dir),
        scratch_path(spark, "refresh"),
        run_name="refresh",
    )


def _ingest_sites(
    pages: collection.FetchedPages,
    vocabulary: Vocabulary,
    store: ListingStore,
    batches: dict[str, str],
) -> None:
    pending_sites = [
        site for site, batch in batches.items() if not store.has_batch(batch)
    ]
    existing_listings = store.read()
    new_listings = run_concurrently(
        store.spark,
        *(
            partial(_COLLECTORS[site], pages, vocabulary, existing_listings)
            for site in pending_sites
        ),
    )
    for site, listings in zip(pending_sites, new_listings):
        store.append(listings, batches[site])


def _summarize_refresh(warehouse: Warehouse, new_listings: DataFrame) -> DataFrame:
    return (
        with_dimensions(warehouse.read(LISTING_FACT), warehouse, LOCATION_DIM)
        .join(
            new_listings.select("listing_id", lit(True).alias("collected")),
            "listing_id",
            "left",
        )
        .groupBy("region", "listing_type")
        .agg(
            count("*").alias("listings"),
            count("collected").alias("collected_listings"),
            F.sum("price_usd").alias("total_price_usd"),
        )
    )

"""Test that a store written by a job is complete when reopened from its path alone."""

import pytest
from pyspark.sql.functions import col

from flatlake.plans.collection import jobs
from flatlake.plans.collection.queries import ingest_site_a
from flatlake.plans.intake.queries import append_listings
from flatlake.plans.refresh import refresh_pages_to_warehouse
from flatlake.sources import store
from flatlake.sources.tables import read_table
from flatlake.streaming.queries import (
    scheduled_collection_runs,
    stream_ingest_pages,
    stream_upsert_listings,
)

PAGE_INGEST_QUERIES = [
    ingest_site_a,
    stream_ingest_pages,
    scheduled_collection_runs,
    refresh_pages_to_warehouse,
]
ROW_INGEST_QUERIES = [append_listings, stream_upsert_listings]


@pytest.mark.parametrize("query", [*PAGE_INGEST_QUERIES, *ROW_INGEST_QUERIES])
def test_reopened_store_contains_base_and_new_rows_and_skips_duplicates(
    spark, data_root, vocabulary, tmp_path, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    monkeypatch.setattr(store, "scratch_path", lambda *_: str(tmp_path))
    query(spark, data_dir)

    reopened_store = store.ListingStore(spark, str(tmp_path))
    counts_by_is_base = dict(
        reopened_store.read()
        .groupBy(col("batch") == store.BASE_BATCH)
        .count()
        .collect()
    )
    assert (
        counts_by_is_base[True] == read_table(spark, data_dir, "raw_listings").count()
        and counts_by_is_base[False] > 0
    )
    if query in PAGE_INGEST_QUERIES:
        assert jobs.collect_site_a(
            jobs.read_fetched_pages(spark, data_dir), vocabulary, reopened_store
        ).isEmpty()
    else:
        assert reopened_store.append_unseen(
            read_table(spark, data_dir, "new_listings")
        ).isEmpty()

import datetime
import itertools
import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flatlake.schema import RAW_LISTING, SEARCH_PAGE
from flatlake.sources.parts import Parts
from flatlake.sources.store import ListingStore
from flatlake.streaming import jobs
from flatlake.streaming.runner import Feed
from tests.support import DAY, collect_column, detail_pages, make_df, raw_listings


def crash_after(action):
    """Wrap an action to simulate a crash after it completes but before the stream commits the batch."""

    def wrapper(*args):
        action(*args)
        raise InterruptedError

    return wrapper


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(feed):
    counter = itertools.count()
    return lambda df: df.coalesce(1).write.parquet(f"{feed.inbox}/{next(counter)}")


def test_listing_ingestion_is_idempotent_after_checkpoint_loss(
    spark, feed, deliver, tmp_path
):
    store = ListingStore(spark, str(tmp_path / "store"))
    deliver(
        raw_listings(
            spark, {"seq": 2, "listing_id": None}, {"seq": 1, "listing_id": None}
        )
    )
    deliver(
        raw_listings(
            spark,
            {"seq": 3, "listing_id": None},
            {"seq": 4, "listing_id": None, "source": None},
        )
    )
    jobs.ingest_listing_stream(replace(feed, max_files=1), store)
    jobs.ingest_listing_stream(
        replace(feed, checkpoint=str(tmp_path / "another")), store
    )
    assert collect_column(store.read(), "batch_seq") == [1, 4]


def test_pages_are_deduplicated_by_url_ignoring_failed_fetches(
    spark, vocabulary, feed, deliver, tmp_path
):
    def make_page(page_id, token, **overrides):
        return {
            "page_id": page_id,
            "url": f"/flat-ID{token}.html",
            "html": "",
            **overrides,
        }

    # Synthetic page whose embedded ID matches the URL token of a later page.
    html_with_id_c = '<script id="__NEXT_DATA__">{"props": {"pageProps": {"ad": {"id": "c"}}}}</script>'
    store = ListingStore(spark, str(tmp_path / "store"))
    store.replace(raw_listings(spark, {"listing_id": "old"}))
    first_pages = (
        make_page(11, "a", html=html_with_id_c),
        make_page(12, "b", http_status=429),
        make_page(13, "old"),
    )
    deliver(detail_pages(spark, "site_a", *first_pages))
    deliver(
        detail_pages(
            spark,
            "site_a",
            make_page(14, "a"),
            make_page(15, "b"),
            make_page(16, "c"),
            make_page(17, "c"),
        )
    )
    jobs.ingest_page_stream(replace(feed, max_files=1), vocabulary, store)
    assert collect_column(store.read(), "batch_seq") == [1, 11, 15, 16]


def test_crawls_are_counted_exactly_once_across_crashes(
    spark, vocabulary, feed, deliver, tmp_path, monkeypatch
):
    def make_url(token, slug="flat"):
        return f"https://site-a.example/d/obyavlenie/{slug}-ID{token}.html"

    def make_search_page(run_id, *urls):
        html = "".join(f'<a href="{link}">' for link in urls)
        return {
            "page_id": run_id,
            "run_id": run_id,
            "page_no": 1,
            "source": "site_a",
            "http_status": 200,
            "html": html,
        }

    # Synthetic crawls. Listing "b" was fetched only from a URL that first appears in the third crawl.
    fetched_df = detail_pages(
        spark,
        "site_a",
        *(
            {"url": link, "html": ""}
            for link in (make_url("a"), make_url("b", "moved"))
        ),
    )
    store = ListingStore(spark, str(tmp_path / "store"))
    crawls_table = jobs.open_crawls_table(spark, str(tmp_path / "crawls"))
    store.replace(raw_listings(spark, {"listing_id": "old"}))
    deliver(
        make_df(
            spark,
            SEARCH_PAGE,
            [
                make_search_page(
                    1,
                    make_url("old"),
                    make_url("a"),
                    make_url("a", "too"),
                    make_url("b"),
                ),
                make_search_page(2, make_url("a")),
            ],
        )
    )
    for table in (crawls_table, store):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table, "append", crash_after(table.append))
            jobs.ingest_crawl_stream(
                feed, lambda: fetched_df, vocabulary, store, crawls_table
            )
    deliver(
        make_df(
            spark,
            SEARCH_PAGE,
            [
                make_search_page(3, make_url("a"), make_url("b", "moved")),
                make_search_page(4),
            ],
        )
    )
    jobs.ingest_crawl_stream(feed, lambda: fetched_df, vocabulary, store, crawls_table)

    assert collect_column(store.read(), "listing_id") == ["old", "a", "b"]
    assert sorted(crawls_table.read().collect()) == [
        (1, 3, 1, 1, 1, 2),
        (2, 1, 1, 0, 0, 2),
        (3, 2, 1, 1, 0, 3),
        (4, 0, 0, 0, 0, 3),
    ]


def test_duplicates_of_rejected_rows_are_dropped_after_crash(
    spark, vocabulary, feed, deliver, tmp_path, monkeypatch
):
    clean_table, rejected_table = (
        jobs.open_listings_table(spark, str(tmp_path / name))
        for name in ("clean", "refused")
    )
    deliver(
        raw_listings(
            spark,
            {"listing_id": "a", "price": None},
            {"listing_id": None, "rooms": None},
            {},
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(clean_table, "append", crash_after(clean_table.append))
        jobs.clean_listing_stream(spark, feed, vocabulary, clean_table, rejected_table)
    deliver(
        raw_listings(
            spark,
            *(
                {"seq": seq, "listing_id": listing_id}
                for seq, listing_id in enumerate(["a", None, "b"], 4)
            ),
        )
    )
    jobs.clean_listing_stream(spark, feed, vocabulary, clean_table, rejected_table)
    assert collect_column(clean_table.read(), "seq") == [3, 6]


def test_late_row_is_aggregated_by_event_date_after_crash(
    spark, vocabulary, feed, deliver, tmp_path, monkeypatch
):
    metrics_dir = Parts(spark, str(tmp_path / "figures"))
    later_date = DAY + datetime.timedelta(days=400)
    deliver(
        raw_listings(
            spark, {"price": 20_000.0}, {"date_scraped": later_date}, {"region": None}
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(metrics_dir, "write", crash_after(metrics_dir.write))
        jobs.publish_region_market_metrics(spark, feed, vocabulary, metrics_dir)
    previous_snapshot_df = spark.read.parquet(metrics_dir.newest())
    deliver(raw_listings(spark, {"price": 40_000.0}))
    jobs.publish_region_market_metrics(spark, feed, vocabulary, metrics_dir)
    assert collect_column(previous_snapshot_df, "listings", "date_scraped") == [1, 1]
    assert sorted(spark.read.parquet(metrics_dir.newest()).collect()) == [
        (DAY, "North", "Sale", 2, 30_000.0),
        (later_date, "North", "Sale", 1, 50_000.0),
    ]


@pytest.mark.parametrize(
    ("chosen", "stores"), [({}, 16), ({"state_partitions": 20}, 20)]
)
def test_daily_metrics_state_partitions_are_independent_of_shuffle_partitions(
    spark, vocabulary, feed, deliver, settings, tmp_path, chosen, stores
):
    settings({"spark.sql.shuffle.partitions": "5000"})
    deliver(raw_listings(spark, {}))
    jobs.publish_region_market_metrics(
        spark, feed, vocabulary, Parts(spark, str(tmp_path / "figures")), **chosen
    )
    assert len(list(Path(feed.checkpoint).glob("state/0/[0-9]*"))) == stores
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_scheduled_stream_logs_failure_and_retries_batch(spark, feed, deliver, caplog):
    scheduled_stream = replace(feed, interval="1 hour", retry_seconds=0.1)
    attempt_row_counts = []

    def process_batch(batch_df):
        attempt_row_counts.append(batch_df.count())
        if len(attempt_row_counts) < 3:
            raise ConnectionError
        scheduled_stream.stop.set()

    deliver(raw_listings(spark, {}, {}))
    scheduled_stream.run(scheduled_stream.read(spark, RAW_LISTING), process_batch)
    assert attempt_row_counts == [2, 2, 2]
    assert caplog.text.count("a batch failed") == 2


def test_stop_request_interrupts_retry_delay(spark, feed, deliver):
    scheduled_stream = replace(feed, interval="1 hour", retry_seconds=3_600)

    def process_batch(_batch_df):
        threading.Timer(2, scheduled_stream.stop.set).start()
        raise ConnectionError

    deliver(raw_listings(spark, {}))
    scheduled_stream.run(scheduled_stream.read(spark, RAW_LISTING), process_batch)
    assert not spark.streams.active


def test_stop_request_lets_current_batch_finish(spark, feed, deliver):
    scheduled_stream = replace(feed, interval="1 hour")
    processed_row_counts = []

    def process_batch(batch_df):
        scheduled_stream.stop.set()
        time.sleep(2)
        processed_row_counts.append(batch_df.count())

    deliver(raw_listings(spark, {}, {}))
    scheduled_stream.run(scheduled_stream.read(spark, RAW_LISTING), process_batch)
    assert processed_row_counts == [2]
    assert not spark.streams.active

    resumed_stream = Feed(feed.inbox, feed.checkpoint)
    resumed_stream.run(resumed_stream.read(spark, RAW_LISTING), process_batch)
    assert processed_row_counts == [2]

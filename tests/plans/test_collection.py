"""Tests for listing collection, using synthetic pages."""

import datetime

import pytest

from flatlake.plans.collection.jobs import FetchedPages, collect_site_a, collect_site_b
from flatlake.plans.collection.known import build_fetch_queue
from flatlake.plans.collection.links import CrawlLimits, get_crawled_links
from flatlake.plans.pages.sites import SITE_A, SITE_B
from flatlake.sources.store import ListingStore
from tests.support import FETCH_TIME, collect_column, detail_pages, raw_listings

SEARCH_PAGE_SCHEMA = "page_id long, source string, run_id long, page_no int, http_status int, html string"
APARTMENT_HTML = (
    '<div class="flex"><p>Maydoni</p><span>50</span></div>'
    '<div class="flex"><p>Kvartira qavati</p><span>2</span></div>'
)


def make_listing_url(site, listing_id):
    return f"{site.origin}{site.listing_path}{f'flat-ID{listing_id}.html' if site is SITE_A else listing_id}"


def make_links_html(site, ids):
    return "".join(
        f'<a href="{make_listing_url(site, listing_id)}">' for listing_id in ids
    )


def search_pages(spark, site, *pages):
    """Build one crawl's search pages from (page number, one-letter listing ids) pairs; None marks a failed fetch."""
    rows = [
        (
            page_id,
            site.name,
            1,
            page_no,
            500 if ids is None else 200,
            make_links_html(site, ids or ""),
        )
        for page_id, (page_no, ids) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, SEARCH_PAGE_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return ListingStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("site", "pages", "limits", "expected"),
    [
        (
            SITE_A,
            [(1, "ba"), (2, "ab"), (3, "c"), (4, ""), (5, "d")],
            CrawlLimits(),
            "bac",
        ),
        (SITE_B, [(1, "ba"), (2, "ab"), (3, "c")], CrawlLimits(), "ba"),
        (
            SITE_A,
            [(2, "c"), (1, None), (1, "a"), (1, "b"), (3, "d")],
            CrawlLimits(site_a_pages=2),
            "ac",
        ),
        (SITE_B, [(1, "ab"), (2, "bcd"), (3, "e")], CrawlLimits(site_b_links=3), "abc"),
        (SITE_A, [(0, "a"), (2, "b")], CrawlLimits(), ""),
    ],
)
def test_crawl_stop_conditions(spark, site, pages, limits, expected):
    links_df = get_crawled_links(search_pages(spark, site, *pages), limits)
    assert collect_column(links_df, "link", "candidate_no") == [
        make_listing_url(site, listing_id) for listing_id in expected
    ]


def test_fetch_queue_excludes_stored_listings_by_site_specific_key(spark):
    stored_df = raw_listings(
        spark,
        {"listing_id": "123", "url": make_listing_url(SITE_A, "a"), "source": None},
        {"listing_id": "b", "source": "site_b"},
        {"listing_id": "c", "source": "site_a"},
        {"listing_id": None},
    )
    pages_df = search_pages(spark, SITE_A, (1, "aAbc")).union(
        search_pages(spark, SITE_B, (1, "abc"))
    )
    queue_df = build_fetch_queue(pages_df, stored_df).select("source", "url_id")
    assert sorted(queue_df.collect()) == [
        ("site_a", "A"),
        ("site_b", "a"),
        ("site_b", "c"),
    ]


def test_site_a_uses_earliest_fetch_respects_limit_and_skips_stored_listings(
    spark, vocabulary, store
):
    earlier = FETCH_TIME - datetime.timedelta(hours=1)
    pages = FetchedPages(
        search_pages(spark, SITE_A, (1, "xba")),
        detail_pages(
            spark,
            SITE_A.name,
            {"url": make_listing_url(SITE_A, "a"), "html": "<p>1 USD</p>"},
            {"url": make_listing_url(SITE_A, "b"), "html": "<p>2 USD</p>"},
            {
                "url": make_listing_url(SITE_A, "b"),
                "html": "<p>3 USD</p>",
                "fetched_at": earlier,
            },
            {
                "url": make_listing_url(SITE_A, "x"),
                "html": "<p>4 USD</p>",
                "http_status": 404,
            },
            {"url": make_listing_url(SITE_A, "unlinked"), "html": "<p>5 USD</p>"},
        ),
    )
    assert collect_column(
        collect_site_a(pages, vocabulary, store, max_listings=1), "price"
    ) == [3.0]
    assert collect_column(collect_site_a(pages, vocabulary, store), "price") == [1.0]
    assert collect_site_a(pages, vocabulary, store).collect() == []
    assert collect_column(store.read(), "listing_id") == ["b", "a"]


def test_site_b_options(spark, vocabulary, store):
    fetches = [
        ("a", "cut off"),
        ("a", APARTMENT_HTML),
        ("h", "a house"),
        ("u", "unlinked"),
    ]
    pages = FetchedPages(
        search_pages(spark, SITE_B, (1, "ah")),
        detail_pages(
            spark,
            SITE_B.name,
            *(
                {"url": make_listing_url(SITE_B, listing_id), "html": html}
                for listing_id, html in fetches
            ),
        ),
    )
    assert collect_column(collect_site_b(pages, vocabulary, store), "batch_seq") == [2]
    assert collect_site_b(pages, vocabulary, store).collect() == []

    collect_site_b(pages, vocabulary, store, url=make_listing_url(SITE_B, "u"))
    assert collect_column(store.read(), "listing_id") == ["a", "u"]

    collect_site_b(pages, vocabulary, store, apartments_only=False, fresh=True)
    assert collect_column(store.read(), "batch_seq") == [1, 3]

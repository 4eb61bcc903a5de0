"""Page-by-page reference implementations of link extraction, crawls and collection runs."""

from itertools import count, takewhile
from operator import itemgetter
from urllib.parse import urljoin

from tests.brute_force.pages import expected_rows, url_id, filter_usable_pages
from tests.brute_force.tree import parse

SITES = ("site_a", "site_b")


def firsts(rows, key, order):
    """Map each key to its first row when sorted by ``order``."""
    return {key(row): row for row in sorted(rows, key=order, reverse=True)}


def extract_links(page):
    hrefs = [a.attributes.get("href", "") for a in parse(page["html"]).inside("a")]
    if page["source"] == "site_a":
        listing_hrefs = [
            href.partition("?")[0] for href in hrefs if "/d/obyavlenie/" in href
        ]
        return list(
            dict.fromkeys(
                "https://site-a.example" * href.startswith("/") + href
                for href in listing_hrefs
            )
        )
    stripped_hrefs = [href.partition("?")[0] for href in hrefs]
    return list(
        dict.fromkeys(
            urljoin("https://site-b.example", h)
            for h in stripped_hrefs
            if "/property-info/" in h
        )
    )


def discovered_links(search_pages):
    return [
        {
            "page_id": page["page_id"],
            "link": link,
            "source": site,
            "position": position,
            "url_id": url_id(site, link),
        }
        for site in SITES
        for page in filter_usable_pages(search_pages, site)
        for position, link in enumerate(extract_links(page), 1)
    ]


def expected_crawl_candidates(search_pages, max_pages=25, max_links=500):
    rows = []
    for site in SITES:
        pages = firsts(
            filter_usable_pages(search_pages, site),
            itemgetter("run_id", "page_no"),
            itemgetter("page_id"),
        )
        for run_id in {run_id for run_id, _ in pages}:
            links_by_page = {
                page_no: extract_links(page)
                for (page_run_id, page_no), page in sorted(pages.items())
                if page_run_id == run_id
            }
            first_page_by_link = {}
            for page_no in takewhile(links_by_page.get, count(1)):
                first_page_by_link |= {
                    link: page_no
                    for link in links_by_page[page_no]
                    if link not in first_page_by_link
                }
            stop_page_no = next(
                page_no
                for page_no in count(1)
                if page_no not in first_page_by_link.values()
            )
            rows += [
                {
                    "run_id": run_id,
                    "source": site,
                    "link": link,
                    "page_no": page_no,
                    "candidate_no": rank,
                }
                for rank, (link, page_no) in enumerate(first_page_by_link.items(), 1)
                if (
                    page_no <= max_pages
                    if site == "site_a"
                    else page_no < stop_page_no and rank <= max_links
                )
            ]
    return rows


def known_ids(stored_rows, site):
    if site == "site_b":
        return {row["listing_id"] for row in stored_rows if row["source"] == site}
    return {row["listing_id"] for row in stored_rows} | {
        url_id(site, row["url"]) for row in stored_rows
    }


def expected_fetch_queue(search_pages, stored_rows):
    existing_ids = {site: known_ids(stored_rows, site) for site in SITES}
    new_links = [
        row
        for row in discovered_links(search_pages)
        if row["url_id"] not in existing_ids[row["source"]]
    ]
    listing_key = itemgetter("source", "url_id")
    return [
        {
            **{name: row[name] for name in ("source", "url_id", "link")},
            "first_page_id": row["page_id"],
            "pages": len(
                {link["page_id"] for link in new_links if listing_key(link) == key}
            ),
        }
        for key, row in firsts(
            new_links, listing_key, itemgetter("page_id", "position")
        ).items()
    ]


def new_listings(
    site, detail_pages, stored_rows, vocabulary, order=("fetched_at", "page_id")
):
    """Return the listing parsed from the first valid page for each id not yet in the store."""
    existing_ids = known_ids(stored_rows, site)
    pages = {
        page["page_id"]: page
        for page in detail_pages
        if url_id(site, page["url"]) not in existing_ids
    }
    rows = [
        row
        for row in expected_rows(f"assemble_{site}", pages.values(), vocabulary)
        if row.pop("is_apartment", True)
    ]
    first_rows = firsts(
        rows,
        lambda row: url_id(site, row["url"]),
        lambda row: itemgetter(*order)(pages[row["page_id"]]),
    )
    return sorted(first_rows.values(), key=itemgetter("page_id"))


def collected_listings(site, search_pages, detail_pages, stored_rows, vocabulary):
    candidate_links = {
        row["link"]
        for row in expected_crawl_candidates(search_pages)
        if row["source"] == site
    }
    return new_listings(
        site,
        [page for page in detail_pages if page["url"] in candidate_links],
        stored_rows,
        vocabulary,
    )


def expected_crawl_counts(search_pages, detail_pages, stored_rows):
    existing_ids = known_ids(stored_rows, "site_a")
    store_size = len(stored_rows)
    fetched_urls = {page["url"] for page in filter_usable_pages(detail_pages, "site_a")}
    candidate_rows = [
        row
        for row in expected_crawl_candidates(search_pages)
        if row["source"] == "site_a"
    ]
    for run_id in sorted(
        {page["run_id"] for page in search_pages if page["source"] == "site_a"}
    ):
        links = {row["link"] for row in candidate_rows if row["run_id"] == run_id}
        candidate_ids = {url_id("site_a", link) for link in links}
        added_ids = {
            url_id("site_a", link) for link in links & fetched_urls
        } - existing_ids
        ids_by_status = {
            "skipped": candidate_ids & existing_ids,
            "added": added_ids,
            "unfetched": candidate_ids - existing_ids - added_ids,
        }
        existing_ids = existing_ids | added_ids
        store_size = store_size + len(added_ids)
        counts = {status: len(ids) for status, ids in ids_by_status.items()}
        yield {
            "run_id": run_id,
            "candidates": len(candidate_ids),
            **counts,
            "store_rows": store_size,
        }

"""Compare queries that cannot be expressed in SQL against row-by-row reference implementations."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatlake.plans.cleaning.sql import CLEAN_LISTINGS_FULL
from flatlake.plans.collection import queries as collection_queries
from flatlake.plans.intake import queries as intake_queries
from flatlake.plans.pages import queries as page_queries
from flatlake.plans.refresh import refresh_pages_to_warehouse
from flatlake.schema import ANALYSIS_EXTRACT, LISTING
from flatlake.streaming.queries import scheduled_collection_runs, stream_ingest_pages
from tests.brute_force import collection, csv_files
from tests.brute_force.pages import SiteAPage, SiteBPage, Words, expected_rows
from tests.support import assert_same_rows, run_sql, read_table_rows

PAGE_QUERIES = [
    name
    for reader in (SiteAPage, SiteBPage)
    for name in vars(reader)
    if not name.startswith("_")
]


@pytest.fixture(scope="module")
def words(data_dir):
    return Words(read_table_rows(data_dir, "vocabulary"))


@pytest.fixture(scope="module")
def search(data_dir):
    return read_table_rows(data_dir, "search_pages")


@pytest.fixture(scope="module")
def detail(data_dir):
    return read_table_rows(data_dir, "detail_pages")


@pytest.fixture(scope="module")
def stored(data_dir):
    return read_table_rows(data_dir, "raw_listings")


def read_input_file_records(data_dir, kind):
    schema = LISTING if kind == "raw" else ANALYSIS_EXTRACT
    return [
        (file["file_id"], record_no, row)
        for file in read_table_rows(data_dir, "listing_files")
        if file["kind"] == kind
        for record_no, row in csv_files.records(
            file["content"], schema, semicolons=kind == "extract"
        )
    ]


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_page_query(spark, data_dir, detail, words, name):
    assert_same_rows(
        getattr(page_queries, name)(spark, data_dir), expected_rows(name, detail, words)
    )


def test_page_field_gaps(spark, data_dir, detail, words):
    expected = []
    for site in collection.SITES:
        rows = expected_rows(f"assemble_{site}", detail, words)
        for name in LISTING.names:
            null_count = sum(row[name] is None for row in rows)
            counts = {
                "pages": len(rows),
                "pages_without_value": null_count,
                "missing_pct": 100 * null_count / len(rows),
            }
            expected.append({"source": site, "column_name": name, **counts})
    assert_same_rows(page_queries.page_field_gaps(spark, data_dir), expected)


def test_discover_links(spark, data_dir, search):
    assert_same_rows(
        collection_queries.discover_links(spark, data_dir),
        collection.discovered_links(search),
    )


def test_crawl_candidates(spark, data_dir, search):
    assert_same_rows(
        collection_queries.crawl_candidates(spark, data_dir),
        collection.expected_crawl_candidates(search),
    )


def test_unseen_links(spark, data_dir, search, stored):
    assert_same_rows(
        collection_queries.unseen_links(spark, data_dir),
        collection.expected_fetch_queue(search, stored),
    )


@pytest.mark.parametrize("site", collection.SITES)
def test_collection_job(spark, data_dir, search, detail, stored, words, site):
    expected = collection.collected_listings(site, search, detail, stored, words)
    assert expected
    assert_same_rows(
        getattr(collection_queries, f"ingest_{site}")(spark, data_dir), expected
    )


def test_stream_ingest_pages(spark, data_dir, detail, stored, words):
    rows = collection.new_listings("site_a", detail, stored, words, order=["page_id"])
    expected = [
        {"url_id": collection.url_id("site_a", row["url"]), **row} for row in rows
    ]
    assert_same_rows(stream_ingest_pages(spark, data_dir), expected)


def test_scheduled_collection(spark, data_dir, search, detail, stored):
    expected = list(collection.expected_crawl_counts(search, detail, stored))
    assert sum(row["added"] > 0 for row in expected) > 1
    assert_same_rows(scheduled_collection_runs(spark, data_dir), expected)


def test_refresh(spark, data_dir, search, detail, stored, words, tmp_path):
    last_seq = max(row["seq"] for row in stored)
    new_rows = [
        row
        for site in collection.SITES
        for row in collection.collected_listings(site, search, detail, stored, words)
    ]
    all_rows = stored + [
        row | {"seq": seq} for seq, row in enumerate(new_rows, last_seq + 1)
    ]
    schema = pq.read_schema(f"{data_dir}/raw_listings.parquet")
    pq.write_table(
        pa.Table.from_pylist(all_rows, schema), tmp_path / "raw_listings.parquet"
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/vocabulary.parquet"), tmp_path / "vocabulary.parquet"
    )
    totals_sql = f"""
        SELECT region, listing_type, count(*) AS listings,
               count(*) FILTER (seq > {last_seq}) AS collected_listings, sum(stored_price) AS total_price_usd
        FROM (SELECT *, try_cast(price_usd::VARCHAR AS DECIMAL(12, 2)) AS stored_price
              FROM ({CLEAN_LISTINGS_FULL}))
        WHERE listing_id IS NOT NULL AND stored_price IS NOT NULL GROUP BY region, listing_type"""
    assert_same_rows(
        refresh_pages_to_warehouse(spark, data_dir), run_sql(str(tmp_path), totals_sql)
    )


def test_read_listing_files(spark, data_dir):
    expected = [
        {"file_id": file_id, "record_no": record_no, **row}
        for file_id, record_no, row in read_input_file_records(data_dir, "raw")
        if row
    ]
    assert_same_rows(intake_queries.read_listing_files(spark, data_dir), expected)


def test_read_extract_files(spark, data_dir):
    expected = [
        {"file_id": file_id, **row}
        for file_id, _, row in read_input_file_records(data_dir, "extract")
        if row
    ]
    assert_same_rows(intake_queries.read_extract_files(spark, data_dir), expected)


def test_overlong_file_records(spark, data_dir):
    expected = [
        {"file_id": file_id, "record_no": record_no}
        for kind in ("raw", "extract")
        for file_id, record_no, row in read_input_file_records(data_dir, kind)
        if row is None
    ]
    assert expected
    assert_same_rows(
        intake_queries.overlong_file_records(spark, data_dir).select(
            "file_id", "record_no"
        ),
        expected,
    )


def test_delivery_checklist(spark, data_dir):
    seen, expected = set(), []
    for file in sorted(
        read_table_rows(data_dir, "listing_files"), key=lambda file: file["file_id"]
    ):
        content, is_extract = file.pop("content"), file["kind"] == "extract"
        schema = ANALYSIS_EXTRACT if is_extract else LISTING
        header = next(csv_files.read_csv_rows(content, is_extract), [])
        rows = [row for _, row in csv_files.records(content, schema, is_extract)]
        valid_rows = [tuple(row.values()) for row in rows if row]
        file_stats = {
            "header_columns": len(header),
            "missing_columns": ", ".join(sorted({*schema.names} - {*header})) or None,
            "unknown_columns": ", ".join(sorted({*header} - {*schema.names})) or None,
            "records": len(rows),
            "kept_records": len(valid_rows),
            "duplicate_records": len(valid_rows) - len({*valid_rows} - seen),
        }
        seen.update(valid_rows)
        expected.append(file | file_stats)
    assert_same_rows(intake_queries.delivery_checklist(spark, data_dir), expected)

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from flatlake.schema import MissingColumnsError
from flatlake.sources.store import STORED_LISTING, ListingStore
from tests.support import collect_column, raw_listings


@pytest.fixture
def store(spark, tmp_path):
    return ListingStore(spark, str(tmp_path / "store"))


def make_listings_with_ids(spark, *ids):
    return raw_listings(spark, *({"listing_id": listing_id} for listing_id in ids))


def parts(store):
    return sorted(path.name for path in Path(store.path).glob("[0-9]*"))


def test_missing_store_reads_as_empty_and_empty_append_is_noop(spark, store):
    assert store.append(make_listings_with_ids(spark)).collect() == []
    assert store.read().columns == STORED_LISTING.names
    assert not Path(store.path).exists()


def test_append_adds_rows_after_existing_rows_in_batch_order(spark, store):
    store.replace(raw_listings(spark, {"seq": 500, "listing_id": "a"}))
    snapshot_df = store.read()
    store.append(
        raw_listings(
            spark, {"seq": 9, "listing_id": "c"}, {"seq": -4, "listing_id": "a"}
        ),
        "second",
    )
    assert collect_column(store.read(), "listing_id") == ["a", "a", "c"]
    assert collect_column(store.read(), "batch_seq") == [500, -4, 9]
    assert (
        collect_column(snapshot_df, "seq")
        == collect_column(store.read(), "seq")[:1]
        == [500]
    )
    assert store.has_batch("second")


def test_link_adds_external_table_without_copying(spark, store, tmp_path):
    make_listings_with_ids(spark, "a", "a", None).write.parquet(str(tmp_path / "table"))
    store.link(str(tmp_path / "table"))
    assert collect_column(
        store.append_unseen(make_listings_with_ids(spark, None, "b")), "seq"
    ) == [4]
    assert spark.read.parquet(f"{store.path}/0*").count() == 1

    reopened_store = ListingStore(spark, store.path)
    assert collect_column(reopened_store.read(), "listing_id") == ["a", "a", None, "b"]
    reopened_store.merge(make_listings_with_ids(spark, "c", "b"))
    assert collect_column(store.read(), "listing_id") == ["a", None, "b", "c"]


def test_key_index_reflects_every_write_and_compacts_to_one_segment(spark, store):
    store.replace(raw_listings(spark, {"listing_id": "a", "url": "/flat-IDtoken.html"}))
    assert store.keys().collect() == [("a", "site_a", "token", "import")]
    for listing_id in "bcd":
        store.append_unseen(make_listings_with_ids(spark, listing_id, "a"))
    ListingStore(spark, store.path).append(make_listings_with_ids(spark, "e"))
    keys_df = store.keys()
    assert collect_column(keys_df, "listing_id", "listing_id") == list("abcde")
    [segment] = Path(store.path, "_keys").iterdir()
    assert all(str(segment) in path for path in keys_df.inputFiles())

    store.replace(make_listings_with_ids(spark, "z"))
    assert collect_column(store.keys(), "listing_id", "listing_id") == ["z"]


def test_append_conforms_batch_to_store_schema(spark, store):
    schema = "seq int, rooms string, price double, url string, extra string"
    batch_df = spark.createDataFrame([(1, "3", math.nan, "", "x")], schema)
    row = store.append(batch_df).first()
    assert list(row.asDict()) == STORED_LISTING.names
    assert (row.rooms, row.price, row.url, row.region) == (3, None, "", None)


def test_append_requires_seq_column_and_valid_batch_name(spark, store):
    with pytest.raises(MissingColumnsError, match="seq"):
        store.append(make_listings_with_ids(spark, "a").drop("seq"))
    with pytest.raises(ValueError, match="batch name"):
        store.append(make_listings_with_ids(spark, "a"), "../elsewhere")


def test_failed_append_leaves_store_unchanged_and_can_be_retried(spark, store):
    store.replace(make_listings_with_ids(spark, "a"))
    batch_df = make_listings_with_ids(spark, "b", "c")
    with pytest.raises(Exception, match="stopped"):
        store.append(
            batch_df.withColumn(
                "url", when(col("seq") == 2, raise_error("stopped")).cast("string")
            )
        )
    assert collect_column(store.read(), "listing_id") == ["a"]
    store.append(batch_df)
    assert collect_column(store.read(), "listing_id") == ["a", "b", "c"]


def test_read_ignores_parts_without_success_marker(spark, store):
    stored_df = store.replace(make_listings_with_ids(spark, "a"))
    writer_without_marker = stored_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{store.path}/00000002-append-any-cut")
    assert store.read().count() == 1
    assert not store.has_batch("cut")


def test_merge_keeps_earliest_row_per_key(spark, store):
    store.replace(
        raw_listings(
            spark,
            {"listing_id": "a", "price": None},
            {"listing_id": "a"},
            {"listing_id": None},
        )
    )
    batch_df = raw_listings(
        spark,
        {"listing_id": "a"},
        {"listing_id": None},
        *[{"listing_id": "a", "source": None}] * 2,
    )
    assert collect_column(store.merge(batch_df), "batch_seq") == [3]
    stored_rows = [
        (row.listing_id, row.source, row.price)
        for row in store.read().orderBy("seq").collect()
    ]
    assert stored_rows == [
        ("a", "site_a", None),
        (None, "site_a", 50_000.0),
        ("a", None, 50_000.0),
    ]
    assert store.merge(batch_df).collect() == []


def test_merge_rewrites_store_only_if_it_may_contain_duplicates(spark, store):
    store.replace(make_listings_with_ids(spark, "a", "a"))
    store.merge(make_listings_with_ids(spark, "b"))
    store.merge(make_listings_with_ids(spark, "b", "c"))
    store.append(make_listings_with_ids(spark, "c"))
    store.merge(make_listings_with_ids(spark))
    assert [name.split("-")[1] for name in parts(store)] == [
        "full",
        "full",
        "append",
        "append",
        "full",
    ]
    assert collect_column(store.read(), "listing_id") == ["a", "b", "c"]

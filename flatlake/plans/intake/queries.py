"""Queries that ingest a data directory's delivered files and pending batch, using a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.operators.partitioning import spread
from flatlake.plans.intake import checklist, deliveries
from flatlake.schema import LISTING
from flatlake.sources.extracts import export_listings, read_extract_in_order
from flatlake.sources.scratch import scratch_path
from flatlake.sources.store import create_scratch_store
from flatlake.sources.tables import read_table


def _read_delivered_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    files = read_table(spark, data_dir, "listing_files").filter(col("kind") == kind)
    return spread(files.select("file_id", "file_name", "content"))


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered raw files into typed records with positions, quarantining those with too many fields."""
    parsed = deliveries.parse_listing_files(
        _read_delivered_files(spark, data_dir, "raw")
    )
    return deliveries.quarantine_overlong_records(
        parsed, scratch_path(spark, "rejects"), "delivered"
    ).drop("file_name")


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered analysis extracts into typed records, skipping those with too many fields."""
    return deliveries.parse_extract_files(
        _read_delivered_files(spark, data_dir, "extract")
    ).records.drop("file_name", "record_no")


def overlong_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and extract records that have more fields than their header, for manual repair."""
    raw = deliveries.parse_listing_files(_read_delivered_files(spark, data_dir, "raw"))
    return raw.overlong.unionByName(
        deliveries.parse_extract_files(
            _read_delivered_files(spark, data_dir, "extract")
        ).overlong
    )


def delivery_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and total, valid and duplicate record counts for each delivered file."""

    def run_checks(kind: str) -> DataFrame:
        files = read_table(spark, data_dir, "listing_files").filter(col("kind") == kind)
        parsed = deliveries.PARSERS[kind](_read_delivered_files(spark, data_dir, kind))
        return checklist.check_files(
            files.select("file_id", "file_name", "kind"), parsed, "file_id"
        )

    return run_checks("raw").union(run_checks("extract"))


def append_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batch and return all stored rows with their origin, batch position and store position."""
    store = create_scratch_store(spark, data_dir)
    store.append(read_table(spark, data_dir, "new_listings"), "new")
    columns = ["batch", "batch_seq", "seq", *LISTING.names]
    return (
        store.read().select(*columns).toDF("origin", "seq", "store_seq", *LISTING.names)
    )


def upsert_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending batch, keeping the earliest row per listing and site, and return all stored rows."""
    store = create_scratch_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, "new_listings"), "new")
    return (
        store.read()
        .select("batch", "batch_seq", *LISTING.names)
        .toDF("origin", "seq", *LISTING.names)
    )


def export_raw_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw listings for spreadsheets and read them back in order. Empty strings become null."""
    export_dir = export_listings(
        read_table(spark, data_dir, "raw_listings"),
        output_dir or scratch_path(spark, "export"),
    )
    return read_extract_in_order(spark, LISTING, export_dir).withColumnRenamed(
        "seq", "position"
    )

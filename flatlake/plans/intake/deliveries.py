"""Read delivered CSV files of raw listings and analysis extracts."""

import logging

from pyspark.sql import DataFrame

from flatlake.operators.ranking import with_global_position
from flatlake.schema import ANALYSIS_EXTRACT, LISTING
from flatlake.sources.csv_files import CsvRecords, parse_csv_files, read_csv_folder
from flatlake.sources.parts import Parts
from flatlake.sources.store import ListingStore

log = logging.getLogger(__name__)


def parse_listing_files(files: DataFrame) -> CsvRecords:
    """Parse comma-separated files of scraped listings."""
    return parse_csv_files(files, LISTING)


def parse_extract_files(files: DataFrame) -> CsvRecords:
    """Parse analysis extracts, which may be semicolon-delimited if saved from a spreadsheet."""
    return parse_csv_files(files, ANALYSIS_EXTRACT, separators=(";", ","))


# Parser for each kind of delivered file.
PARSERS = {"raw": parse_listing_files, "extract": parse_extract_files}


def quarantine_overlong_records(
    parsed: CsvRecords, rejects_dir: str, batch_name: str
) -> DataFrame:
    """Quarantine records with too many fields and return the valid ones.

    Rejected records are published with their source file as a new version of ``overlong-<batch_name>``.
    """
    materialized = parsed.stored()
    Parts(materialized.rows.sparkSession, f"{rejects_dir}/overlong-{batch_name}").write(
        materialized.overlong
    )
    return materialized.records


def with_file_order_seq(records: DataFrame) -> DataFrame:
    """Add a ``seq`` column that numbers records by file name, then by position in the file."""
    return with_global_position(records, "file_name", "record_no", "seq")


def import_listing_folder(
    input_dir: str, store: ListingStore, rejects_dir: str, batch_name: str
) -> int:
    """Append a directory of listing files to the store and return the imported row count. Idempotent per batch name."""
    if store.has_batch(batch_name):
        log.info("batch %s is stored already", batch_name)
        return 0
    records = quarantine_overlong_records(
        parse_listing_files(read_csv_folder(store.spark, input_dir)),
        rejects_dir,
        batch_name,
    )
    imported_count = store.append(with_file_order_seq(records), batch_name).count()
    log.info("imported %d listings from %s", imported_count, input_dir)
    return imported_count

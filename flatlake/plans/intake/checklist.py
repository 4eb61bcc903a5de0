"""Data quality checks run on delivered CSV files before ingestion."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    size,
    sort_array,
    when,
    zeroifnull,
)

from flatlake.functions.arrays import typed_literal
from flatlake.operators.dedup import fingerprint
from flatlake.plans.intake.deliveries import PARSERS
from flatlake.sources import filesystem
from flatlake.sources.csv_files import FILE_PATTERN, CsvRecords, read_csv_folder

_COUNT_COLUMNS = ("records", "kept_records", "duplicate_records")


def check_files(files: DataFrame, parsed: CsvRecords, order_column: str) -> DataFrame:
    """Add each file's missing and unexpected header columns and its record counts.

    ``kept_records`` excludes records with too many fields. ``duplicate_records`` counts the kept records that match
    an earlier one on all expected columns, with files ordered by the unique ``order_column``. Records are compared
    by fingerprint to avoid shuffling text.
    """
    parsed = parsed.stored()
    counts = parsed.rows.groupBy(col("file")[order_column].alias(order_column)).agg(
        F.max("record_no").alias("records"),
        (F.max("record_no") - count("record")).alias("kept_records"),
    )
    deduplicated_counts = (
        parsed.records.groupBy(*fingerprint(parsed.schema.names))
        .agg(F.min(order_column).alias(order_column))
        .groupBy(order_column)
        .agg(count("*").alias("originals"))
    )
    header = coalesce("header", array())
    expected = typed_literal(parsed.schema.names, "array<string>")
    return (
        files.join(parsed.headers.select(order_column, "header"), order_column, "left")
        .join(counts, order_column, "left")
        .join(deduplicated_counts, order_column, "left")
        .withColumn("duplicate_records", col("kept_records") - zeroifnull("originals"))
        .select(
            *files.columns,
            size(header).alias("header_columns"),
            _format_names(array_except(expected, header)).alias("missing_columns"),
            _format_names(array_except(header, expected)).alias("unknown_columns"),
            *(zeroifnull(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def check_folder(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Check a directory of ``raw`` or ``extract`` files, including empty ones, and sort the results by file name."""
    file_names = [
        path.rpartition("/")[2]
        for path in filesystem.find(spark, input_dir, FILE_PATTERN)
    ]
    files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    return check_files(
        files, PARSERS[kind](read_csv_folder(spark, input_dir)), "file_name"
    ).orderBy("file_name")


def _format_names(names: Column) -> Column:
    return when(size(names) > 0, array_join(sort_array(names), ", "))

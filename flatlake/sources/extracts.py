"""Read and write the cleaned CSV extracts for analysts and the warehouse, and the spreadsheet export.

Empty strings and nulls are both read back as null. All other values round-trip exactly.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from flatlake.operators.ranking import with_global_position
from flatlake.schema import LISTING
from flatlake.sources.csv_files import BYTE_ORDER_MARK
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import materialize

# Subfolder of the output folder that holds the export versions.
EXPORT_NAME = "raw_listings"

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so the file size determines the input size of each read task.
_RECORDS_PER_FILE = 250_000


def write_extract(listings_df: DataFrame, schema: StructType, path: str) -> None:
    """Write the schema's columns to a new folder of CSV files with headers. Fails if the path already exists."""
    _csv_writer(listings_df.select(*schema.names)).csv(path)


def export_listings(raw_df: DataFrame, output_dir: str) -> str:
    """Publish the raw listings, ordered by ``seq``, as a new export version and return its folder.

    Each file starts with a byte-order mark so that spreadsheet applications decode Cyrillic correctly.
    """
    first_column, *other_columns = LISTING.names
    export_df = raw_df.orderBy("seq").select(
        col(first_column).alias(BYTE_ORDER_MARK + first_column), *other_columns
    )
    with Parts(raw_df.sparkSession, f"{output_dir}/{EXPORT_NAME}").adding() as folder:
        _csv_writer(export_df).mode("append").csv(folder)
    return folder


def read_extract(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read an extract or export, failing on a header mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return reader.csv(path, mode="FAILFAST")


def read_extract_in_order(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read an extract and add ``seq``, a global row number ordered by file name and then position in the file."""
    records_df = read_extract(spark, schema, path).withColumns(
        {"_file": col("_metadata.file_path"), "_record": monotonically_increasing_id()}
    )
    return with_global_position(
        materialize(records_df, "csv-records"), "_file", "_record", "seq"
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS)

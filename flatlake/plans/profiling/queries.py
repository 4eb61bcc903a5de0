"""Preview, profiling and audit queries over the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.operators.dedup import repeated_rows
from flatlake.operators.partitioning import spread
from flatlake.operators.ranking import get_first_rows, sample_rows
from flatlake.plans.profiling import audits, cleaned, columns, dictionary, spellings
from flatlake.schema import LISTING
from flatlake.sources.scratch import scratch_path
from flatlake.sources.tables import read_table, read_vocabulary

CATEGORICAL_COLUMNS = (
    "seller_type",
    "housing_type",
    "region",
    "district",
    "rooms",
    "floor",
    "total_floors",
    "building_type",
    "layout",
    "bathroom",
    "furnished",
    "renovation",
    "commission",
    "amenities",
    "nearby",
)
NUMERIC_COLUMNS = (
    "rooms",
    "living_area_m2",
    "kitchen_area_m2",
    "total_area_m2",
    "floor",
    "total_floors",
    "build_year",
    "ceiling_height",
)


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def first_listings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw listings in ingestion order."""
    return get_first_rows(_read_raw_listings(spark, data_dir), "seq", count)


def sample_listings(
    spark: SparkSession, data_dir: str, count: int = 7, seed: int = 0
) -> DataFrame:
    """Return a random sample of cleaned listings for a spot check."""
    listings = read_table(spark, data_dir, "listing_extract").select(
        "seq",
        "listing_id",
        "listing_type",
        "region",
        "district",
        "rooms",
        "total_area_m2",
        "price_usd",
        "url",
    )
    return sample_rows(listings, "seq", count, seed)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage of every listing column."""
    return columns.null_counts(_read_raw_listings(spark, data_dir), LISTING.names)


def null_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage of every listing column per region and per housing type."""
    return columns.null_counts_by_group(
        _read_raw_listings(spark, data_dir), LISTING.names, ["region", "housing_type"]
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical column by frequency."""
    return columns.ranked_value_counts(
        _read_raw_listings(spark, data_dir), CATEGORICAL_COLUMNS
    )


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts for ``listing_id`` and each categorical column."""
    return columns.distinct_counts(
        _read_raw_listings(spark, data_dir), ["listing_id", *CATEGORICAL_COLUMNS]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every listing column. Cheap enough to run on a store of any size."""
    return columns.estimated_distinct_counts(
        _read_raw_listings(spark, data_dir), LISTING.names
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the numeric columns."""
    return columns.describe(_read_raw_listings(spark, data_dir), NUMERIC_COLUMNS)


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of price, area and floor."""
    return audits.log_scale_histograms(_read_raw_listings(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and rows that repeat a listing id."""
    return audits.count_duplicates(_read_raw_listings(spark, data_dir))


def repeated_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicated listing id, numbered in ingestion order within each id."""
    detail_columns = ["source", "price", "currency", "date_scraped", "url"]
    duplicates = repeated_rows(
        _read_raw_listings(spark, data_dir).select(
            "seq", "listing_id", *detail_columns
        ),
        ["listing_id"],
    )
    return duplicates.select("seq", "listing_id", "copies", "copy_no", *detail_columns)


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings that match both sale and rent keywords, or neither."""
    return audits.count_ambiguous_keywords(
        spread(_read_raw_listings(spark, data_dir)), read_vocabulary(spark, data_dir)
    )


def check_data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data dictionary violations per column, and write all violations out for review."""
    return dictionary.check_against_dictionary(
        _read_raw_listings(spark, data_dir),
        output_dir or scratch_path(spark, "dictionary"),
    )


def cleaned_listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize area, floor, build year, age and ceiling height after full cleaning, with area and floor histograms."""
    return cleaned.profile_cleaned(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def suspect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a missing or ambiguous price, a large area or a very high floor."""
    return audits.find_suspect_listings(_read_raw_listings(spark, data_dir))


def missingness_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of listings with and without each sparse physical attribute."""
    return audits.prices_by_missingness(_read_raw_listings(spark, data_dir))


def currency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, median and max USD price per raw currency value."""
    return audits.prices_by_currency(_read_raw_listings(spark, data_dir))


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw category values that standardization maps to null."""
    return spellings.find_unmapped_categories(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def standard_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct raw spellings per standardized category."""
    return spellings.count_standard_categories(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct raw spellings per standardized district name."""
    return spellings.count_standard_districts(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )

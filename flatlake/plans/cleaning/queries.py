"""Queries that run the cleaning jobs and their individual steps on the raw listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlake.operators.dedup import keep_first_with_count
from flatlake.operators.partitioning import spread
from flatlake.plans.cleaning import (
    basic,
    features,
    full,
    funnel,
    labels,
    prices,
    sizes,
    tags,
)
from flatlake.plans.market import regions
from flatlake.schema import (
    AMENITY_FLAGS,
    ANALYSIS_EXTRACT,
    CATEGORY_COLUMNS,
    DATABASE_EXTRACT,
    NEARBY_FLAGS,
    SPARSE_COLUMNS,
)
from flatlake.sources.extracts import read_extract
from flatlake.sources.scratch import scratch_path
from flatlake.sources.tables import read_table, read_vocabulary


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def raw_to_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full cleaning to the raw rows and return the ten regions with the most flats for sale."""
    columns = ["listing_id", "listing_type", "region", "price_usd"]
    valid_df = full.select_retained_rows(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir), columns
    )
    return regions.rank_regions_by_listing_count(valid_df)


def clean_listings_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the basic cleaning job and return its listings. The report is written to scratch space by default."""
    output_dir = output_dir or scratch_path(spark, "basic-cleaning")
    return basic.run_basic_cleaning(
        _read_raw_listings(spark, data_dir),
        read_vocabulary(spark, data_dir),
        output_dir,
    ).listings


def clean_listings_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning job and return its listings. Output files are written to scratch space by default."""
    output_dir = output_dir or scratch_path(spark, "extracts")
    return full.run_full_cleaning(
        _read_raw_listings(spark, data_dir),
        read_vocabulary(spark, data_dir),
        output_dir,
    ).listings


def analysis_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis extract after a CSV round trip, which turns empty strings into nulls."""
    output_dir = scratch_path(spark, "extracts")
    clean_listings_full(spark, data_dir, output_dir)
    return read_extract(
        spark,
        ANALYSIS_EXTRACT,
        full.get_latest_extract_path(spark, output_dir, full.ANALYSIS_CSV),
    )


def database_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database extract after a CSV round trip: multi-line descriptions intact, empty strings as null."""
    output_dir = scratch_path(spark, "extracts")
    clean_listings_full(spark, data_dir, output_dir)
    return read_extract(
        spark,
        DATABASE_EXTRACT,
        full.get_latest_extract_path(spark, output_dir, full.DATABASE_CSV),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each step of the full cleaning job."""
    return funnel.compute_funnel(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    ).steps


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by listing ID, returning the first stored row and the row count for each ID."""
    return keep_first_with_count(_read_raw_listings(spark, data_dir), ["listing_id"])


def prices_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced listings with their price in USD."""
    return prices.filter_priced(_read_raw_listings(spark, data_dir)).select(
        "seq", "listing_id", "price", "currency", "price_usd"
    )


def classify_sale_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each priced listing as a sale or a rental, and include its keyword scores."""
    classified_df = prices.classify_listing_type(
        spread(_read_raw_listings(spark, data_dir)), read_vocabulary(spark, data_dir)
    )
    return classified_df.select(
        "seq", "listing_id", "price_usd", "rent_score", "sale_score", "listing_type"
    )


def price_per_area_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per square metre of the listings that pass the price checks."""
    valid_df = prices.filter_valid_prices(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return valid_df.select(
        "seq",
        "listing_id",
        "listing_type",
        "price_usd",
        "total_area_m2",
        "price_per_sqr",
    )


def filter_implausible_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that pass the size checks, with the area quartiles and the limit derived from them."""
    raw = _read_raw_listings(spark, data_dir)
    area_limit = sizes.compute_area_limit(raw)
    stat_cols = (
        lit(value).cast("double").alias(f"area_{name}")
        for name, value in area_limit._asdict().items()
    )
    return sizes.filter_valid_sizes(raw, area_limit).select(
        "seq", "listing_id", *sizes.SIZE_COLUMNS, *stat_cols
    )


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the five free-text category columns to standard English values."""
    standardized_df = labels.with_standard_categories(
        _read_raw_listings(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return standardized_df.select("seq", *CATEGORY_COLUMNS)


def normalize_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw district and its canonical Latin spelling."""
    districts_df = _read_raw_listings(spark, data_dir).select(
        "seq", col("district").alias("raw_district"), "district"
    )
    return labels.with_standard_district(districts_df, read_vocabulary(spark, data_dir))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building age, metro mention flag, floor ratio and days since posting for each row."""
    features_df = features.with_features(_read_raw_listings(spark, data_dir))
    return features_df.select(
        "seq",
        "build_year",
        "age",
        "near_metro_mentioned",
        "floor_ratio",
        "days_since_posted",
    )


def tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predefined amenity and nearby flags for each row."""
    return tags.with_tag_flags(_read_raw_listings(spark, data_dir)).select(
        "seq", *AMENITY_FLAGS, *NEARBY_FLAGS
    )


def tag_flags_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with a flag for every tag in the data to scratch space, and list its columns."""
    return tags.write_wide_tag_table(
        _read_raw_listings(spark, data_dir), scratch_path(spark, "wide-tags")
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse and categorical columns with nulls imputed."""
    missing_flags = (f"{name}_missing" for name in SPARSE_COLUMNS)
    return features.impute_nulls(_read_raw_listings(spark, data_dir)).select(
        "seq", *SPARSE_COLUMNS, *missing_flags, *CATEGORY_COLUMNS
    )

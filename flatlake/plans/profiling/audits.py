"""Audits that detect duplicates and anomalies in raw listings and check the cleaning rules against the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    log10,
    try_divide,
    zeroifnull,
)

from flatlake.functions.arrays import typed_literal
from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import fingerprint
from flatlake.operators.histogram import histogram
from flatlake.operators.quantiles import quantiles
from flatlake.operators.reshape import to_long
from flatlake.plans.cleaning.prices import (
    classify_listing_type,
    filter_priced,
    price_usd,
)
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.schema import LISTING, LISTING_KEY, SPARSE_COLUMNS

_LOG_BINS = {"price_usd": 100, "total_area_m2": 100, "floor": 17}


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicates and repeated listing ids."""
    counts_by_id = (
        raw.groupBy(*LISTING_KEY, *fingerprint(LISTING.names))
        .agg(count("*").alias("rows"))
        .groupBy(*LISTING_KEY)
        .agg(F.sum("rows").alias("rows"), count("*").alias("versions"))
        .groupBy("listing_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("versions"),
            count("*").alias("sources"),
        )
    )
    total_rows, distinct_rows, distinct_id_sources = (
        zeroifnull(F.sum(name)) for name in ("rows", "versions", "sources")
    )
    return counts_by_id.agg(
        total_rows.alias("total_rows"),
        distinct_rows.alias("distinct_rows"),
        (total_rows - distinct_rows).alias("copied_rows"),
        count("*").alias("distinct_ids"),
        (distinct_rows - count("*")).alias("repeated_id_rows"),
        distinct_id_sources.alias("distinct_id_sources"),
    )


def count_ambiguous_keywords(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count listings with both sale and rent keywords, and those with neither, per listing type."""
    has_rent_keyword = col("rent_score") > 0
    has_sale_keyword = col("sale_score") > 0
    return (
        classify_listing_type(raw, vocabulary, rules)
        .groupBy("listing_type")
        .agg(
            count("*").alias("listings"),
            count_if(has_rent_keyword & has_sale_keyword).alias("both_keywords"),
            count_if(~has_rent_keyword & ~has_sale_keyword).alias("no_keywords"),
        )
    )


def find_suspect_listings(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Flag listings for manual review, returning one row per listing and ``reason``."""
    price = col("price_usd")
    reasons = {
        "no_price": isnull("price"),
        "price_3000_30000": (price > 3_000) & (price < 30_000),
        "price_3000_5000": (price > 3_000) & (price < 5_000),
        "area_over_125": col("total_area_m2") > 125,
        "floor_over_30": col("floor") > 30,
    }
    output_columns = [
        "listing_id",
        "price_usd",
        "total_area_m2",
        "rooms",
        "floor",
        "total_floors",
        "url",
        "description",
    ]
    listings = raw.withColumn("price_usd", price_usd(rules))
    check_results = to_long(
        listings, ["seq", *output_columns], reasons, "boolean", "reason", "applies"
    )
    return check_results.filter("applies").select("seq", "reason", *output_columns)


def prices_by_missingness(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare prices by whether each sparse column is null. A difference indicates non-random missingness."""
    group_keys = ["column_name", "is_missing"]
    null_flags = {name: isnull(name) for name in SPARSE_COLUMNS}
    unpivoted = to_long(
        filter_priced(raw, rules), ["price_usd"], null_flags, "boolean", *group_keys
    )
    price_stats = quantiles(
        unpivoted,
        group_keys,
        "price_usd",
        {"median_price_usd": 0.5},
        sums=["price_usd"],
    )
    mean_price = try_divide("price_usd", "row_count").alias("mean_price_usd")
    return price_stats.select(
        *group_keys, col("row_count").alias("listings"), mean_price, "median_price_usd"
    )


def prices_by_currency(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize USD prices per raw currency value to reveal currencies that need their own exchange rate."""
    priced_listings = filter_priced(raw, rules)
    price_stats = quantiles(
        priced_listings,
        ["currency"],
        "price_usd",
        {"min_price_usd": 0.0, "median_price_usd": 0.5, "max_price_usd": 1.0},
    )
    return price_stats.withColumnRenamed("row_count", "listings")


def log_scale_histograms(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute log10(value + 1) histograms of price, area and floor. Rents and sales form two peaks on this scale."""
    return compute_log_histograms(
        raw.withColumn("price_usd", price_usd(rules)), list(_LOG_BINS)
    )


def compute_log_histograms(listings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute log10(value + 1) histograms for a subset of the measures in ``_LOG_BINS``."""
    values = to_long(listings, [], measures, "double", "measure")
    log_values = values.filter(col("value") > -1).withColumn(
        "value", log10(col("value") + 1)
    )
    num_bins = typed_literal(_LOG_BINS, "map<string,int>")[col("measure")]
    return histogram(log_values, ["measure"], "value", num_bins).withColumnRenamed(
        "row_count", "listings"
    )

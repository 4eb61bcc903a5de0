"""Listing counts and price statistics by region and district.

Listings with a null in the location being grouped by are excluded. Ranking ties are broken by name, ascending.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    when,
    zeroifnull,
)

from flatlake.functions.listings import amenity_count, is_sale
from flatlake.functions.numbers import percent
from flatlake.operators.quantiles import QUARTILES, quantiles
from flatlake.operators.ranking import get_top_ranked
from flatlake.operators.reshape import to_long
from flatlake.plans.market.figures import (
    PRICE_PER_AREA,
    Series,
    compute_listing_counts,
    compute_sale_stats,
)
from flatlake.schema import AMENITY_FLAGS, AMENITY_TAGS
from flatlake.sources.scratch import materialize

CAPITAL_REGION = "Capital Region"

_REGION_PRICES = Series("region")
_REGION_AREA_PRICES = Series("region", PRICE_PER_AREA)
_DISTRICT_AREA_PRICES = Series("district", PRICE_PER_AREA)
SERIES = (_REGION_PRICES, _REGION_AREA_PRICES, _DISTRICT_AREA_PRICES)


def rank_regions_by_listing_count(
    extract: DataFrame, top_n: int = 10, shared: DataFrame | None = None
) -> DataFrame:
    """Return the ``top_n`` regions by sale listing count, with their median prices."""
    ranked = get_top_ranked(
        compute_sale_stats(extract, [_REGION_PRICES], shared),
        [desc("identified"), "value"],
        top_n,
    )
    return ranked.select("value", "rank", "identified", "median").toDF(
        "region", "rank", "listings", "median_price_usd"
    )


def rank_districts_by_price(
    extract: DataFrame,
    top_n: int = 5,
    expensive_count_threshold: int = 20,
    cheap_count_threshold: int = 30,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return the most and least expensive districts by median price per square metre.

    A district is ranked only if its listing count exceeds the corresponding threshold.
    """
    is_expensive = col("side") == "expensive"
    median = col("median")
    rank_window = Window.partitionBy("side").orderBy(
        when(is_expensive, -median).otherwise(median), "value"
    )
    return (
        compute_sale_stats(extract, [_DISTRICT_AREA_PRICES], shared)
        .withColumn("side", explode(lit(["expensive", "cheap"])))
        .filter(
            col("measured")
            > when(is_expensive, expensive_count_threshold).otherwise(
                cheap_count_threshold
            )
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("side", "value", "rank", "measured", median)
        .toDF("side", "district", "rank", "listings", "median_price_per_sqr")
    )


def compare_regions_to_median(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compare each region's median price per square metre with the median of all regional medians."""
    stats = compute_sale_stats(extract, [_REGION_AREA_PRICES], shared)
    region_medians = materialize(
        stats.select("value", "median").toDF("region", "median_price_per_sqr"),
        "region-medians",
    )
    median_of_medians = (
        quantiles(region_medians, [], "median_price_per_sqr", {"middle": 0.5})
        .select("middle")
        .scalar()
    )
    return region_medians.select(
        "region", "median_price_per_sqr", median_of_medians.alias("mid_of_medians")
    ).withColumn("at_or_above", col("median_price_per_sqr") >= col("mid_of_medians"))


def sale_and_rent_shares(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute the sale and rental percentages per region; both are null for a region with no sale listings."""
    region_counts = (
        compute_listing_counts(extract, _REGION_PRICES, shared)
        .groupBy(col("value").alias("region"))
        .agg(
            F.sum("identified").alias("listings"),
            F.sum(when(is_sale(), col("identified")).otherwise(0)).alias(
                "sale_listings"
            ),
            bool_or(is_sale()).alias("has_sales"),
        )
    )
    sale_pct = when(col("has_sales"), percent("sale_listings", "listings", 2))
    return region_counts.select(
        "region",
        "listings",
        "sale_listings",
        sale_pct.alias("sale_pct"),
        (100 - sale_pct).alias("rent_pct"),
    )


def count_amenity_mentions(
    extract: DataFrame, region: str = CAPITAL_REGION
) -> DataFrame:
    """Count the sale listings in ``region`` with each amenity, and compare with the mean count across amenities."""
    in_region = col("region") == region
    totals = extract.filter(is_sale()).agg(
        count("*").alias("all_sale_rows"),
        *(
            zeroifnull(F.sum(when(in_region, col(flag)))).alias(flag)
            for flag in AMENITY_FLAGS
        ),
    )
    totals = totals.withColumn("mean_listings", amenity_count() / len(AMENITY_FLAGS))
    columns_by_tag = {tag: col(flag) for tag, flag in zip(AMENITY_TAGS, AMENITY_FLAGS)}
    return to_long(
        totals,
        ["mean_listings", "all_sale_rows"],
        columns_by_tag,
        "long",
        "amenity",
        "listings",
    ).select(
        "amenity",
        "listings",
        "mean_listings",
        (col("listings") >= col("mean_listings")).alias("at_or_above"),
        "all_sale_rows",
    )


def rank_districts_by_commission(
    extract: DataFrame, region: str = CAPITAL_REGION, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` districts in ``region`` by number of sale listings that charge a commission."""
    district_stats = (
        extract.filter(is_sale() & (col("region") == region) & isnotnull("district"))
        .groupBy("district")
        .agg(
            count("*").alias("total_listings"),
            zeroifnull(F.sum("commission")).alias("commission_count"),
            (avg("commission") * 100).alias("commission_rate"),
        )
    )
    ranked = get_top_ranked(
        district_stats, [desc("commission_count"), "district"], top_n
    )
    return ranked.select(
        "district", "rank", "total_listings", "commission_count", "commission_rate"
    )


def estimate_district_quartiles(extract: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate price quartiles by district and listing type in a single pass, using a bounded-size sketch.

    Each estimate is an actual price from the group, with a relative rank error of about ``1 / accuracy``.
    """
    keys = ["region", "district", "listing_type"]
    estimates = percentile_approx("price_usd", list(QUARTILES.values()), accuracy)
    return (
        extract.filter(isnotnull("region") & isnotnull("district"))
        .groupBy(*keys)
        .agg(count("*").alias("listings"), estimates.alias("estimates"))
        .select(
            *keys,
            "listings",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
    )

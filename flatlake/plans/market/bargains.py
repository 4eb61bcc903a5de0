"""Value-for-money analysis of flats for sale."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import atan, avg, col, isnotnull, struct

from flatlake.functions.listings import (
    TOP_RENOVATION_LEVEL,
    amenity_count,
    is_sale,
    nearby_count,
    renovation_level,
)
from flatlake.functions.numbers import signed_log
from flatlake.operators.joins import lookup
from flatlake.operators.quantiles import medians, quantiles
from flatlake.operators.ranking import with_row_number
from flatlake.schema import AMENITY_FLAGS, NEARBY_FLAGS
from flatlake.session import run_concurrently
from flatlake.sources.scratch import materialize

# Weights of the score components; they sum to 100.
_PRICE_WEIGHT = 45
_AMENITY_WEIGHT = 20
_RENOVATION_WEIGHT = 20
_NEARBY_WEIGHT = 15

_LOCATION_KEY = ["region", "district"]


def flag_good_value_districts(extract: DataFrame) -> DataFrame:
    """Aggregate by district and flag those with a lower median price per m² and more amenities than the market."""
    sales = _filter_sales_with_location(extract)

    def summarize(keys: list[str]) -> DataFrame:
        stats = quantiles(
            sales,
            keys,
            "price_per_sqr",
            {"median_price_per_sqr": 0.5},
            sums=["amenity_count"],
        )
        return stats.select(
            *keys,
            col("row_count").alias("listings"),
            "median_price_per_sqr",
            (col("amenity_count") / col("row_count")).alias("mean_amenities"),
        )

    overall_stats, district_stats = run_concurrently(
        extract.sparkSession, lambda: summarize([]), lambda: summarize(_LOCATION_KEY)
    )
    market = overall_stats.select(
        struct("median_price_per_sqr", "mean_amenities")
    ).scalar()
    is_cheaper = col("median_price_per_sqr") < col("market.median_price_per_sqr")
    has_more_amenities = col("mean_amenities") > col("market.mean_amenities")
    return (
        district_stats.withColumn("market", market)
        .withColumn("good_value", is_cheaper & has_more_amenities)
        .drop("market")
    )


def find_undervalued_flats(extract: DataFrame) -> DataFrame:
    """Find flats at the top renovation level that are priced below their district's median per m².

    Area and amenity count must both be at least the district median.
    """
    sales = _filter_sales_with_location(extract)
    measures = {
        "peer_price_per_sqr": "price_per_sqr",
        "peer_area": "total_area_m2",
        "peer_amenities": "amenity_count",
    }
    district_medians = materialize(
        medians(sales, _LOCATION_KEY, measures), "district-medians"
    )
    return (
        lookup(
            sales.filter(renovation_level() == TOP_RENOVATION_LEVEL),
            district_medians,
            _LOCATION_KEY,
            row_key=["seq"],
        )
        .filter(col("price_per_sqr") < col("peer_price_per_sqr"))
        .filter(col("total_area_m2") >= col("peer_area"))
        .filter(col("amenity_count") >= col("peer_amenities"))
        .select(
            "seq",
            "listing_id",
            *_LOCATION_KEY,
            "total_area_m2",
            "renovation",
            "amenity_count",
            "price_per_sqr",
            "peer_price_per_sqr",
        )
    )


def score_flats(extract: DataFrame) -> DataFrame:
    """Score every flat for sale from 0 to 100, where higher means better value.

    A flat at the market's mean log price per m² gets half of the price weight. The arctangent curve is
    bounded and strictly monotonic, so a cheaper flat always scores higher and a mistyped price
    can't distort the scale.
    """
    sales = extract.filter(is_sale() & isnotnull("price_per_sqr"))
    log_price = signed_log(col("price_per_sqr"))
    mean_log_price = sales.agg(avg(log_price)).scalar()
    price_score = 0.5 - atan(2 * (log_price - mean_log_price)) / math.pi
    score = (
        _PRICE_WEIGHT * price_score
        + _AMENITY_WEIGHT * col("amenity_count") / len(AMENITY_FLAGS)
        + _RENOVATION_WEIGHT * col("renovation_level") / TOP_RENOVATION_LEVEL
        + _NEARBY_WEIGHT * col("nearby_count") / len(NEARBY_FLAGS)
    )
    return sales.select(
        "seq",
        "listing_id",
        "price_per_sqr",
        amenity_count().alias("amenity_count"),
        nearby_count().alias("nearby_count"),
        renovation_level().alias("renovation_level"),
    ).withColumn("score", score)


def rank_buildings_by_region(extract: DataFrame) -> DataFrame:
    """Rank each combination of building type and region by ascending median price per m²."""
    keys = ["building_type", "region"]
    sales = extract.filter(
        is_sale()
        & isnotnull("building_type")
        & isnotnull("region")
        & isnotnull("price_per_sqr")
    )
    median_prices = quantiles(
        sales, keys, "price_per_sqr", {"median_price_per_sqr": 0.5}
    )
    return with_row_number(
        median_prices, ["median_price_per_sqr", *keys], "rank"
    ).select(
        *keys,
        col("row_count").alias("listings"),
        "median_price_per_sqr",
        col("rank").cast("int"),
    )


def _filter_sales_with_location(extract: DataFrame) -> DataFrame:
    has_required_fields = (
        isnotnull("region") & isnotnull("district") & isnotnull("price_per_sqr")
    )
    return extract.filter(is_sale() & has_required_fields).withColumn(
        "amenity_count", amenity_count()
    )

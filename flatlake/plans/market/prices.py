"""Price distributions and price statistics by flat feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from flatlake.functions.listings import RENT, SALE, is_sale
from flatlake.functions.numbers import percent
from flatlake.operators.histogram import histogram
from flatlake.plans.market.figures import (
    PRICE_PER_AREA,
    MAX_FLOOR,
    Series,
    explode_measurements,
    number,
    price_figures,
    compute_sale_stats,
)
from flatlake.sources.scratch import materialize

COMMON_ROOM_COUNTS = (1, 2, 3)

_OVERALL = Series("all", extremes=True)
_BY_NEGOTIABILITY = Series("negotiable", extremes=True)
_BY_ROOMS = Series("rooms", box=True)
_BY_AMENITY_COUNT = Series("amenity_count", box=True)
_BY_SELLER = Series("seller_type", box=True)
_NEAR_METRO = Series("rooms_near_metro")
_ELSEWHERE = Series("rooms_elsewhere")
_BY_FLOOR = Series("floor", PRICE_PER_AREA), Series("floor_class", PRICE_PER_AREA)

# Compare renovation on price per square metre, because well-renovated flats also tend to be larger.
_BY_FEATURE = (
    Series("building_type", box=True),
    Series("furnished", box=True),
    Series("renovation", PRICE_PER_AREA, box=True),
)

HISTOGRAM_SERIES = (_OVERALL, _BY_NEGOTIABILITY)
SERIES = (
    *HISTOGRAM_SERIES,
    _BY_ROOMS,
    _BY_AMENITY_COUNT,
    _BY_SELLER,
    _NEAR_METRO,
    _ELSEWHERE,
    *_BY_FLOOR,
    *_BY_FEATURE,
)

_BOX_COLUMNS = ("q1", "median", "q3", "whisker_low", "whisker_high")
_BIN_COLUMNS = ("bin", "bin_low", "bin_high", "listings")
_BINS = 50


def price_histograms(
    extract: DataFrame,
    series: Sequence[Series],
    bins: int = _BINS,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Compute the sale price histogram, mean and median for each dimension value of each series."""
    keys = ["dimension", "value"]
    stats = materialize(compute_sale_stats(extract, series, shared), "price-figures")
    bin_counts = histogram(
        explode_measurements(extract.filter(is_sale()), series),
        keys,
        "total",
        bins,
        extremes=stats,
    )
    mean = try_divide("total", "measured").alias("mean_price_usd")
    summary_stats = stats.select(*keys, mean, col("median").alias("median_price_usd"))
    return bin_counts.withColumnRenamed("row_count", "listings").join(
        summary_stats, keys
    )


def price_distribution(
    extract: DataFrame, bins: int = _BINS, histograms: DataFrame | None = None
) -> DataFrame:
    """Return the sale price histogram with both the mean and the median, since luxury flats skew the mean."""
    return _get_histogram_bins(extract, _OVERALL, bins, histograms).select(
        *_BIN_COLUMNS, "mean_price_usd", "median_price_usd"
    )


def price_distribution_by_negotiability(
    extract: DataFrame, bins: int = _BINS, histograms: DataFrame | None = None
) -> DataFrame:
    """Return the sale price histogram and median separately for negotiable and fixed-price listings."""
    bin_counts = _get_histogram_bins(
        extract, _BY_NEGOTIABILITY, bins, histograms
    ).filter(number().isin(0, 1))
    return bin_counts.select(
        number().alias("negotiable"), *_BIN_COLUMNS, "median_price_usd"
    )


def filter_luxury_flats(
    extract: DataFrame, threshold_usd: float = 500_000
) -> DataFrame:
    """Return sale listings priced above ``threshold_usd``."""
    return extract.filter(is_sale() & (col("price_usd") > threshold_usd)).select(
        "seq",
        "listing_id",
        "region",
        "district",
        "rooms",
        "total_area_m2",
        "price_usd",
        "price_per_sqr",
        "renovation",
        "url",
    )


def box_stats_by_rooms(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute sale price box plot statistics for common room counts, with the change in median per extra room."""
    box_stats = _measured(extract, [_BY_ROOMS], shared).filter(
        number().isin(*COMMON_ROOM_COUNTS)
    )
    # An unpartitioned window is safe here: there is only one row per common room count.
    prev_room_count_window = Window.orderBy("rooms").rangeBetween(-1, -1)
    median_delta = col("median") - F.max("median").over(prev_room_count_window)
    return box_stats.select(
        number().alias("rooms"), "listings", *_BOX_COLUMNS
    ).withColumn("median_step", median_delta)


def box_stats_by_feature(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute sale price box plot statistics by building type, furnishing and renovation (per square metre)."""
    box_stats = _measured(extract, _BY_FEATURE, shared)
    return box_stats.select(
        col("dimension").alias("feature"), "value", "listings", *_BOX_COLUMNS
    )


def box_stats_by_amenity_count(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute sale price box plot statistics by amenity count, for listings with at least one amenity."""
    box_stats = _measured(extract, [_BY_AMENITY_COUNT], shared).filter(number() > 0)
    return box_stats.select(number().alias("amenity_count"), "listings", *_BOX_COLUMNS)


def box_stats_by_seller(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute the share of sale listings and the price box plot statistics for each seller type."""
    box_stats = compute_sale_stats(extract, [_BY_SELLER], shared).withColumnRenamed(
        "identified", "listings"
    )
    share = percent("listings", box_stats.agg(F.sum("row_count")).scalar(), 1).alias(
        "share_pct"
    )
    return box_stats.select(
        col("value").alias("seller_type"), share, "listings", *_BOX_COLUMNS
    )


def compute_metro_premiums(
    extract: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Compute the median price premium of listings that mention the metro, by listing type and room count."""
    is_near_metro = col("dimension") == _NEAR_METRO.dimension
    return (
        price_figures(extract, [_NEAR_METRO, _ELSEWHERE], shared)
        .filter(
            col("listing_type").isin(SALE, RENT) & number().isin(*COMMON_ROOM_COUNTS)
        )
        .groupBy("listing_type", number().alias("rooms"))
        .agg(
            zeroifnull(F.sum(when(is_near_metro, col("row_count")))).alias(
                "metro_listings"
            ),
            zeroifnull(F.sum(when(~is_near_metro, col("row_count")))).alias(
                "other_listings"
            ),
            F.max(when(is_near_metro, col("median"))).alias("metro_median_usd"),
            F.max(when(~is_near_metro, col("median"))).alias("other_median_usd"),
        )
        .withColumn("premium_usd", col("metro_median_usd") - col("other_median_usd"))
    )


def medians_by_floor(extract: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Compute the median price per square metre by floor and by floor class (first, middle, last)."""
    return (
        _measured(extract, _BY_FLOOR, shared)
        .filter((col("dimension") != "floor") | number().between(1, MAX_FLOOR))
        .select("dimension", "value", "listings", "median")
        .toDF("breakdown", "value", "listings", "median_price_per_sqr")
    )


def _measured(
    extract: DataFrame, series: Sequence[Series], shared: DataFrame | None
) -> DataFrame:
    """Return sale statistics for groups with any non-null measure, with the non-null count as ``listings``."""
    return (
        compute_sale_stats(extract, series, shared)
        .filter(col("measured") > 0)
        .withColumnRenamed("measured", "listings")
    )


def _get_histogram_bins(
    extract: DataFrame, series: Series, bins: int, histograms: DataFrame | None
) -> DataFrame:
    if histograms is None:
        return price_histograms(extract, [series], bins)
    return histograms.filter(col("dimension") == series.dimension)

"""Entry points for the market queries, which run on the cleaned extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.plans.market import bargains, prices, regions, report, stock
from flatlake.sources.scratch import scratch_path
from flatlake.sources.tables import read_table


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_extract")


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report to scratch space and return its overview of median prices."""
    return report.write_market_report(
        _read_extract(spark, data_dir), scratch_path(spark, "market-report")
    )


def region_count_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with the most sale listings and their median prices."""
    return regions.rank_regions_by_listing_count(_read_extract(spark, data_dir))


def district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least expensive districts by median price per square metre."""
    return regions.rank_districts_by_price(_read_extract(spark, data_dir))


def region_price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regions whose median price per square metre is at or above the median of regional medians."""
    return regions.compare_regions_to_median(_read_extract(spark, data_dir))


def sale_rent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of sale and rental listings in each region."""
    return regions.sale_and_rent_shares(_read_extract(spark, data_dir))


def amenity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale listings in the capital region that mention each amenity."""
    return regions.count_amenity_mentions(_read_extract(spark, data_dir))


def commission_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capital region's districts with the most sale listings that charge a commission."""
    return regions.rank_districts_by_commission(_read_extract(spark, data_dir))


def approx_district_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles by district and listing type."""
    return regions.estimate_district_quartiles(_read_extract(spark, data_dir))


def sale_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price histogram with the mean and median price."""
    return prices.price_distribution(_read_extract(spark, data_dir))


def negotiable_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale price histograms for negotiable and fixed-price listings."""
    return prices.price_distribution_by_negotiability(_read_extract(spark, data_dir))


def luxury_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale listings priced above USD 500,000."""
    return prices.filter_luxury_flats(_read_extract(spark, data_dir))


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale price box plot statistics for one to three rooms, with the change in median per extra room."""
    return prices.box_stats_by_rooms(_read_extract(spark, data_dir))


def price_boxes_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale price box plot statistics by building type, renovation and furnishing."""
    return prices.box_stats_by_feature(_read_extract(spark, data_dir))


def price_by_amenity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale price box plot statistics by amenity count."""
    return prices.box_stats_by_amenity_count(_read_extract(spark, data_dir))


def seller_share_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share and sale price box plot statistics for agencies and owners."""
    return prices.box_stats_by_seller(_read_extract(spark, data_dir))


def metro_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price and rent premiums of listings that mention the metro."""
    return prices.compute_metro_premiums(_read_extract(spark, data_dir))


def floor_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per square metre by floor and by floor class."""
    return prices.medians_by_floor(_read_extract(spark, data_dir))


def popular_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common flat sizes among sale listings."""
    return stock.find_most_common_sizes(_read_extract(spark, data_dir))


def building_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listings in each building age category."""
    return stock.age_shares(_read_extract(spark, data_dir))


def value_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag districts with a below-median price per square metre and an above-average amenity count."""
    return bargains.flag_good_value_districts(_read_extract(spark, data_dir))


def undervalued_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-quality flats priced below their district's median per square metre."""
    return bargains.find_undervalued_flats(_read_extract(spark, data_dir))


def listing_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a composite value-for-money score for each flat."""
    return bargains.score_flats(_read_extract(spark, data_dir))


def building_region_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank building type and region pairs by median price per square metre, cheapest first."""
    return bargains.rank_buildings_by_region(_read_extract(spark, data_dir))

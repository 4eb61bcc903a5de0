"""The market report: one output table per market query, plus an overview of median prices."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flatlake.plans.market import prices, regions, stock
from flatlake.plans.market.figures import PRICE, PRICE_PER_AREA, Series, price_figures
from flatlake.plans.modelling import trends
from flatlake.schema import ANALYSIS_EXTRACT, require_columns
from flatlake.session import run_concurrently
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Subdirectory of the output directory that holds the report versions.
REPORTS = "market_report"

_OVERVIEW_DIMENSIONS = (
    "all",
    "region",
    "district",
    "rooms",
    "floor",
    "building_type",
    "renovation",
    "furnished",
    "negotiable",
    "seller_type",
    "near_metro_mentioned",
    "amenity_count",
)
_MEASURES = (PRICE, PRICE_PER_AREA)
_OVERVIEW = [
    Series(dimension, measure)
    for dimension in _OVERVIEW_DIMENSIONS
    for measure in _MEASURES
]


def overview(extract: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Compute listing counts and median prices by listing type, overall and for each value of each dimension."""
    median_exprs = (
        F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
        for name in _MEASURES
    )
    stats = price_figures(extract, _OVERVIEW, shared)
    return stats.groupBy(
        "listing_type", "dimension", "value", col("row_count").alias("listings")
    ).agg(*median_exprs)


def build_report_tables(extract: DataFrame) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name. All price statistics share three scans, and all histograms share one."""
    series = [*_OVERVIEW, *regions.SERIES, *prices.SERIES, *stock.SERIES]
    shared = materialize(price_figures(extract, series), "price-figures")
    histograms = materialize(
        prices.price_histograms(extract, prices.HISTOGRAM_SERIES, shared=shared),
        "price-histograms",
    )
    return {
        "overview": overview(extract, shared),
        "region_count_median": regions.rank_regions_by_listing_count(
            extract, shared=shared
        ),
        "district_extremes": regions.rank_districts_by_price(extract, shared=shared),
        "region_price_per_area": regions.compare_regions_to_median(extract, shared),
        "sale_rent_share": regions.sale_and_rent_shares(extract, shared),
        "sale_price_distribution": prices.price_distribution(
            extract, histograms=histograms
        ),
        "price_by_rooms": prices.box_stats_by_rooms(extract, shared),
        "negotiable_price_histograms": prices.price_distribution_by_negotiability(
            extract, histograms=histograms
        ),
        "metro_premium": prices.compute_metro_premiums(extract, shared),
        "floor_price_effect": prices.medians_by_floor(extract, shared),
        "popular_sizes": stock.find_most_common_sizes(extract),
        "price_boxes_by_feature": prices.box_stats_by_feature(extract, shared),
        "building_age_shares": stock.age_shares(extract, shared),
        "ceiling_price_trend": trends.fit_ceiling_trend(extract),
        "amenity_totals": regions.count_amenity_mentions(extract),
        "price_by_amenity_count": prices.box_stats_by_amenity_count(extract, shared),
        "seller_share_and_price": prices.box_stats_by_seller(extract, shared),
        "commission_districts": regions.rank_districts_by_commission(extract),
    }


def write_market_report(extract: DataFrame, output_dir: str) -> DataFrame:
    """Write all tables as Parquet, publish them together as a new report version and return the overview."""
    require_columns(extract, ANALYSIS_EXTRACT.names, "the extract")
    spark = extract.sparkSession
    tables = build_report_tables(extract)
    with Parts(spark, f"{output_dir}/{REPORTS}").adding() as version_dir:
        run_concurrently(
            spark,
            *(
                partial(table.write.parquet, f"{version_dir}/{name}")
                for name, table in tables.items()
            ),
        )
    log.info("wrote %d report tables to %s", len(tables), version_dir)
    return spark.read.parquet(f"{version_dir}/overview")

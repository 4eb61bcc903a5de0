"""Sale price trends and correlations with listing features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    percentile,
    sequence,
    when,
)

from flatlake.functions.listings import amenity_count, is_sale
from flatlake.operators.histogram import joint_histogram
from flatlake.operators.regression import bootstrap_lines, correlation, fit_line
from flatlake.operators.reshape import to_long, with_null_row
from flatlake.schema import FLAGS

_NUMERIC_FEATURES = (
    "rooms",
    "total_area_m2",
    "floor",
    "total_floors",
    "age",
    "ceiling_height",
    "furnished",
    "commission",
    "negotiable",
    *FLAGS,
)


def fit_ceiling_trend(listings: DataFrame, num_points: int = 100) -> DataFrame:
    """Return evenly spaced points on the least-squares line of sale price against ceiling height."""
    line = fit_line(listings.filter(is_sale()), "ceiling_height", "price_usd")
    return _evaluate_lines(line, num_points).select(
        "point_no",
        "ceiling_height",
        "trend_price_usd",
        "slope",
        "intercept",
        "correlation",
        col("row_count").alias("listings"),
    )


def bootstrap_ceiling_band(
    listings: DataFrame,
    num_points: int = 100,
    confidence: float = 0.95,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence band for the regression of sale price on ceiling height."""
    lines = bootstrap_lines(
        listings.filter(is_sale()), "ceiling_height", "price_usd", resamples, seed
    )
    tail_probability = (1 - confidence) / 2
    # Each group has only one value per resample, so the built-in exact percentile is safe here.
    bounds = percentile("trend_price_usd", [tail_probability, 1 - tail_probability])
    return (
        _evaluate_lines(lines, num_points)
        .groupBy("point_no", "ceiling_height")
        .agg(bounds[0].alias("band_low"), bounds[1].alias("band_high"))
    )


def compute_ceiling_grid(listings: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of flats for sale by ceiling height and price, with marginal counts."""
    grid = joint_histogram(
        listings.filter(is_sale()),
        {"ceiling": "ceiling_height", "price": "price_usd"},
        bins,
    )
    return grid.withColumnsRenamed(
        {
            "row_count": "listings",
            "ceiling_rows": "ceiling_listings",
            "price_rows": "price_listings",
        }
    )


def compute_feature_correlations(listings: DataFrame) -> DataFrame:
    """Compute each numeric feature's correlation with sale price, over rows where the feature is non-null."""
    sales = listings.filter(is_sale()).select(
        "price_usd", *_NUMERIC_FEATURES, amenity_count().alias("amenity_count")
    )
    return (
        to_long(
            with_null_row(sales),
            ["price_usd"],
            [*_NUMERIC_FEATURES, "amenity_count"],
            "double",
            "feature",
        )
        .withColumn("price_usd", when(isnotnull("value"), col("price_usd")))
        .groupBy("feature")
        .agg(
            count("value").alias("pairs"),
            correlation("value", "price_usd").alias("correlation"),
        )
    )


def _evaluate_lines(lines: DataFrame, num_points: int) -> DataFrame:
    """Evaluate each regression line at evenly spaced ceiling heights from ``min_x`` to ``max_x``."""
    fraction = col("point_no") / (num_points - 1)
    height = col("min_x") * (1 - fraction) + col("max_x") * fraction
    return lines.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    ).withColumns(
        {
            "ceiling_height": height,
            "trend_price_usd": col("intercept") + col("slope") * height,
        }
    )

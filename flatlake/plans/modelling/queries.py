"""Entry points for fitting trends and models to the cleaned extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.plans.modelling import pricing, segments, trends
from flatlake.sources.tables import read_table


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_extract")


def ceiling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points on the fitted trend line of price against ceiling height."""
    return trends.fit_ceiling_trend(_read_extract(spark, data_dir))


def ceiling_trend_band(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the 95% bootstrap confidence band for the trend line of price against ceiling height."""
    return trends.bootstrap_ceiling_band(_read_extract(spark, data_dir), seed=seed)


def ceiling_price_grid(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return a 2D histogram of ceiling height and sale price, with marginal counts for both axes."""
    return trends.compute_ceiling_grid(_read_extract(spark, data_dir), bins)


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with the sale price."""
    return trends.compute_feature_correlations(_read_extract(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the most recent sale listings with a model trained on older ones."""
    return pricing.predict_holdout_prices(_read_extract(spark, data_dir)).predictions


def price_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median holdout error of the price model and of a median-price baseline."""
    return pricing.predict_holdout_prices(_read_extract(spark, data_dir)).errors


def listing_clusters(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each sale listing to a market segment."""
    return segments.segment_flats(_read_extract(spark, data_dir), k, seed).flats


def cluster_profiles(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each market segment's size and the price, area and amenities at its centroid."""
    return segments.segment_flats(_read_extract(spark, data_dir), k, seed).profiles

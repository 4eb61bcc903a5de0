"""K-means segmentation of flats for sale by price, area and amenities."""

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    exp,
    lit,
    rint,
    stddev_pop,
    struct,
    when,
)

from flatlake.functions.listings import amenity_count, is_sale
from flatlake.operators.regression import has_multiple_values
from flatlake.session import run_concurrently
from flatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_SCALED_FEATURES = ("price_axis", "area_axis", "amenity_axis")

# Pre-aggregation grid resolution and fixed-point precision of the cell means, both per standard deviation.
_CELLS_PER_UNIT = 16
_STEPS_PER_UNIT = 100_000
_CELLS_PER_TASK = 20_000

# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


class SegmentationResult(NamedTuple):
    """Flats with their assigned ``cluster``, and one profile row per cluster with its size and centroid."""

    flats: DataFrame
    profiles: DataFrame


def segment_flats(
    listings: DataFrame, k: int = 5, seed: int = 0, restarts: int = 3
) -> SegmentationResult:
    """Cluster flats for sale with k-means on standardised log price, log area and amenity count.

    Flats are pre-aggregated into a fine grid in one pass, and k-means is fitted on the weighted cell means,
    whose count grows slowly with the data. The lowest-cost model of several restarts is kept, since k-means
    can converge to a poor local optimum. Each flat is then assigned to its nearest centroid.
    """
    flats = listings.filter(
        is_sale() & (col("price_usd") > 0) & (col("total_area_m2") > 0)
    ).select(
        "seq", "price_usd", "total_area_m2", amenity_count().alias("amenity_count")
    )
    scaled = _with_scaled_features(flats)
    centroids = _fit_best_centroids(
        materialize(_aggregate_grid_cells(scaled), "flat-grid"), k, seed, restarts
    )
    clustered = scaled.select(
        *flats.columns, _nearest_cluster(centroids).alias("cluster")
    )

    profiles = materialize(_summarize_clusters(clustered), "cluster-profiles")
    for profile in sorted(profiles.take(k)):
        log.info(
            "cluster %d: %d flats around %.0f USD, %.1f m² and %.1f amenities", *profile
        )
    return SegmentationResult(clustered, profiles)


def _with_scaled_features(flats: DataFrame) -> DataFrame:
    """Add feature columns standardised to zero mean and unit variance. Constant features are set to 0."""
    raw_features = (F.log("price_usd"), F.log("total_area_m2"), col("amenity_count"))
    unscaled = flats.withColumns(dict(zip(_SCALED_FEATURES, raw_features)))
    stats = unscaled.agg(
        *(
            array(avg(feature), when(has_multiple_values(feature), stddev_pop(feature)))
            for feature in _SCALED_FEATURES
        )
    ).first()
    return unscaled.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(_SCALED_FEATURES, stats)
        }
    )


def _aggregate_grid_cells(scaled: DataFrame) -> DataFrame:
    """Return the row count (``flats``) and feature means for each non-empty grid cell."""
    # Integer sums are order-independent, so the means don't depend on the partitioning.
    fixed_point_sums = {
        feature: F.sum(rint(col(feature) * _STEPS_PER_UNIT).cast("long"))
        for feature in _SCALED_FEATURES
    }
    means = (
        (total / count("*") / _STEPS_PER_UNIT).alias(feature)
        for feature, total in fixed_point_sums.items()
    )
    cells = scaled.groupBy(
        *(
            rint(col(feature) * _CELLS_PER_UNIT).cast("int")
            for feature in _SCALED_FEATURES
        )
    )
    return cells.agg(count("*").alias("flats"), *means).select(
        "flats", *_SCALED_FEATURES
    )


def _fit_best_centroids(
    cells: DataFrame, k: int, seed: int, restarts: int
) -> list[list[float]]:
    """Fit k-means once per restart and return the centroids of the model with the lowest training cost."""
    cell_count = cells.count()
    k = min(k, cell_count)
    if k < 2:
        return [[0.0] * len(_SCALED_FEATURES)]
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    partitioned = cells.repartition(
        math.ceil(cell_count / _CELLS_PER_TASK), *_SCALED_FEATURES
    ).sortWithinPartitions(*_SCALED_FEATURES)
    training = partitioned.select(
        array_to_vector(array(*_SCALED_FEATURES)).alias("features"), "flats"
    )

    def fit(attempt: int) -> KMeansModel:
        estimator = KMeans(
            k=k, weightCol="flats", tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        )
        return estimator.setSeed(seed * restarts + attempt).fit(training)

    models = run_concurrently(
        cells.sparkSession, *(partial(fit, attempt) for attempt in range(restarts))
    )
    # Equivalent clusterings differ in cost only by floating-point error, so round and take the first on a tie.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_cluster(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(feature) - coordinate) ** 2
            for feature, coordinate in zip(_SCALED_FEATURES, centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["cluster"]


def _summarize_clusters(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster").agg(
        count("*").alias("listings"),
        exp(avg(F.log("price_usd"))).alias("centre_price_usd"),
        exp(avg(F.log("total_area_m2"))).alias("centre_area_m2"),
        avg("amenity_count").alias("centre_amenities"),
    )

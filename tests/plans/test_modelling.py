import datetime
import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from flatlake.plans.modelling import pricing, segments, trends
from flatlake.sources.tables import read_table
from tests.support import DAY, make_clean_listings, collect_column, read_table_rows


def read_sale_listings(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "listing_extract")
        if row["listing_type"] == "Sale"
    ]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


@pytest.mark.parametrize("row_count", [30, 800])
def test_confidence_band_matches_reference_bootstrap(spark, data_root, row_count):
    sales = [
        row
        for row in read_sale_listings(data_root / "sf0.01")
        if row["ceiling_height"] is not None
    ][:row_count]
    x, y = np.array([(row["ceiling_height"], row["price_usd"]) for row in sales]).T
    resamples = np.random.default_rng(0).integers(len(x), size=(5_000, len(x)))
    slopes, intercepts = np.array(
        [np.polyfit(x[indices], y[indices], 1) for indices in resamples]
    ).T

    band = (
        trends.bootstrap_ceiling_band(make_clean_listings(spark, *sales))
        .orderBy("point_no")
        .collect()
    )
    assert [row.ceiling_height for row in band] == pytest.approx(
        np.linspace(x.min(), x.max(), 100)
    )
    for row in band:
        fitted_prices = intercepts + slopes * row.ceiling_height
        assert 0.005 <= np.mean(fitted_prices < row.band_low) <= 0.05
        assert 0.95 <= np.mean(fitted_prices < row.band_high) <= 0.995


def test_confidence_band_depends_on_seed_but_not_partitioning(spark, data_root):
    extract_df = read_table(spark, str(data_root / "sf0.001"), "listing_extract")
    band = collect_column(
        trends.bootstrap_ceiling_band(extract_df, seed=1), "band_low", "point_no"
    )
    assert (
        collect_column(
            trends.bootstrap_ceiling_band(extract_df.repartition(5), seed=1),
            "band_low",
            "point_no",
        )
        == band
    )
    assert (
        collect_column(
            trends.bootstrap_ceiling_band(extract_df, seed=2), "band_low", "point_no"
        )
        != band
    )


def test_constant_ceiling_height_yields_no_trend_or_confidence_band(spark):
    extract_df = make_clean_listings(
        spark,
        *({"ceiling_height": 2.7, "price_usd": float(price)} for price in range(40)),
        {},
    )
    assert (
        trends.fit_ceiling_trend(extract_df).collect()
        == trends.bootstrap_ceiling_band(extract_df).collect()
        == []
    )


def test_every_feature_is_listed_even_without_sales(spark):
    correlations = trends.compute_feature_correlations(
        make_clean_listings(spark, {"listing_type": "Rent"})
    ).collect()
    assert [(row.pairs, row.correlation) for row in correlations] == [(0, None)] * 34


def test_model_outperforms_median_baseline_on_holdout(spark, data_dir):
    sales = [row for row in read_sale_listings(data_dir) if row["price_usd"] > 0]
    holdout_start = max(row["date_scraped"] for row in sales) - datetime.timedelta(
        days=19
    )
    holdout = {row["seq"]: row for row in sales if row["date_scraped"] >= holdout_start}
    holdout_ids = {row["listing_id"] for row in holdout.values()} - {None}
    baseline_price = statistics.median(
        row["price_usd"]
        for row in sales
        if row["seq"] not in holdout and row["listing_id"] not in holdout_ids
    )

    result = pricing.predict_holdout_prices(
        read_table(spark, data_dir, "listing_extract")
    )
    predictions = result.predictions.collect()
    assert sorted(row.seq for row in predictions) == sorted(holdout)
    error = statistics.median(
        abs(row.predicted_price_usd / row.price_usd - 1) for row in predictions
    )
    baseline_error = statistics.median(
        abs(baseline_price / row.price_usd - 1) for row in predictions
    )
    assert error <= 0.7 * baseline_error
    assert list(result.errors.first()) == pytest.approx(
        [len(predictions), error, baseline_error]
    )


def test_holdout_prices_do_not_leak_into_model(spark, data_root):
    extract_df = read_table(spark, str(data_root / "sf0.001"), "listing_extract")
    before = dict(
        pricing.predict_holdout_prices(extract_df)
        .predictions.select("seq", "predicted_price_usd")
        .collect()
    )
    factor = when(col("seq").isin(list(before)), 7).otherwise(1)
    perturbed_df = extract_df.withColumns(
        {name: col(name) * factor for name in ("price", "price_usd", "price_per_sqr")}
    )
    after = dict(
        pricing.predict_holdout_prices(perturbed_df)
        .predictions.select("seq", "predicted_price_usd")
        .collect()
    )
    assert after == pytest.approx(before)


def test_model_predicts_with_one_training_row_but_not_with_zero(spark):
    outlier = {
        "region": None,
        "district": "Unseen",
        "total_area_m2": -1e300,
        "ceiling_height": 1e300,
    }
    train_row = {"date_scraped": DAY - datetime.timedelta(days=20)}
    predictions_df = pricing.predict_holdout_prices(
        make_clean_listings(spark, train_row, outlier)
    ).predictions
    assert collect_column(predictions_df, "predicted_price_usd") == pytest.approx(
        [50_000.0]
    )

    overlapping_df = make_clean_listings(
        spark, train_row | {"listing_id": "a"}, {"listing_id": "a"}
    )
    assert pricing.predict_holdout_prices(overlapping_df).predictions.collect() == []


def test_rarest_of_3000_districts_still_affects_prediction(spark):
    train_row = {"date_scraped": DAY - datetime.timedelta(days=20)}
    common_rows = [
        train_row | {"district": f"d{n}", "price_usd": 40_000.0 + n * 7}
        for n in range(3_000)
    ] * 2
    rare_row = train_row | {"district": "rare", "price_usd": 200_000.0}
    extract_df = make_clean_listings(
        spark, *common_rows, rare_row, {"district": "rare"}, {"district": "unseen"}
    )
    rare_price, unseen_price = collect_column(
        pricing.predict_holdout_prices(extract_df).predictions, "predicted_price_usd"
    )
    assert rare_price > 1.5 * unseen_price and unseen_price == pytest.approx(
        50_000, rel=0.02
    )


def test_segment_centroids_use_geometric_means_of_price_and_area(spark):
    cheap_rows = [
        {"price_usd": 100.0, "total_area_m2": 10.0},
        {"price_usd": 400.0, "total_area_m2": 22.5},
    ]
    expensive_row = {
        "price_usd": 1e9,
        "total_area_m2": 1e4,
        "amenity_tv": 1,
        "amenity_kitchen": 1,
        "amenity_balcony": 1,
    }
    extract_df = make_clean_listings(
        spark, *cheap_rows, expensive_row, expensive_row | {"amenity_internet": 1}
    )
    profiles = sorted(
        row[1:] for row in segments.segment_flats(extract_df, k=2).profiles.collect()
    )
    assert np.array(profiles) == pytest.approx(
        np.array([(2, 200, 15, 0), (2, 1e9, 1e4, 3.5)])
    )


def test_segment_inertia_is_close_to_best_reference_kmeans_run(spark, data_dir):
    result = segments.segment_flats(read_table(spark, data_dir, "listing_extract"))
    flats = result.flats.collect()
    assert len(flats) == len(read_sale_listings(data_dir))
    points = np.array(
        [
            (math.log(row.price_usd), math.log(row.total_area_m2), row.amenity_count)
            for row in flats
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster for row in flats])
    distances = squared_distances(points, compute_centroids(points, labels))

    def compute_reference_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        return squared_distances(points, centroids).min(axis=1).sum()

    assert collect_column(result.profiles, "listings", "cluster") == [
        np.sum(labels == label) for label in range(5)
    ]
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.15 * min(
        map(compute_reference_inertia, range(20))
    )


def test_seeded_segments_are_independent_of_partitioning(spark, data_root):
    extract_df = read_table(spark, str(data_root / "sf0.001"), "listing_extract")
    input_dfs = (extract_df, extract_df.repartition(5))
    first, second = (
        collect_column(segments.segment_flats(df, seed=3).flats, "cluster")
        for df in input_dfs
    )
    assert first == second


@pytest.mark.parametrize("prices", [[], [5.0, 5.0], [5.0, 9.0, 5.0]])
def test_fewer_distinct_flats_than_segments(spark, prices):
    segmented_df = segments.segment_flats(
        make_clean_listings(spark, *({"price_usd": price} for price in prices))
    ).flats
    clusters = collect_column(segmented_df, "cluster")
    assert (
        len(set(clusters))
        == len(set(zip(prices, clusters, strict=True)))
        == len(set(prices))
    )

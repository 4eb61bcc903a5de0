import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flatlake.operators.histogram import histogram, joint_histogram
from flatlake.operators.quantiles import QUARTILES, medians, quantiles, with_whiskers
from flatlake.operators.regression import correlation, fit_line
from tests.support import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def groups():
    """Return values by key, with distributions that stress bucket-based quantile selection."""
    rng = random.Random(3)
    return {
        "spread": [rng.lognormvariate(10, 1) for _ in range(3_001)],
        "one slice": [1e9 + rng.random() for _ in range(500)],
        "mostly one value": [50_000.0] * 900
        + [rng.uniform(0, 1e5) for _ in range(100)],
        "around zero": [-1e300, -5.0, -1e-9, -0.0, 0.0, 1e-9, 7.0, 1e300],
        "far apart": [1.0, 1e6],
        "single": [3.0],
        "with gaps": [None, 2.0, None, 1.0, None],
        "only gaps": [None, None],
        None: [1.0, 2.0, 4.0, 8.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    random.Random(4).shuffle(pairs)
    return spark.createDataFrame(pairs, "key string, value double")


def non_null_values(values):
    return np.array([value for value in values if value is not None])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_quantiles_match_numpy(rows, groups):
    probabilities = {
        "lowest": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "q3": 0.75,
        "highest": 1.0,
    }
    expected = [
        {"key": key, "row_count": len(values)}
        | {
            name: (
                float(np.quantile(non_null_values(values), p))
                if non_null_values(values).size
                else None
            )
            for name, p in probabilities.items()
        }
        for key, values in groups.items()
    ]
    result_df = quantiles(rows, ["key"], "value", probabilities)
    assert_same_rows(result_df, expected)
    assert result_df.filter("key = 'one slice'").first().median == np.median(
        groups["one slice"]
    )


def test_oversized_buckets_are_split_to_row_limit_before_sorting(spark, rows, groups):
    result_df = quantiles(rows, ["key"], "value", QUARTILES, max_slice_rows=20)
    assert_same_rows(
        result_df,
        [
            row.asDict()
            for row in quantiles(rows, ["key"], "value", QUARTILES).collect()
        ],
    )
    assert result_df.filter("key = 'one slice'").first().median == np.median(
        groups["one slice"]
    )
    sorted_buckets_df = spark.read.parquet(*result_df.inputFiles()).filter(
        "_mixed OR key = 'one slice'"
    )
    assert sorted_buckets_df.agg(F.max("_rows")).first()[0] <= 20


def test_quantiles_treat_weights_as_row_counts(spark):
    weighted_df = spark.createDataFrame(
        [(1.0, 3), (2.0, 0), (5.0, 2), (9.0, 1)], "value double, weight long"
    )
    result_df = quantiles(weighted_df, [], "value", {"median": 0.5}, weight="weight")
    assert_same_rows(result_df, [{"row_count": 6, "median": 3.0}])


def test_empty_input_returns_no_quantiles(rows):
    assert quantiles(rows.limit(0), [], "value", {"median": 0.5}).collect() == []


def test_medians_ignore_nulls_per_column(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, 7.0), (2, None, None)], "key int, a int, b double"
    )
    expected = [
        {"key": 1, "row_count": 2, "x": 1.5, "y": 7.0},
        {"key": 2, "row_count": 1, "x": None, "y": None},
    ]
    assert_same_rows(medians(df, ["key"], {"x": "a", "y": "b"}), expected)


def test_quantiles_plan_uses_broadcast_join_and_no_percentile_aggregate(rows):
    plan = executed_plan(quantiles(rows, ["key"], "value", {"median": 0.5}))
    assert "BroadcastHashJoin" in plan
    assert "percentile" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_whiskers_end_at_most_extreme_values_within_iqr_fences(rows, groups):
    expected = []
    for key, values in groups.items():
        if (values := non_null_values(values)).size:
            q1, median, q3 = map(float, np.quantile(values, [0.25, 0.5, 0.75]))
            inliers = [
                value
                for value in values.tolist()
                if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
            ]
            whiskers = {
                "whisker_low": min([q1, *inliers]),
                "whisker_high": max([q3, *inliers]),
            }
            expected.append(
                {
                    "key": key,
                    "row_count": values.size,
                    "q1": q1,
                    "median": median,
                    "q3": q3,
                }
                | whiskers
            )
    quartiles_df = quantiles(rows.dropna(subset="value"), ["key"], "value", QUARTILES)
    assert_same_rows(with_whiskers(quartiles_df, rows, ["key"], "value"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_histogram_matches_numpy(rows, groups):
    bins_by_key = defaultdict(list)
    for row in histogram(rows, ["key"], "value", 9).orderBy("bin").collect():
        bins_by_key[row.key].append(row)
    assert set(bins_by_key) == set(groups) - {"only gaps"}
    for key, bins in bins_by_key.items():
        counts, edges = np.histogram(non_null_values(groups[key]), 9)
        assert [row.row_count for row in bins] == counts.tolist()
        assert [*(row.bin_low for row in bins), bins[-1].bin_high] == pytest.approx(
            edges
        )


def test_fit_line_matches_polyfit(spark):
    x = [2.5, 2.7, 2.7, 3.0, 12.5]
    y = [40.0, 52.0, 49.0, 70.0, 45.0]
    points_df = spark.createDataFrame(
        [*zip(x, y), (None, 1.0), (1.0, None)], "x double, y double"
    )
    line = fit_line(points_df, "x", "y").first()
    assert [line.slope, line.intercept] == pytest.approx(np.polyfit(x, y, 1))
    assert line.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert (line.row_count, line.min_x, line.max_x) == (5, 2.5, 12.5)


def test_constant_x_returns_no_fit_and_null_correlation(spark):
    points_df = spark.range(0, 1_000, numPartitions=7).select(
        lit(0.1).alias("x"), col("id").alias("y")
    )
    assert fit_line(points_df, "x", "y").collect() == []
    assert points_df.agg(correlation("x", "y")).first()[0] is None


@pytest.mark.parametrize("spread", [0, 1])
def test_joint_histogram_matches_numpy(spark, spread):
    points = np.random.default_rng(0).normal(size=(300, 2)) * [spread, 5]
    points_df = spark.createDataFrame(
        [*points.tolist(), (None, 1e9)], "x double, y double"
    )
    histogram_df = joint_histogram(points_df, {"a": "x", "b": "y"}, 4)
    counts, x_edges, y_edges = np.histogram2d(*points.T, bins=4)
    expected = [
        (
            i + 1,
            j + 1,
            x_edges[i],
            x_edges[i + 1],
            y_edges[j],
            y_edges[j + 1],
            counts[i, j],
            counts[i].sum(),
            counts[:, j].sum(),
        )
        for i, j in np.ndindex(4, 4)
    ]
    assert np.array(sorted(histogram_df.collect())) == pytest.approx(np.array(expected))
    assert (
        joint_histogram(
            points_df.filter("x IS NULL"), {"a": "x", "b": "y"}, 4
        ).collect()
        == []
    )

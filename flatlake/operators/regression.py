"""Correlation and linear regression, computed from aggregates that merge across partitions."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    isnotnull,
    lit,
    min_by,
    pmod,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flatlake.sources.scratch import materialize

_POINTS_PER_BLOCK = 1_000
_TASKS_PER_CORE = 2


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values. A constant's variance may not be exactly zero."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate, null if either column is constant. Nulls must be in the same rows."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares regression of y on x. Return one row, or no rows if x is constant.

    The columns are ``slope``, ``intercept``, ``correlation``, ``row_count``, ``min_x`` and ``max_x``.
    """
    fit_df = df.dropna(subset=[x, y]).agg(
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        correlation(x, y).alias("correlation"),
        count("*").alias("row_count"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    return fit_df.where(col("min_x") < col("max_x"))


def bootstrap_lines(
    df: DataFrame, x: str, y: str, num_resamples: int, seed: int
) -> DataFrame:
    """Return the ``slope`` and ``intercept`` of each bootstrap resample, with the input's ``min_x`` and ``max_x``.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each row gets a Poisson(1) weight per resample,
    which needs no coordination between tasks, and duplicate rows are sampled as one weighted point. Points
    are hashed into blocks of about a thousand. Each block has its own seed and returns five sums per
    resample, so the result doesn't depend on the partitioning. Resamples with a constant x are dropped.
    """
    points_df = materialize(
        df.dropna(subset=[x, y]).groupBy(x, y).count().toDF("x", "y", "rows"), "points"
    )
    point_hash = xxhash64("x", "y")
    num_points, min_x, max_x, x0, y0 = points_df.agg(
        count("*"),
        F.min("x"),
        F.max("x"),
        # Use one of the points as the origin to avoid catastrophic cancellation in the sums.
        zeroifnull(min_by("x", point_hash)),
        zeroifnull(min_by("y", point_hash)),
    ).first()

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["x", "y"])
        dx = block["x"].to_numpy() - x0
        dy = block["y"].to_numpy() - y0
        weights = np.random.default_rng([seed, int(key[0])]).poisson(
            block["rows"], (num_resamples, len(block))
        )
        sums = weights @ np.column_stack(
            [np.ones(len(block)), dx, dy, dx * dx, dx * dy]
        )
        return pd.DataFrame(sums, columns=["n", "x", "y", "xx", "xy"]).assign(
            resample=range(num_resamples)
        )

    n, sum_x, sum_y, sum_xx, sum_xy = map(F.sum, ("n", "x", "y", "xx", "xy"))
    scaled_var_x = n * sum_xx - sum_x * sum_x
    slope = when(
        scaled_var_x > 1e-12 * n * sum_xx,
        try_divide(n * sum_xy - sum_x * sum_y, scaled_var_x),
    )
    intercept = y0 + try_divide(sum_y - slope * sum_x, n) - slope * x0
    num_blocks = max(1, math.ceil(num_points / _POINTS_PER_BLOCK))
    return (
        points_df.withColumn("block", pmod(point_hash, lit(num_blocks)))
        # Blocks are small but CPU-intensive, so prevent Spark from coalescing the partitions by size.
        .repartition(
            min(
                num_blocks,
                _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
            ),
            "block",
        )
        .groupBy("block")
        .applyInPandas(
            resample_block,
            "n double, x double, y double, xx double, xy double, resample long",
        )
        .groupBy("resample")
        .agg(slope.alias("slope"), intercept.alias("intercept"))
        .where(isnotnull("slope"))
        .withColumns(
            {"min_x": lit(min_x).cast("double"), "max_x": lit(max_x).cast("double")}
        )
    )

"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in the memory of one task.
These operators select by rank in two scans instead, and neither scan shuffles the input rows:

1. Values are bucketed into fixed slices, about 0.2% wide, and each group's rows are counted per slice.
   There are always fewer than a million slices, and a typical column uses a few thousand.
   Cumulative counts identify the slices that contain the target ranks.
2. The input is filtered to those slices, rows are counted per value, and the values are sorted.

If a target slice is oversized and has multiple distinct values, an extra scan first subdivides it.
The input is read more than once, so it should be a stored table or cheap to compute from one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from flatlake.functions.arrays import any_of
from flatlake.functions.numbers import signed_log
from flatlake.operators.joins import join_null_safe, lookup
from flatlake.operators.regression import has_multiple_values
from flatlake.operators.reshape import to_long
from flatlake.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A value further than this many interquartile ranges outside the quartiles is an outlier.
IQR_MULTIPLIER = 1.5

# A slice with more rows than this is subdivided, unless they all have the same value.
MAX_SLICE_ROWS = 2_000_000

# Slices per unit on the log scale. Powers of two ensure each finer slice nests within one coarser slice.
_RESOLUTIONS = (2**9, 2**21, 2**33, 2**45)
_NULL_SLICE = 2**62


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
    sums: Sequence[str] = (),
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group. Values must be finite or null; nulls are ignored.

    Returns the keys, ``row_count``, the totals of the columns in ``sums`` and one column per entry of
    ``probabilities``, null for a group without values. Null keys form their own groups. ``weight`` names
    a column of frequency weights.
    """
    values_df = (df.filter(col(weight) > 0) if weight else df).select(
        *keys,
        *sums,
        col(value_col).cast("double").alias("_value"),
        (col(weight) if weight else lit(1)).alias("_rows"),
    )
    total_cols = ["row_count", *sums, "_last_rank"]
    positions = {
        name: col("_last_rank") * probability
        for name, probability in probabilities.items()
    }
    is_target_slice = any_of(map(_contains_position, positions.values()))
    needs_refinement = col("_mixed") & (col("_rows") > max_slice_rows)

    slices_df = _build_coarse_slices(values_df, keys, sums)
    for resolution, next_resolution in zip(_RESOLUTIONS, (*_RESOLUTIONS[1:], None)):
        targets_df = materialize(
            slices_df.filter(is_target_slice).withColumnRenamed("_part", "_slice"),
            "quantile-slices",
        )
        bucketed_df = values_df.drop(*sums).withColumn("_slice", _slice_at(resolution))
        candidates_df = lookup(
            bucketed_df, targets_df.drop("_rows", "_mixed"), [*keys, "_slice"]
        )
        if next_resolution is None or targets_df.filter(needs_refinement).isEmpty():
            break
        slices_df = _refine_slices(
            candidates_df, keys, total_cols, _slice_at(next_resolution)
        )
    return (
        _refine_slices(candidates_df, keys, total_cols, col("_value"))
        .groupBy(*keys, *total_cols)
        .agg(
            *(
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            )
        )
        .drop("_last_rank")
    )


def medians(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``row_count`` and medians per group. ``columns`` maps output names to input columns."""
    measures = {name: col(column) for name, column in columns.items()}
    long_df = to_long(df, keys, measures, "double", "_measure", "_measured")
    return (
        quantiles(long_df, [*keys, "_measure"], "_measured", {"_median": 0.5})
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.max(when(col("_measure") == name, col("_median"))).alias(name)
                for name in columns
            )
        )
    )


def with_whiskers(
    quartiles_df: DataFrame, df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add box plot whiskers to each group's ``QUARTILES``, using one more scan of the input.

    A whisker ends at the most extreme non-outlier value, and never inside the box. Groups with no
    values in ``df`` get null whiskers.
    """
    boxes_df = materialize(quartiles_df, "quartiles")
    q1 = col("q1")
    q3 = col("q3")
    value = col("_value")
    max_whisker_length = IQR_MULTIPLIER * (q3 - q1)
    values_df = df.filter(isnotnull(value_col)).select(
        *keys, col(value_col).alias("_value")
    )
    whiskers_df = (
        lookup(values_df, boxes_df.select(*keys, q1, q3), keys)
        .groupBy(*keys, q1, q3)
        .agg(
            least(F.min(when(value >= q1 - max_whisker_length, value)), q1).alias(
                "whisker_low"
            ),
            greatest(F.max(when(value <= q3 + max_whisker_length, value)), q3).alias(
                "whisker_high"
            ),
        )
    )
    return join_null_safe(boxes_df, whiskers_df.drop("q1", "q3"), keys, "left")


def _slice_at(resolution: int) -> Column:
    """Return the slice index of a row's value. Nulls go in the last slice, so they rank after all values."""
    return coalesce(floor(signed_log(col("_value")) * resolution), lit(_NULL_SLICE))


def _build_coarse_slices(
    values_df: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Aggregate each group into slices at the coarsest resolution.

    Returns one row per slice (``_part``) with its row count (``_rows``), whether it has multiple distinct
    values (``_mixed``), the number of preceding rows in the group (``_before``) and the group's totals.
    """
    group_window = Window.partitionBy(*keys)
    slice_size = col("_rows")
    non_null_count = F.sum(when(col("_part") != _NULL_SLICE, slice_size)).over(
        group_window
    )
    return (
        values_df.groupBy(*keys, _slice_at(_RESOLUTIONS[0]).alias("_part"))
        .agg(
            has_multiple_values("_value").alias("_mixed"),
            *(F.sum(name).alias(name) for name in ("_rows", *sums)),
        )
        .withColumns(
            {
                "_before": F.sum(slice_size).over(group_window.orderBy("_part"))
                - slice_size,
                "_last_rank": zeroifnull(non_null_count - 1),
                "row_count": F.sum(slice_size).over(group_window),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
    )


def _refine_slices(
    candidates_df: DataFrame,
    keys: Sequence[str],
    total_cols: Sequence[str],
    slice_expr: Column,
) -> DataFrame:
    """Subdivide the target slices, returning the same columns as ``_build_coarse_slices``."""
    slice_size = col("_rows")
    offset_in_slice = (
        F.sum(slice_size).over(Window.partitionBy(*keys, "_before").orderBy("_part"))
        - slice_size
    )
    return (
        candidates_df.groupBy(*keys, *total_cols, "_before", slice_expr.alias("_part"))
        .agg(
            has_multiple_values("_value").alias("_mixed"),
            F.sum(slice_size).alias("_rows"),
        )
        .withColumn("_before", col("_before") + offset_in_slice)
    )


def _contains_position(position: Column) -> Column:
    """Check whether a slice contains either rank adjacent to a zero-based position."""
    return (ceil(position) >= col("_before")) & (
        floor(position) < col("_before") + col("_rows")
    )


def _interpolate_at(position: Column) -> Column:
    """Aggregate single-value slices to the value at a position, interpolating between adjacent ranks."""
    adjacent_value = when(_contains_position(position), col("_part"))
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    fraction = position - floor(position)
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )

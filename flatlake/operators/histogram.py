"""Equal-width histograms with ranges inferred from the data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from flatlake.operators.joins import lookup
from flatlake.sources.scratch import materialize


class _Axis(NamedTuple):
    low: Column
    high: Column
    bins: Column

    def bin_of(self, value: Column) -> Column:
        bin_index = floor(
            try_divide(self.bins * (value - self.low), self.high - self.low)
        )
        return least(bin_index + 1, self.bins).cast("int")

    def edges(self, bin_number: Column, name: str) -> tuple[Column, Column]:
        low, high = (
            self.low + (self.high - self.low) * edge / self.bins
            for edge in (bin_number - 1, bin_number)
        )
        return low.alias(f"{name}_low"), high.alias(f"{name}_high")


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bins: int | Column,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute a histogram per group: 1-based ``bin``, ``bin_low``, ``bin_high`` and ``row_count``, with empty bins.

    Each group spans its own minimum to maximum, widened by 0.5 on each side if they are equal. The last bin includes
    its upper edge. ``bins`` may be an expression over the keys. One scan computes the ranges, unless ``extremes``
    provides each group's ``low`` and ``high``, and another counts rows; only counts are shuffled.
    """
    values_df = df.filter(isnotnull(value_column)).select(
        *keys, col(value_column).cast("double").alias("_value")
    )
    if extremes is None:
        extremes = values_df.groupBy(*keys).agg(
            F.min("_value").alias("low"), F.max("_value").alias("high")
        )
    low, high = _widen_range(col("low"), col("high"))
    ranges_df = extremes.filter(isnotnull("low")).select(
        *keys, low.alias("_low"), high.alias("_high")
    )
    ranges_df = materialize(
        ranges_df.withColumn("_bins", lit(bins)), "histogram-ranges"
    )

    axis = _Axis(col("_low"), col("_high"), col("_bins"))
    binned_df = lookup(values_df, ranges_df, keys).select(
        *ranges_df.columns,
        axis.bin_of(col("_value")).alias("bin"),
        lit(1).alias("_rows"),
    )
    all_bins_df = ranges_df.select(
        "*", explode(sequence(lit(1), axis.bins)).alias("bin"), lit(0).alias("_rows")
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("_rows").alias("row_count"))
        .select(*keys, "bin", *axis.edges(col("bin"), "bin"), "row_count")
    )


def joint_histogram(df: DataFrame, columns: Mapping[str, str], bins: int) -> DataFrame:
    """Compute a multidimensional histogram with a ``row_count`` per cell. ``columns`` maps axis names to columns.

    Each axis is binned as in ``histogram`` and adds ``<name>_bin``, ``<name>_low``, ``<name>_high`` and the marginal
    count ``<name>_rows``. Rows missing a value on any axis are ignored; if none remain, the result is empty.
    """
    points_df = df.select(
        *(col(column).cast("double").alias(name) for name, column in columns.items())
    ).dropna()
    row_count, *ranges = points_df.agg(
        count("*"),
        *(array(*_widen_range(F.min(name), F.max(name))) for name in columns),
    ).first()
    axes = {
        name: _Axis(lit(low).cast("double"), lit(high).cast("double"), lit(bins))
        for name, (low, high) in zip(columns, ranges)
    }
    grid_df = df.sparkSession.range(min(row_count, 1), numPartitions=1).select(
        lit(0).alias("_rows")
    )
    for name in axes:
        grid_df = grid_df.withColumn(
            f"{name}_bin", explode(sequence(lit(1), lit(bins)))
        )
    bin_exprs = (
        axis.bin_of(col(name)).alias(f"{name}_bin") for name, axis in axes.items()
    )
    bin_columns = [f"{name}_bin" for name in axes]
    return (
        grid_df.unionByName(points_df.select(*bin_exprs, lit(1).alias("_rows")))
        .groupBy(*bin_columns)
        .agg(F.sum("_rows").alias("row_count"))
        .select(
            *bin_columns,
            *(
                edge
                for name, axis in axes.items()
                for edge in axis.edges(col(f"{name}_bin"), name)
            ),
            "row_count",
            *(
                F.sum("row_count")
                .over(Window.partitionBy(f"{name}_bin"))
                .alias(f"{name}_rows")
                for name in axes
            ),
        )
    )


def _widen_range(min_value: Column, max_value: Column) -> tuple[Column, Column]:
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    return min_value - padding, max_value + padding

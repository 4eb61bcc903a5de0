"""Longest prefix matching as a sort-merge range join.

Keys that share a prefix form an interval in sort order, and any two such intervals are nested or disjoint.
A sweep in key order can therefore track active prefixes on a stack: push at an interval's start, pop at its end,
and the top is the longest match for any key in between. Two window functions emulate the stack. Its height is the
running sum of pushes and pops, and its top is the last push that reached the current height.

Events are range-partitioned evenly and swept in parallel, with each partition starting from the previous one's
final stack. Neither side is broadcast, and keys are never paired with shorter matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    inline,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from flatlake.sources.scratch import materialize

_PUSH, _LOOK, _POP = 1, 0, -1

# Sorts after every byte of UTF-8 text.
_UPPER_BOUND_SENTINEL = b"\xff"


def match_longest_prefixes(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Join each ``probe`` to the ``prefix`` whose ``key`` is the longest prefix of the probe's ``key``.

    Keys must be non-null, valid UTF-8 strings, and unique in ``prefixes_df``. Unmatched probes are dropped. Skewed
    probe keys are supported, since their ``probe`` values spread them across range partitions.
    """
    key = col("key").cast("binary")
    endpoints = [struct(key.alias("at"), lit(_PUSH).alias("step"))]
    endpoints += [
        struct(
            concat(key, lit(_UPPER_BOUND_SENTINEL)).alias("at"), lit(_POP).alias("step")
        )
    ]
    events_df = prefixes_df.select(
        inline(array(*endpoints)), key.alias("opens"), "prefix"
    ).unionByName(
        probes_df.select(key.alias("at"), lit(_LOOK).alias("step"), "probe"),
        allowMissingColumns=True,
    )
    sort_keys = ["at", desc("step")]
    partitioned_df = events_df.repartitionByRange(*sort_keys, "probe")
    ranges_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id()), "sweep"
    )

    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges_df.unionByName(
            _replicate_spanning_intervals(ranges_df), allowMissingColumns=True
        )
        .withColumn("height", F.sum("step").over(running_window.partitionBy("range")))
        .filter((col("step") != _POP) & (col("height") > 0))
        .withColumn(
            "top",
            last("prefix", ignorenulls=True).over(
                running_window.partitionBy("range", "height")
            ),
        )
        .filter(col("step") == _LOOK)
        .select("probe", col("top").alias("prefix"))
    )


def _replicate_spanning_intervals(ranges_df: DataFrame) -> DataFrame:
    """Replicate each interval's push event to every later range partition it overlaps, where it sorts first."""
    return (
        ranges_df.filter(col("step") != _LOOK)
        .groupBy(col("opens").alias("at"), "prefix")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"))
        .filter(col("first") < col("last"))
        .select(
            "at", "prefix", explode(sequence(col("first") + 1, "last")).alias("range")
        )
        .withColumn("step", lit(_PUSH))
    )

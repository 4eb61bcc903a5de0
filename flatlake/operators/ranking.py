"""Ranking, row numbering and sampling without moving a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from flatlake.operators.joins import join_null_safe, lookup
from flatlake.sources.scratch import materialize


def get_top_ranked(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows in the given order, with a 1-based ``rank`` column.

    Each partition keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_first_rows(df: DataFrame, unique_key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest keys, sorted by key.

    Only the key column is fully scanned. The resulting upper bound lets the second scan skip most row groups.
    """
    max_key = (
        df.select(unique_key)
        .orderBy(unique_key)
        .limit(n)
        .agg(F.max(unique_key))
        .first()[0]
    )
    return df.filter(col(unique_key) <= lit(max_key)).orderBy(unique_key).limit(n)


def sample_rows(df: DataFrame, unique_key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly. A given seed returns the same rows regardless of partitioning."""
    return df.orderBy(xxhash64(lit(seed), unique_key), unique_key).limit(n)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties.

    A window would sort a whole group in one task. Instead, rows are evenly range-partitioned and
    sorted, so a large group spans many tasks. Only one count per partition and group goes through a window,
    and a row's number is its position in its partition plus the counts of the preceding partitions.
    If ``size_name`` is set, the group size is added as a column with that name.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "sorted-ranges",
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first_place"))
        .select(
            *keys,
            "_range",
            (preceding_count - col("_first_place") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    size_cols = [col("_size").alias(size_name)] if size_name else []
    row_number = (col("_place") + col("_offset")).alias(output_col)
    return join_null_safe(partitioned_df, offsets_df, [*keys, "_range"]).select(
        *df.columns, row_number, *size_cols
    )


def with_running_total(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row. The ordering must have no ties.

    As in ``with_row_number``, only one sum per range partition goes through a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        "sorted-ranges",
    )
    sums_df = partitioned_df.groupBy("_range").agg(F.sum(value_col).alias("_sum"))
    offsets_df = sums_df.select(
        "_range",
        (F.sum("_sum").over(Window.orderBy("_range")) - col("_sum")).alias("_before"),
    )
    running_total = col("_before") + F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(order_by)
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, running_total.alias(output_col)
    )


def with_global_position(
    df: DataFrame, group_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Replace the group and position columns with a 1-based global position, ordered by group, then position.

    Gaps within a group are preserved. Only one value per group is sorted, but the input is read twice.
    """
    span = F.max(position_col) - F.min(position_col) + 1
    spans_df = df.groupBy(group_col).agg(
        F.max(position_col).alias("_last"), span.alias("_span")
    )
    group_ends_df = with_running_total(spans_df, group_col, "_span", "_end")
    offsets_df = materialize(
        group_ends_df.select(group_col, (col("_end") - col("_last")).alias("_shift")),
        "shifts",
    )
    joined_df = lookup(df, offsets_df, [group_col], row_key=[position_col])
    return joined_df.select(
        (col(position_col) + col("_shift")).alias(output_col),
        *df.drop(group_col, position_col).columns,
    )

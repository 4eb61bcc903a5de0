"""Generic column profiling. Each function profiles all columns at once rather than running one job per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    map_from_arrays,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from flatlake.functions.arrays import typed_literal
from flatlake.operators.quantiles import QUARTILES, quantiles
from flatlake.operators.ranking import with_row_number
from flatlake.operators.reshape import to_long, with_null_row

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column. Blank strings are not treated as null."""
    counts = df.agg(count("*").alias("total_rows"), _non_null_counts(columns))
    return _null_shares(counts, [], "total_rows")


def null_counts_by_group(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Count nulls per column for each non-null value of each grouping column."""
    group_keys = ["group_column", "group_value"]
    counts = (
        to_long(df, columns, group_columns, "string", *group_keys)
        .filter(isnotnull("group_value"))
        .groupBy(*group_keys)
        .agg(count("*").alias("group_rows"), _non_null_counts(columns))
    )
    return _null_shares(counts, group_keys, "group_rows")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their ``frequency``."""
    values = to_long(df, [], columns, "string")
    return values.groupBy("column_name", "value").agg(count("*").alias("frequency"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with a per-column ``rank`` by descending frequency, then by string value with nulls last."""
    order_by = [desc("frequency"), asc_nulls_last("value")]
    return with_row_number(value_counts(df, columns), order_by, "rank", ["column_name"])


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count and how many values occur only once. Null counts as a value."""
    return (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("distinct_values"),
            count_if(col("frequency") == 1).alias("single_values"),
            bool_or(isnull("value")).alias("has_null"),
        )
    )


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only HLL sketches are shuffled."""
    sketches = (
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        for name in columns
    )
    totals = df.agg(_non_null_counts(columns), array(*sketches).alias("sketches"))
    sketch = get("sketches", "index")
    # Union the sketch with itself so the estimate uses only its registers and is independent of row order.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return totals.select(
        "sketches", posexplode("filled").alias("index", "column_name", "non_null_rows")
    ).select("column_name", "non_null_rows", estimate.alias("approx_distinct"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    values = to_long(with_null_row(df.select(*columns)), [], columns, "double")
    basic_stats = values.groupBy("column_name").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    summary = basic_stats.join(
        quantiles(values, ["column_name"], "value", QUARTILES), "column_name"
    )
    return summary.select(
        "column_name", "n", "mean", "stddev", "min", *QUARTILES, "max"
    )


def _non_null_counts(columns: Sequence[str]) -> Column:
    names = typed_literal(list(columns), "array<string>")
    return map_from_arrays(names, array(*map(count, columns))).alias("filled")


def _null_shares(
    counts: DataFrame, group_keys: Sequence[str], total_column: str
) -> DataFrame:
    null_count = col(total_column) - col("filled_rows")
    return counts.select(
        *group_keys, total_column, explode("filled").alias("column_name", "filled_rows")
    ).select(
        *group_keys,
        "column_name",
        total_column,
        null_count.alias("null_rows"),
        try_divide(100 * null_count, total_column).alias("null_pct")
    )

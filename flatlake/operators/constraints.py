"""Checks for integrity constraints that databases enforce but file-based tables do not.

All checks pre-aggregate by key before shuffling, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from flatlake.functions.arrays import all_of


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``total_rows``, ``null_rows`` (any null in the key) and ``repeated_rows`` among the rest.

    A primary key allows neither nulls nor duplicates. A unique constraint allows nulls, which are never equal in SQL.
    """
    keys_not_null = all_of(map(isnotnull, keys))
    row_count = col("_rows")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            zeroifnull(F.sum(row_count)).alias("total_rows"),
            zeroifnull(F.sum(when(~keys_not_null, row_count))).alias("null_rows"),
            zeroifnull(F.sum(when(keys_not_null & (row_count > 1), row_count))).alias(
                "repeated_rows"
            ),
        )
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``total_rows`` and the column's null count as ``null_rows``."""
    return df.agg(
        count("*").alias("total_rows"), count_if(isnull(column)).alias("null_rows")
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return each non-null foreign key value missing from ``parent_df``, with its row count as ``orphan_rows``."""
    key_counts_df = (
        child_df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("orphan_rows"))
    )
    return key_counts_df.join(parent_df.select(column).distinct(), column, "left_anti")

"""Reshaping operators: unpivoting columns and multi-hot encoding arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    stack,
)

from flatlake.functions.arrays import any_of


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str] | Mapping[str, Column],
    data_type: str,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``id_cols``, the column's name and its value.

    This lets one scan and one aggregation cover many columns. ``columns`` is a list of existing columns
    or a mapping of names to expressions. Null values are preserved.
    """
    if not isinstance(columns, Mapping):
        columns = {column: col(column) for column in columns}
    stack_args = [
        arg
        for label, column in columns.items()
        for arg in (lit(label), column.cast(data_type))
    ]
    return df.select(*id_cols, stack(lit(len(columns)), *stack_args).alias(name, value))


def multi_hot_encode(
    df: DataFrame, items: Column, prefix: str, tags_by_flag: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace the ``<prefix>_...`` columns with 0/1 flags, each set if ``items`` contains any of its tags."""
    flag_exprs = {
        name: any_of(array_contains("_items", tag) for tag in tags)
        for name, tags in tags_by_flag.items()
    }
    return (
        df.drop(*(name for name in df.columns if name.startswith(f"{prefix}_")))
        .withColumn("_items", coalesce(items, array()))
        .withColumns({name: flag.cast("int") for name, flag in flag_exprs.items()})
        .drop("_items")
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it gives every column a group even in an empty table."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def with_non_null_column(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column and drop the rows where it is null. A filter would evaluate an expensive expression twice."""
    return df.withColumn(output_col, explode(array_compact(array(value))))

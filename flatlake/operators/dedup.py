"""Duplicate detection and removal. All operators treat null keys as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from flatlake.operators.joins import anti_join_known
from flatlake.operators.ranking import with_row_number
from flatlake.sources.scratch import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans the row number filter as a window group limit on both sides of the shuffle. Each input
    partition emits one row per key, so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Keep the first row per key and add the key's row count as ``copies``."""
    first_rows_df = df.groupBy(*keys).agg(
        min_by(struct(*df.columns), order).alias("_first"), count("*").alias("copies")
    )
    return first_rows_df.select("_first.*", "copies")


def find_duplicates(
    df: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the rows that ``keep_first`` removes. Joining on the unique ``order`` column avoids skew."""
    first_rows_df = df.groupBy(*keys).agg(F.min(order).alias(order))
    return df.join(first_rows_df.select(order), order, "left_anti")


def first_unseen(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the batch's first row for each key that is not in the much larger ``existing_df``.

    The selection is materialized eagerly from keys alone, so the result does not change when ``existing_df`` grows.
    """
    first_rows_df = materialize(
        batch_df.groupBy(*keys).agg(F.min(order).alias(order)), "first-of-key"
    )
    new_row_ids_df = materialize(
        anti_join_known(first_rows_df, existing_df, keys).select(order), "first-unseen"
    )
    return batch_df.join(new_row_ids_df, order, "left_semi").select(*batch_df.columns)


def repeated_rows(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Return all rows with a duplicate key, adding ``copies`` and a ``copy_no`` ranked by the unique ``order``."""
    key_counts_df = df.groupBy(*keys).agg(
        F.min(order).alias(order), count("*").alias("copies")
    )
    unique_rows_df = key_counts_df.filter(col("copies") == 1).select(order)
    return with_row_number(
        df.join(unique_rows_df, order, "left_anti"),
        [order],
        "copy_no",
        keys,
        size_name="copies",
    )


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash as two 64-bit columns, for counting distinct rows without shuffling their contents."""
    # xxhash64 skips nulls, so include a null mask to distinguish which column holds a value.
    null_mask = array(*map(isnull, columns))
    values = struct(null_mask, *columns)
    return [
        xxhash64(lit(seed), values).alias(f"_fingerprint_{seed}") for seed in (1, 2)
    ]

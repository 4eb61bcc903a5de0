"""Null-safe joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from flatlake.functions.arrays import all_of
from flatlake.session import get_conf_bytes
from flatlake.sources import filesystem
from flatlake.sources.scratch import materialize

# Salts are hash-partitioned, so some collide. Using many salts per partition evens out the load.
_SALTS_PER_SHARE = 16


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns with null-safe equality, keeping the left side's key columns."""
    if not keys:
        raise ValueError("a join needs at least one key")
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, right_key) for key, right_key in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has one row per key.

    The lookup table must be no larger than its input files. If those are within the session's broadcast
    threshold, it is broadcast. Otherwise a salted shuffle join is used: each hot key is spread across as many
    partitions as it would fill, and only its lookup row is replicated to each of them.

    The salt is a hash of the ``row_key`` columns (all hashable columns by default). It blocks predicate pushdown,
    so filter ``df`` first. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)

    hot_keys_df = broadcast(_find_hot_keys(df, keys))
    num_salts = coalesce(col("_shares") * _SALTS_PER_SHARE, lit(1))
    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out exact duplicates.
    row_hash = xxhash64(spark_partition_id(), *(row_key or _get_hashable_columns(df)))
    salt = when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_lookup_df = join_null_safe(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", all_salts
    )
    joined_df = join_null_safe(
        salted_df.drop("_shares"),
        salted_lookup_df.drop("_shares"),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def anti_join_known(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized batch with few rows per key against a much larger table.

    A plain anti-join shuffles every distinct existing key. If the batch is small enough, it is broadcast first to
    prefilter the existing keys, so the large table is only scanned.
    """
    existing_keys_df = existing_df.select(*keys)
    if _fits_broadcast(batch_df):
        existing_keys_df = join_null_safe(
            existing_keys_df, broadcast(batch_df.select(*keys)), keys, "left_semi"
        )
    return join_null_safe(batch_df, existing_keys_df.distinct(), keys, "left_anti")


def _fits_broadcast(df: DataFrame) -> bool:
    return filesystem.is_input_within_size(
        df, get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that need multiple shuffle partitions, and how many. There are fewer such keys than partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_count"))
    partitions_per_key = ceil(
        col("_count") * num_partitions / key_counts_df.agg(F.sum("_count")).scalar()
    )
    return materialize(
        key_counts_df.select(*keys, partitions_per_key.alias("_shares")).filter(
            col("_shares") > 1
        ),
        "hot-keys",
    )

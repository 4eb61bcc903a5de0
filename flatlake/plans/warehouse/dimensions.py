"""Dimension loads and surrogate key lookups. Attributes are compared with null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from flatlake.operators.joins import join_null_safe, lookup
from flatlake.operators.ranking import with_row_number
from flatlake.plans.warehouse.tables import Table
from flatlake.sources.tables import Target


def build_dimension(listings: DataFrame, dimension: Table, target: Target) -> None:
    """Load the listings' distinct attribute combinations into an empty dimension, with keys starting at 1."""
    target.write(
        _assign_surrogate_keys(_members(listings, dimension), dimension, after=0),
        "append",
    )


def extend_dimension(listings: DataFrame, dimension: Table, target: Target) -> int:
    """Append new members to the dimension and return its previous maximum key, or 0 if it was empty."""
    existing_df = target.read(listings.sparkSession, dimension.schema)
    max_existing_id = existing_df.agg(zeroifnull(F.max(dimension.key))).first()[0]
    deduplicated_df = _deduplicate_members(existing_df, dimension)
    new_members_df = join_null_safe(
        _members(listings, dimension),
        deduplicated_df,
        dimension.attributes,
        "left_anti",
    )
    target.write(
        _assign_surrogate_keys(new_members_df, dimension, after=max_existing_id),
        "append",
    )
    return max_existing_id


def with_dimension_key(
    listings: DataFrame, dimension: Table, members_df: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each listing, using the lowest key for duplicate members."""
    return lookup(
        listings,
        _deduplicate_members(members_df, dimension),
        dimension.attributes,
        "left",
        row_key=["seq"],
    )


def _deduplicate_members(members_df: DataFrame, dimension: Table) -> DataFrame:
    return members_df.groupBy(*dimension.attributes).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def _members(listings: DataFrame, dimension: Table) -> DataFrame:
    return listings.groupBy(*dimension.attributes).agg(F.min("seq").alias("first_seq"))


def _assign_surrogate_keys(
    members_df: DataFrame, dimension: Table, after: int
) -> DataFrame:
    """Assign consecutive keys from ``after + 1``, in order of first appearance so they are deterministic."""
    numbered_df = with_row_number(members_df, ["first_seq"], "number")
    return numbered_df.select(
        (col("number") + after).alias(dimension.key), *dimension.attributes
    )

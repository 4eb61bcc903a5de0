"""Denormalized and aggregate views over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from flatlake.functions.listings import is_sale
from flatlake.operators.joins import lookup
from flatlake.operators.quantiles import medians
from flatlake.plans.warehouse.tables import (
    DIMENSIONS,
    LISTING_ATTRIBUTES,
    LISTING_FACT,
    Table,
    Warehouse,
)
from flatlake.sources.scratch import materialize

# Columns that distinguish fact rows even when listing ids are null or duplicated.
_FACT_COLUMNS = ("listing_id", "price_usd", "date_scraped")


def with_dimensions(
    facts_df: DataFrame, warehouse: Warehouse, *dimensions: Table
) -> DataFrame:
    """Left join dimension attributes onto fact rows. Null or unmatched keys yield null attributes."""
    for dimension in dimensions:
        facts_df = lookup(
            facts_df, warehouse.read(dimension), [dimension.key], "left", _FACT_COLUMNS
        )
    return facts_df


def denormalize_listings(warehouse: Warehouse) -> DataFrame:
    """Join each fact row to both dimensions and its flags. Assumes the warehouse constraints hold."""
    enriched_df = with_dimensions(warehouse.read(LISTING_FACT), warehouse, *DIMENSIONS)
    return enriched_df.join(warehouse.read(LISTING_ATTRIBUTES), "listing_id", "left")


def summarize_sales(warehouse: Warehouse) -> DataFrame:
    """Return sale listing counts and median prices by region, building type and metro mention.

    Each fact row is counted exactly once, even if the warehouse violates its constraints: unmatched
    dimension keys yield nulls, and attribute rows are deduplicated before the join.
    """
    metro_mentions_df = warehouse.read(LISTING_ATTRIBUTES).filter(
        col("near_metro_mentioned") & isnotnull("listing_id")
    )
    near_metro_df = metro_mentions_df.select(
        "listing_id", lit(True).alias("near_metro")
    ).distinct()
    sales_df = lookup(
        warehouse.read(LISTING_FACT).filter(is_sale()),
        near_metro_df,
        ["listing_id"],
        "left",
        _FACT_COLUMNS,
    )

    group_keys = ["region", "building_type", "near_metro"]
    measures = {
        "median_price_usd": "price_usd",
        "median_price_per_sqr": "price_per_sqr",
    }
    joined_df = with_dimensions(sales_df, warehouse, *DIMENSIONS).select(
        *group_keys, *measures.values()
    )
    summary_df = medians(
        materialize(joined_df.fillna({"near_metro": False}), "sale-facts"),
        group_keys,
        measures,
    )
    return summary_df.withColumnRenamed("row_count", "listings")

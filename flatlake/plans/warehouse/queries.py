"""Warehouse loads, checks and queries for a data directory. Loads run against a copy in scratch space."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from flatlake.plans.warehouse import checks, loading, screening, views
from flatlake.plans.warehouse.dimensions import extend_dimension
from flatlake.plans.warehouse.tables import (
    LOCATION_DIM,
    PROPERTY_DIM,
    TABLES,
    Table,
    Warehouse,
)
from flatlake.session import run_concurrently
from flatlake.sources.scratch import scratch_path
from flatlake.sources.tables import read_table


def _read_listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_extract")


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``data_dir``."""
    source_warehouse = Warehouse.in_folder(spark, data_dir)
    scratch_warehouse = Warehouse.in_folder(spark, scratch_path(spark, "warehouse"))
    run_concurrently(
        spark,
        *(
            partial(
                scratch_warehouse.write,
                table,
                source_warehouse.read(table),
                "errorifexists",
            )
            for table in tables
        )
    )
    return scratch_warehouse


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into an empty warehouse and return the denormalized listings."""
    warehouse_path = scratch_path(spark, "warehouse")
    loading.build_warehouse(_read_listing_extract(spark, data_dir), warehouse_path)
    return views.denormalize_listings(Warehouse.in_folder(spark, warehouse_path))


def merge_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the warehouse and return the inserted listings with any reused dimension keys."""
    merge_result = loading.merge_into_warehouse(
        _read_listing_extract(spark, data_dir),
        _create_scratch_warehouse(spark, data_dir, *TABLES),
    )

    def get_reused_key(dimension: Table) -> Column:
        return when(
            col(dimension.key) <= merge_result.last_ids[dimension], col(dimension.key)
        )

    return merge_result.inserted.select(
        "listing_id",
        "price_usd",
        LOCATION_DIM.key,
        PROPERTY_DIM.key,
        get_reused_key(LOCATION_DIM).alias("reused_location_id"),
        get_reused_key(PROPERTY_DIM).alias("reused_property_id"),
    )


def load_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract's new locations and return the location dimension with an ``is_new`` flag."""
    warehouse = _create_scratch_warehouse(spark, data_dir, LOCATION_DIM)
    max_existing_id = extend_dimension(
        _read_listing_extract(spark, data_dir),
        LOCATION_DIM,
        warehouse.targets[LOCATION_DIM.name],
    )
    return warehouse.read(LOCATION_DIM).withColumn(
        "is_new", col(LOCATION_DIM.key) > max_existing_id
    )


def fact_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract values that violate the fact table's primary key or column types."""
    return screening.find_type_violations(_read_listing_extract(spark, data_dir))


def rejected_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that a load would reject, with the rejection reason."""
    rejected_df = screening.validate_extract(
        _read_listing_extract(spark, data_dir)
    ).filter(isnotnull("reason"))
    return rejected_df.select("seq", "listing_id", "price_usd", "reason")


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, unique and not-null constraint."""
    return checks.check_constraints(Warehouse.in_folder(spark, data_dir))


def check_warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that have no parent row."""
    return checks.find_orphan_keys(Warehouse.in_folder(spark, data_dir))


def star_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale prices by region, building type and metro mention, joining all four tables."""
    return views.summarize_sales(Warehouse.in_folder(spark, data_dir))

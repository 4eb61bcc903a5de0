"""Extract validation and casting to the warehouse's column types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import DecimalType

from flatlake.functions.dates import parse_day_first
from flatlake.operators.dedup import find_duplicates
from flatlake.operators.reshape import to_long
from flatlake.plans.warehouse.tables import LISTING_FACT, TABLES
from flatlake.schema import BOOLEAN
from flatlake.sources.scratch import materialize

_DUPLICATE_KEY = "repeated_key"
_STORED = "stored"


def _lossy_conversions() -> dict[str, Column]:
    """Return the casts that yield null on failure, by column name. Decimals are rounded half up."""
    decimal_fields = [
        field
        for field in LISTING_FACT.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return {
        **{
            field.name: col(field.name).try_cast(field.dataType)
            for field in decimal_fields
        },
        "published_date": parse_day_first(col("published_date")),
    }


def _cast_failure_conditions() -> dict[str, Column]:
    return {
        name: isnotnull(name) & isnull(cast_expr)
        for name, cast_expr in _lossy_conversions().items()
    }


def _row_rejection_reason() -> Column:
    """Return the rejection reason from row-level checks alone, or null if they all pass."""
    return (
        when(isnull("listing_id"), "null_key")
        .when(isnull("price_usd"), "null_price")
        .when(_cast_failure_conditions()["price_usd"], "price_overflow")
    )


def cast_to_warehouse_types(extract: DataFrame) -> DataFrame:
    """Cast the extract's columns to their warehouse types."""
    boolean_columns = [
        field.name
        for table in TABLES
        for field in table.schema
        if field.dataType == BOOLEAN
    ]
    return extract.withColumns(
        {**_lossy_conversions(), **{name: col(name) != 0 for name in boolean_columns}}
    )


def validate_extract(
    extract: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows, leaving the other columns unchanged.

    For each listing, the first row with a non-null id and a valid price is accepted. That row is dropped
    if its id is already in ``existing_df``. Duplicates and existing rows are detected on key columns only,
    so full rows are shuffled at most once, on their unique ``seq``, and not at all if few are affected.
    """
    valid_keys_df = extract.filter(isnull(_row_rejection_reason())).select(
        "seq", "listing_id"
    )
    row_status_df = find_duplicates(valid_keys_df, ["listing_id"]).select(
        "seq", lit(_DUPLICATE_KEY).alias("_mark")
    )
    if existing_df is not None:
        first_rows_df = valid_keys_df.groupBy("listing_id").agg(
            F.min("seq").alias("seq")
        )
        already_loaded_df = first_rows_df.join(
            existing_df.select("listing_id").distinct(), "listing_id", "left_semi"
        )
        row_status_df = row_status_df.unionByName(
            already_loaded_df.select("seq", lit(_STORED).alias("_mark"))
        )
    return (
        extract.join(materialize(row_status_df, "screening-marks"), "seq", "left")
        .filter(~col("_mark").eqNullSafe(_STORED))
        .select(
            *extract.columns, coalesce(_row_rejection_reason(), "_mark").alias("reason")
        )
    )


def cast_failure_flags() -> Column:
    """Return a struct with one flag per lossy cast, true if the value fails to cast and becomes null."""
    return struct(
        *(
            cast_failed.alias(name)
            for name, cast_failed in _cast_failure_conditions().items()
        )
    )


def find_type_violations(extract: DataFrame) -> DataFrame:
    """Return one row per extract row and column that violates the fact table's primary key or types."""
    violation_exprs = {
        name: when(cast_failed, "bad_date" if name == "published_date" else "overflow")
        for name, cast_failed in _cast_failure_conditions().items()
    }
    violation_exprs["listing_id"] = when(isnull("listing_id"), "null_key")
    row_checks_df = to_long(
        extract, ["seq", "listing_id"], violation_exprs, "string", value="problem"
    )
    duplicates_df = find_duplicates(
        extract.filter(isnotnull("listing_id")).select("seq", "listing_id"),
        ["listing_id"],
    )
    duplicate_violations_df = duplicates_df.withColumns(
        {"column_name": lit("listing_id"), "problem": lit(_DUPLICATE_KEY)}
    )
    violations_df = row_checks_df.filter(isnotnull("problem")).unionByName(
        duplicate_violations_df
    )
    return violations_df.select("seq", "column_name", "problem", "listing_id")

"""Full and incremental loads of an extract into the star schema."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnotnull, isnull, struct

from flatlake.operators.dedup import fingerprint
from flatlake.plans.warehouse import screening
from flatlake.plans.warehouse.checks import enforce_constraints
from flatlake.plans.warehouse.dimensions import (
    build_dimension,
    extend_dimension,
    with_dimension_key,
)
from flatlake.plans.warehouse.tables import (
    BUILDS_DIR,
    DIMENSIONS,
    LISTING_ATTRIBUTES,
    LISTING_FACT,
    REJECTED_ROWS,
    Table,
    Warehouse,
)
from flatlake.schema import DATABASE_EXTRACT, conform_to_schema, require_columns
from flatlake.session import run_concurrently
from flatlake.sources.parts import Parts

log = logging.getLogger(__name__)

_LOADED_COLUMNS = ("seq", *DATABASE_EXTRACT.names)


class MergeResult(NamedTuple):
    """The fact rows inserted by a merge, and each dimension's maximum key before the merge."""

    inserted: DataFrame
    last_ids: dict[Table, int]


def build_warehouse(extract: DataFrame, folder: str) -> dict[str, int]:
    """Rebuild all tables from the extract and publish them to ``folder`` if all constraint checks pass.

    The previous build stays current and valid until then. Invalid rows are quarantined with a rejection
    reason. Returns the number of loaded values per column that failed to cast and were set to null.
    """
    valid_df, rejected_df = _split_valid_and_rejected(extract)
    listings = screening.cast_to_warehouse_types(
        valid_df.withColumn("misfit", screening.cast_failure_flags())
    )
    cast_columns = listings.schema["misfit"].dataType.names
    cast_failures = Observation()
    count_exprs = (count_if(f"misfit.{name}").alias(name) for name in cast_columns)

    with Parts(extract.sparkSession, f"{folder}/{BUILDS_DIR}").adding() as build_path:
        warehouse = Warehouse.in_folder(extract.sparkSession, build_path)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.write, LISTING_ATTRIBUTES, listings, "append"),
            partial(warehouse.write, REJECTED_ROWS, rejected_df, "append"),
            *(
                partial(build_dimension, listings, table, warehouse.targets[table.name])
                for table in DIMENSIONS
            ),
        )
        warehouse.write(
            LISTING_FACT,
            _with_dimension_keys(listings, warehouse).observe(
                cast_failures, *count_exprs
            ),
            "append",
        )
        enforce_constraints(warehouse)
    log.info(
        "published %s; values that didn't fit their type: %s",
        build_path,
        cast_failures.get,
    )
    return cast_failures.get


def merge_into_warehouse(extract: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Insert listings missing from the fact table. Existing rows, including rejected rows, are never updated.

    The load is idempotent: every earlier write skips existing rows, and the fact row, written last,
    marks a listing as loaded. A rerun after a failure at any point completes the load without duplicates.
    """
    new_rows_df, rejected_df = _split_valid_and_rejected(
        extract, stored=warehouse.read(LISTING_FACT)
    )
    listings = screening.cast_to_warehouse_types(new_rows_df)
    _, _, *max_existing_ids = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.write,
            LISTING_ATTRIBUTES,
            _exclude_existing_keys(listings, warehouse, LISTING_ATTRIBUTES),
            "append",
        ),
        partial(
            warehouse.write,
            REJECTED_ROWS,
            _filter_new_rejections(rejected_df, warehouse),
            "append",
        ),
        *(
            partial(extend_dimension, listings, table, warehouse.targets[table.name])
            for table in DIMENSIONS
        ),
    )
    facts_df = _with_dimension_keys(listings, warehouse).select(
        *LISTING_FACT.schema.names
    )
    warehouse.write(LISTING_FACT, facts_df, "append")
    log.info("inserted %d listings", new_rows_df.count())
    return MergeResult(facts_df, dict(zip(DIMENSIONS, max_existing_ids)))


def _split_valid_and_rejected(
    extract: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the extract into rows to load and rejected rows. Each downstream write reads only the columns it needs."""
    require_columns(extract, _LOADED_COLUMNS, "the extract")
    validated_df = screening.validate_extract(extract.select(*_LOADED_COLUMNS), stored)
    return validated_df.filter(isnull("reason")), conform_to_schema(
        validated_df.filter(isnotnull("reason")), REJECTED_ROWS.schema
    )


def _filter_new_rejections(rejected_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    row_fingerprint = struct(*fingerprint(REJECTED_ROWS.schema.names)).alias(
        "_identity"
    )
    return rejected_df.select("*", row_fingerprint).join(
        warehouse.read(REJECTED_ROWS).select(row_fingerprint), "_identity", "left_anti"
    )


def _exclude_existing_keys(
    listings: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    return listings.join(
        warehouse.read(table).select(table.key).distinct(), table.key, "left_anti"
    )


def _with_dimension_keys(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    for dimension in DIMENSIONS:
        listings = with_dimension_key(listings, dimension, warehouse.read(dimension))
    return listings

"""Constraint checks for the star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flatlake.operators.constraints import check_key, check_not_null, find_orphans
from flatlake.operators.reshape import to_long
from flatlake.plans.warehouse.tables import (
    DIMENSIONS,
    FOREIGN_KEYS,
    LISTING_FACT,
    TABLES,
    Table,
    Warehouse,
)
from flatlake.session import run_concurrently


class ConstraintViolation(RuntimeError):
    """Raised when the warehouse violates a constraint."""


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Return the number of violating rows for each table's primary key, unique and not-null constraints."""
    table_dfs = {table: warehouse.read(table) for table in TABLES}
    reports = [
        *(
            _unpivot_rule_counts(
                table,
                check_key(table_dfs[table], [table.key]),
                key_null="null_rows",
                key_repeated="repeated_rows",
            )
            for table in TABLES
        ),
        *(
            _unpivot_rule_counts(
                table,
                check_key(table_dfs[table], table.attributes),
                attributes_repeated="repeated_rows",
            )
            for table in DIMENSIONS
        ),
        _unpivot_rule_counts(
            LISTING_FACT,
            check_not_null(table_dfs[LISTING_FACT], "price_usd"),
            price_null="null_rows",
        ),
    ]
    passed = (col("bad_rows") == 0).alias("passed")
    return reduce(DataFrame.unionByName, reports).select(
        "table_name", "rule", "total_rows", "bad_rows", passed
    )


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Return each foreign key value that is missing from its parent table, with its row count."""
    reports = (
        find_orphans(warehouse.read(child), warehouse.read(parent), parent.key).select(
            lit(child.name).alias("table_name"),
            lit(parent.key).alias("column_name"),
            col(parent.key).cast("string").alias("key_value"),
            "orphan_rows",
        )
        for child, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, reports)


def enforce_constraints(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if any check fails, listing every violated rule and foreign key."""
    failed_rules, orphan_counts = run_concurrently(
        warehouse.spark,
        lambda: check_constraints(warehouse)
        .filter(~col("passed"))
        .select("table_name", "rule", "bad_rows")
        .collect(),
        lambda: find_orphan_keys(warehouse)
        .groupBy("table_name", "column_name")
        .sum("orphan_rows")
        .collect(),
    )
    violations = [
        *(f"{table}: {rule} in {count} rows" for table, rule, count in failed_rules),
        *(
            f"{table}: {column} has no parent in {count} rows"
            for table, column, count in orphan_counts
        ),
    ]
    if violations:
        raise ConstraintViolation("; ".join(sorted(violations)))


def _unpivot_rule_counts(
    table: Table, counts_df: DataFrame, **count_column_by_rule: str
) -> DataFrame:
    violation_counts = {
        rule: col(count_column) for rule, count_column in count_column_by_rule.items()
    }
    return to_long(
        counts_df, ["total_rows"], violation_counts, "long", "rule", "bad_rows"
    ).withColumn("table_name", lit(table.name))

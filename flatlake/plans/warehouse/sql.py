"""Independent DuckDB SQL implementations of the warehouse queries, used as a reference in tests."""

from flatlake.plans.cleaning.sql import PUBLISHED_DAY
from flatlake.plans.warehouse.tables import (
    DIMENSIONS,
    FOREIGN_KEYS,
    LOCATION_DIM,
    PROPERTY_DIM,
    TABLES,
    Table,
)
from flatlake.schema import FLAGS

_union = "\nUNION ALL ".join

_DECIMALS = {
    name: f"try_cast(try_cast({name}::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL({precision}, 2))"
    for name, precision in (
        ("ceiling_height", 3),
        ("price_usd", 12),
        ("price_per_sqr", 10),
    )
}
_CONVERSIONS = ", ".join(
    [
        *(f"{cast_sql} AS {name}" for name, cast_sql in _DECIMALS.items()),
        *(
            f"{name} <> 0 AS {name}"
            for name in (*FLAGS, "furnished", "negotiable", "commission")
        ),
        f"{PUBLISHED_DAY} AS published_date",
    ]
)
_LOADABLE_ROWS = f"""
SELECT * REPLACE ({_CONVERSIONS})
FROM (FROM listing_extract WHERE listing_id IS NOT NULL AND {_DECIMALS["price_usd"]} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq) = 1)"""


def _min_key_sql(dimension: Table, dimension_relation: str, outer_alias: str) -> str:
    match_condition = " AND ".join(
        f"m.{name} IS NOT DISTINCT FROM {outer_alias}.{name}"
        for name in dimension.attributes
    )
    return f"(SELECT min({dimension.key}) FROM {dimension_relation} m WHERE {match_condition})"


def _new_members_sql(
    dimension: Table, source_relation: str, dimension_relation: str
) -> str:
    attributes = ", ".join(dimension.attributes)
    return f"""(
    SELECT (SELECT coalesce(max({dimension.key}), 0) FROM {dimension_relation})
               + row_number() OVER (ORDER BY min(seq)) AS {dimension.key}, {attributes}
    FROM {source_relation} r WHERE {_min_key_sql(dimension, dimension_relation, "r")} IS NULL GROUP BY {attributes})"""


def _new_key_sql(dimension: Table, dimension_relation: str) -> str:
    return _min_key_sql(
        dimension, _new_members_sql(dimension, "loaded", dimension_relation), "loaded"
    )


LOAD_LOCATION_DIM = f"""
SELECT *, false AS is_new FROM location_dim
UNION ALL SELECT *, true FROM {_new_members_sql(LOCATION_DIM, "listing_extract", "location_dim")}"""

BUILD_STAR_SCHEMA = f"""
WITH loaded AS ({_LOADABLE_ROWS})
SELECT listing_id, {_new_key_sql(PROPERTY_DIM, "(FROM property_dim LIMIT 0)")} AS property_dim_id,
       {_new_key_sql(LOCATION_DIM, "(FROM location_dim LIMIT 0)")} AS location_dim_id,
       rooms, total_area_m2, floor, total_floors, build_year, age, ceiling_height, seller_type, price_usd,
       price_per_sqr, listing_type, negotiable, commission, date_scraped, published_date, url, description,
       region, district, housing_type, building_type, layout, bathroom, furnished, renovation,
       {", ".join(FLAGS)}
FROM loaded"""

MERGE_STAR_SCHEMA = f"""
WITH loaded AS (FROM ({_LOADABLE_ROWS}) ANTI JOIN listing_fact USING (listing_id))
SELECT listing_id, price_usd, coalesce(reused_location_id, new_location_id) AS location_dim_id,
       coalesce(reused_property_id, new_property_id) AS property_dim_id,
       reused_location_id, reused_property_id
FROM (SELECT *, {_min_key_sql(LOCATION_DIM, "location_dim", "loaded")} AS reused_location_id,
                {_min_key_sql(PROPERTY_DIM, "property_dim", "loaded")} AS reused_property_id,
                {_new_key_sql(LOCATION_DIM, "location_dim")} AS new_location_id,
                {_new_key_sql(PROPERTY_DIM, "property_dim")} AS new_property_id
      FROM loaded)"""

REJECTED_EXTRACT_ROWS = f"""
SELECT seq, listing_id, price_usd,
       CASE WHEN listing_id IS NULL THEN 'null_key'
            WHEN {_DECIMALS["price_usd"]} IS NULL THEN 'price_overflow' ELSE 'repeated_key' END AS reason
FROM listing_extract ANTI JOIN ({_LOADABLE_ROWS}) USING (seq)"""

FACT_TYPE_VIOLATIONS = _union(
    f"""SELECT seq, '{column}' AS column_name, '{problem}' AS problem, listing_id
        FROM (SELECT *, min(seq) OVER (PARTITION BY listing_id) AS first_seq FROM listing_extract)
        WHERE {predicate}"""
    for column, problem, predicate in [
        ("listing_id", "null_key", "listing_id IS NULL"),
        ("listing_id", "repeated_key", "listing_id IS NOT NULL AND seq > first_seq"),
        *(
            (c, "overflow", f"{c} IS NOT NULL AND {cast_sql} IS NULL")
            for c, cast_sql in _DECIMALS.items()
        ),
        (
            "published_date",
            "bad_date",
            f"published_date IS NOT NULL AND {PUBLISHED_DAY} IS NULL",
        ),
    ]
)


def _is_duplicate_sql(columns: list[str]) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"{all_not_null} AND count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"


CHECK_WAREHOUSE_CONSTRAINTS = _union(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS total_rows,
               count(*) FILTER (bad) AS bad_rows, bad_rows = 0 AS passed
        FROM (SELECT {predicate} AS bad FROM {table})"""
    for table, rule, predicate in [
        *((table.name, "key_null", f"{table.key} IS NULL") for table in TABLES),
        *(
            (table.name, "key_repeated", _is_duplicate_sql([table.key]))
            for table in TABLES
        ),
        *(
            (table.name, "attributes_repeated", _is_duplicate_sql(table.attributes))
            for table in DIMENSIONS
        ),
        ("listing_fact", "price_null", "price_usd IS NULL"),
    ]
)

CHECK_WAREHOUSE_ORPHANS = _union(
    f"""SELECT '{child.name}' AS table_name, '{parent.key}' AS column_name,
               {parent.key}::VARCHAR AS key_value, count(*) AS orphan_rows
        FROM {child.name} ANTI JOIN {parent.name} USING ({parent.key})
        WHERE {parent.key} IS NOT NULL GROUP BY {parent.key}"""
    for child, parent in FOREIGN_KEYS
)

STAR_MARKET_SUMMARY = """
SELECT region, building_type, near_metro, count(*) AS listings,
       median(price_usd::DOUBLE) AS median_price_usd, median(price_per_sqr::DOUBLE) AS median_price_per_sqr
FROM (SELECT *, EXISTS (FROM listing_attributes a
                        WHERE a.listing_id = f.listing_id AND near_metro_mentioned) AS near_metro
      FROM listing_fact f WHERE listing_type = 'Sale')
LEFT JOIN location_dim USING (location_dim_id) LEFT JOIN property_dim USING (property_dim_id)
GROUP BY region, building_type, near_metro"""

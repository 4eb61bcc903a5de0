"""Independent DuckDB SQL reference implementations of the profiling queries, used for comparison in tests."""

from flatlake.plans.cleaning.sql import (
    CLASSIFY_SALE_RENT,
    CLEANING_STEPS,
    NORMALIZE_DISTRICTS,
    PRICE_USD,
    PUBLISHED_DAY,
    STANDARDIZE_CATEGORIES,
)
from flatlake.plans.market.sql import histogram_sql
from flatlake.plans.profiling.queries import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from flatlake.schema import CATEGORY_COLUMNS, LISTING, SPARSE_COLUMNS

_union = "\nUNION ALL ".join

_LISTINGS_WITH_USD_PRICE = f"(SELECT *, {PRICE_USD} AS price_usd FROM raw_listings)"

FIRST_LISTINGS = "SELECT * FROM raw_listings ORDER BY seq LIMIT 5"

NULL_PROFILE = _union(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows,
               100 * null_rows / nullif(total_rows, 0) AS null_pct
        FROM raw_listings"""
    for c in LISTING.names
)

NULL_SHARE_BY_GROUP = _union(
    f"""SELECT '{group}' AS group_column, {group} AS group_value, '{c}' AS column_name,
               count(*) AS group_rows, count(*) - count({c}) AS null_rows,
               100 * null_rows / group_rows AS null_pct
        FROM raw_listings WHERE {group} IS NOT NULL GROUP BY {group}"""
    for group in ("region", "housing_type")
    for c in LISTING.names
)


def _value_counts_sql(columns) -> str:
    return _union(
        f"""SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS frequency
            FROM raw_listings GROUP BY {c}""" for c in columns
    )


VALUE_FREQUENCIES = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value NULLS LAST) AS rank
FROM ({_value_counts_sql(CATEGORICAL_COLUMNS)})"""

DISTINCT_VALUE_COUNTS = f"""
SELECT column_name, count(*) AS distinct_values, count(*) FILTER (frequency = 1) AS single_values,
       count(value) < count(*) AS has_null
FROM ({_value_counts_sql(["listing_id", *CATEGORICAL_COLUMNS])}) GROUP BY column_name"""

NUMERIC_SUMMARY = _union(
    f"""SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
               quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
        FROM (SELECT {c}::DOUBLE AS x FROM raw_listings)"""
    for c in NUMERIC_COLUMNS
)

_LOG_VALUES = _union(
    f"SELECT '{c}' AS measure, {num_bins} AS bins, log10({c}::DOUBLE + 1) AS x FROM {_LISTINGS_WITH_USD_PRICE} WHERE {c} > -1"
    for c, num_bins in (("price_usd", 100), ("total_area_m2", 100), ("floor", 17))
)

LOG_HISTOGRAMS = f"SELECT measure, bin, bin_low, bin_high, listings FROM ({histogram_sql(_LOG_VALUES, 'measure')})"

_CLEANED_SUMMARIES = _union(
    f"""SELECT '{c}' AS column_name, (count(*) - count(x))::DOUBLE AS "nulls", count(x)::DOUBLE AS n, avg(x) AS mean,
               stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS max
        FROM (SELECT ({expr})::DOUBLE AS x FROM {cte_name})"""
    for c, expr, cte_name in (
        ("total_area_m2", "total_area_m2", "s7"),
        ("floor", "floor", "s7"),
        ("build_year", "build_year", "s9"),
        ("age", "if(build_year BETWEEN 1900 AND 2026, 2026 - build_year, NULL)", "s9"),
        ("ceiling_height", "ceiling_height", "s9"),
    )
)

_CLEANED_LOG_VALUES = _union(
    f"SELECT '{c}' AS measure, {num_bins} AS bins, log10({c}::DOUBLE + 1) AS x FROM s7 WHERE {c} > -1"
    for c, num_bins in (("total_area_m2", 100), ("floor", 17))
)

CLEANED_LISTING_PROFILE = f"""
WITH {CLEANING_STEPS}
SELECT column_name, statistic, 0 AS bin, NULL AS bin_low, NULL AS bin_high, value
FROM ({_CLEANED_SUMMARIES}) UNPIVOT INCLUDE NULLS (value FOR statistic IN (* EXCLUDE column_name))
UNION ALL SELECT measure, 'log_bin', bin, bin_low, bin_high, listings FROM ({histogram_sql(_CLEANED_LOG_VALUES, "measure")})"""

_VALIDATION_RULES = {
    "listing_id": "regexp_full_match(listing_id, '[A-Za-z0-9]{5}')",
    "seller_type": "seller_type IN ('private', 'business')",
    "housing_type": "housing_type IN ('resale', 'new building')",
    "building_type": "building_type IN ('panel', 'brick', 'monolith')",
    "layout": "layout IN ('adjacent', 'separate', 'Смежно-раздельная')",
    "bathroom": "bathroom IN ('separate', 'combined')",
    "renovation": "renovation IN ('euro renovation', 'average condition', 'designer renovation')",
    "currency": "currency IN ('USD', 'UZS')",
    **{flag: f"{flag} IN (0, 1)" for flag in ("furnished", "commission", "negotiable")},
    "rooms": "rooms >= 1",
    "floor": "floor >= 1",
    "total_floors": "total_floors >= 2",
    "living_area_m2": "living_area_m2 BETWEEN 10 AND 200",
    "kitchen_area_m2": "kitchen_area_m2 BETWEEN 4 AND 30",
    "total_area_m2": "total_area_m2 BETWEEN 15 AND 500",
    "build_year": "build_year BETWEEN 1950 AND 2026",
    "ceiling_height": "ceiling_height BETWEEN 2.5 AND 4",
    "price": f"{PRICE_USD} BETWEEN 500 AND 2000000",
    "published_date": f"{PUBLISHED_DAY} IS NOT NULL",
}

CHECK_DATA_DICTIONARY = _union(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows, count(*) FILTER ({predicate}) AS valid_rows,
               count({c}) - valid_rows AS invalid_rows,
               min(seq) FILTER ({c} IS NOT NULL AND NOT ({predicate})) AS first_invalid_seq
        FROM raw_listings"""
    for c, predicate in _VALIDATION_RULES.items()
)

DUPLICATE_AUDIT = """
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS copied_rows,
       distinct_ids, distinct_rows - distinct_ids AS repeated_id_rows, distinct_id_sources
FROM (SELECT
    (SELECT count(*) FROM raw_listings) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM raw_listings)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT listing_id FROM raw_listings)) AS distinct_ids,
    (SELECT count(*) FROM (SELECT DISTINCT listing_id, source FROM raw_listings)) AS distinct_id_sources)"""

REPEATED_LISTING_ROWS = """
SELECT seq, listing_id, count(*) OVER (PARTITION BY listing_id) AS copies,
       row_number() OVER (PARTITION BY listing_id ORDER BY seq) AS copy_no,
       source, price, currency, date_scraped, url
FROM raw_listings QUALIFY copies > 1"""

KEYWORD_AUDIT = f"""
SELECT listing_type, count(*) AS listings,
       count(*) FILTER (rent_score > 0 AND sale_score > 0) AS both_keywords,
       count(*) FILTER (rent_score = 0 AND sale_score = 0) AS no_keywords
FROM ({CLASSIFY_SALE_RENT}) GROUP BY listing_type"""

SUSPECT_LISTINGS = _union(
    f"""SELECT seq, '{reason}' AS reason, listing_id, price_usd, total_area_m2, rooms, floor, total_floors,
               url, description
        FROM {_LISTINGS_WITH_USD_PRICE} WHERE {predicate}"""
    for reason, predicate in {
        "no_price": "price IS NULL",
        "price_3000_30000": "price_usd > 3000 AND price_usd < 30000",
        "price_3000_5000": "price_usd > 3000 AND price_usd < 5000",
        "area_over_125": "total_area_m2 > 125",
        "floor_over_30": "floor > 30",
    }.items()
)

MISSINGNESS_VS_PRICE = _union(
    f"""SELECT '{c}' AS column_name, {c} IS NULL AS is_missing, count(*) AS listings,
               avg(price_usd) AS mean_price_usd, median(price_usd) AS median_price_usd
        FROM {_LISTINGS_WITH_USD_PRICE} WHERE price IS NOT NULL GROUP BY is_missing"""
    for c in SPARSE_COLUMNS
)

CURRENCY_AUDIT = f"""
SELECT currency, count(*) AS listings, min(price_usd) AS min_price_usd,
       median(price_usd) AS median_price_usd, max(price_usd) AS max_price_usd
FROM {_LISTINGS_WITH_USD_PRICE} WHERE price IS NOT NULL GROUP BY currency"""

_UNMAPPED = _union(
    f"""SELECT '{c}' AS column_name, r.{c} AS value, count(*) AS frequency
        FROM raw_listings r JOIN standard s USING (seq)
        WHERE r.{c} IS NOT NULL AND s.{c} IS NULL GROUP BY r.{c}"""
    for c in CATEGORY_COLUMNS
)

UNMAPPED_CATEGORIES = f"WITH standard AS ({STANDARDIZE_CATEGORIES}) {_UNMAPPED}"

_CATEGORY_COUNTS = _union(
    f"""SELECT '{c}' AS column_name, s.{c} AS category, count(*) AS listings, count(DISTINCT r.{c}) AS spellings
        FROM raw_listings r JOIN standard s USING (seq) GROUP BY s.{c}"""
    for c in CATEGORY_COLUMNS
)

STANDARD_CATEGORY_COUNTS = (
    f"WITH standard AS ({STANDARDIZE_CATEGORIES}) {_CATEGORY_COUNTS}"
)

DISTRICT_SPELLINGS = f"""
SELECT district, sum(n)::BIGINT AS listings, count(raw_district) AS spellings,
       first(raw_district ORDER BY n DESC, raw_district NULLS FIRST) AS commonest_spelling
FROM (SELECT district, raw_district, count(*) AS n FROM ({NORMALIZE_DISTRICTS}) GROUP BY ALL)
GROUP BY district"""

"""Independent DuckDB SQL reference implementations of the cleaning queries, used in tests."""

from flatlake.schema import (
    AMENITY_TAGS,
    ANALYSIS_EXTRACT,
    CATEGORY_COLUMNS,
    CLEAN_LISTING,
    DATABASE_EXTRACT,
    LISTING,
    NEARBY_TAGS,
    SPARSE_COLUMNS,
    TEXT,
    flag_name,
)


def _trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _matching_terms(list_name: str, text: str) -> str:
    return f"""vocabulary WHERE list_name = '{list_name}'
        AND CASE match_kind WHEN 'equals' THEN {text} = term ELSE contains({text}, term) END"""


def _lookup(list_name: str, text: str) -> str:
    return f"(SELECT maps_to FROM {_matching_terms(list_name, text)} ORDER BY term_id LIMIT 1)"


def _keyword_score(list_name: str) -> str:
    description_matches, url_matches = (
        f"(SELECT count(DISTINCT term) FROM {_matching_terms(list_name, f'lower({column})')})"
        for column in ("description", "url")
    )
    return f"(3 * {description_matches} + {url_matches})::INT"


def _items(column: str) -> str:
    return f"list_transform(string_split(coalesce({column}, ''), ','), lambda item: {_trim('item')})"


def _area_limits(table: str) -> str:
    return f"""
    SELECT quantile_cont(total_area_m2, 0.25) AS area_q1, quantile_cont(total_area_m2, 0.75) AS area_q3,
           greatest(10, area_q1 - 1.5 * (area_q3 - area_q1)) AS area_lower
    FROM {table} WHERE rooms < 7"""


def csv_round_trip_columns(schema) -> str:
    """Build a select list that mimics a CSV round trip, where empty strings are read back as null."""
    return ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == TEXT else f.name
        for f in schema
    )


PRICE_USD = "CASE WHEN currency = 'UZS' THEN round_even(price / 12700 * 10, 0) / 10 ELSE price END"

PUBLISHED_DAY = r"""CASE WHEN regexp_full_match(published_date, '\d\d/\d\d/\d{4}')
    THEN try_strptime(published_date, '%d/%m/%Y')::DATE END"""

_FIRST_PER_ID = "QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq) = 1"

_CLASSIFIED = f"""
SELECT *, CASE WHEN price_usd >= 10000 OR sale_score > rent_score AND price_usd >= 2000
               THEN 'Sale' ELSE 'Rent' END AS listing_type
FROM (SELECT *, {PRICE_USD} AS price_usd,
             {_keyword_score("rent_word")} AS rent_score, {_keyword_score("sale_word")} AS sale_score
      FROM raw_listings WHERE price IS NOT NULL)"""

_CAPPED = f"""
SELECT *, CASE WHEN listing_type = 'Sale' AND total_area_m2 > 0
               THEN round_even(price_usd / total_area_m2 * 100, 0) / 100 END AS price_per_sqr
FROM ({_CLASSIFIED}) WHERE price_per_sqr IS NULL OR price_per_sqr <= 50000"""

DEDUP_KEEP_FIRST = f"""
SELECT *, count(*) OVER (PARTITION BY listing_id) AS copies FROM raw_listings {_FIRST_PER_ID}"""

PRICES_TO_USD = f"""
SELECT seq, listing_id, price, currency, {PRICE_USD} AS price_usd FROM raw_listings WHERE price IS NOT NULL"""

CLASSIFY_SALE_RENT = f"""
SELECT seq, listing_id, price_usd, rent_score, sale_score, listing_type FROM ({_CLASSIFIED})"""

PRICE_PER_AREA_CAP = f"""
SELECT seq, listing_id, listing_type, price_usd, total_area_m2, price_per_sqr FROM ({_CAPPED})"""

FILTER_IMPLAUSIBLE_SIZES = f"""
SELECT seq, listing_id, rooms, total_area_m2, floor, total_floors, area_q1, area_q3, area_lower
FROM raw_listings JOIN ({_area_limits("raw_listings")}) ON total_area_m2 BETWEEN area_lower AND 400
WHERE rooms < 7 AND floor < 100 AND total_floors < 100"""

STANDARDIZE_CATEGORIES = f"""
WITH searched AS (
    SELECT seq, housing_type, lower({_trim("building_type")}) AS building_type,
           lower({_trim("layout")}) AS layout, replace(lower({_trim("bathroom")}), '.', '') AS bathroom,
           lower({_trim("renovation")}) AS renovation
    FROM raw_listings)
SELECT seq, {", ".join(_lookup(name, "searched." + name) + " AS " + name for name in CATEGORY_COLUMNS)}
FROM searched"""

NORMALIZE_DISTRICTS = rf"""
WITH folded AS (
    SELECT seq, district AS raw_district, lower({_trim("district")}) AS name,
           (SELECT map(list(term), list(maps_to)) FROM vocabulary WHERE list_name = 'translit') AS latin
    FROM raw_listings),
bare AS (
    SELECT *, name.replace(' district', '').replace(' район', '')
                  .replace('ский', '').replace('ская', '').replace('ское', '') AS stem
    FROM folded),
spelled AS (
    SELECT *, stem.string_split('').list_transform(lambda c: coalesce(latin[c], c)).array_to_string('')
                  .regexp_replace('[\pZ\t-\r\x85]+', ' ', 'g').trim(' ').string_split('') AS letters
    FROM bare)
SELECT seq, raw_district, CASE
    WHEN name IS NULL OR name = '' OR contains(name, 'css') THEN NULL
    WHEN EXISTS (FROM {_matching_terms("district_override", "name")})
        THEN {_lookup("district_override", "name")}
    ELSE array_to_string(list_transform(
        letters, lambda c, i: if(i > 1 AND regexp_matches(letters[i - 1], '\pL'), c, upper(c))), '')
    END AS district
FROM spelled"""

LISTING_FEATURES = f"""
SELECT seq, build_year, CASE WHEN build_year BETWEEN 1900 AND 2026 THEN 2026 - build_year END AS age,
       coalesce(regexp_matches(lower(description), 'metro|метро')
                OR regexp_matches(lower(url), 'metro|метро'), false)::INT AS near_metro_mentioned,
       floor / nullif(total_floors, 0) AS floor_ratio,
       (date_scraped - {PUBLISHED_DAY})::INT AS days_since_posted
FROM raw_listings"""

_FLAG_COLUMNS = ", ".join(
    f"list_contains({prefix}_items, '{tag}')::INT AS {flag_name(prefix, tag)}"
    for prefix, tags in (("amenity", AMENITY_TAGS), ("nearby", NEARBY_TAGS))
    for tag in tags
)

TAG_FLAGS = f"""
SELECT seq, {_FLAG_COLUMNS}
FROM (SELECT seq, {_items("amenities")} AS amenity_items, {_items("nearby")} AS nearby_items
      FROM raw_listings)"""

TAG_FLAGS_DYNAMIC = f"""
WITH items AS (
    SELECT seq, 'amenity' AS prefix, unnest({_items("amenities")}) AS item FROM raw_listings
    UNION ALL SELECT seq, 'nearby', unnest({_items("nearby")}) FROM raw_listings),
tags AS (SELECT seq, prefix, if(lower(item) IN ('metro', 'метро'), 'Metro', item) AS tag FROM items)
SELECT prefix, tag, (row_number() OVER (PARTITION BY prefix ORDER BY tag))::INT AS position,
       prefix || '_' || replace(lower(tag), ' ', '_') AS column_name, count(DISTINCT seq) AS listings
FROM tags WHERE tag <> '' AND (prefix = 'amenity' OR tag IN {("Metro", *NEARBY_TAGS)})
GROUP BY prefix, tag"""

_IMPUTED_COLUMNS = ", ".join(
    [
        *(
            f"coalesce(r.{c}, (SELECT median({c}) FROM raw_listings)) AS {c}"
            for c in SPARSE_COLUMNS
        ),
        *(f"(r.{c} IS NULL)::INT AS {c}_missing" for c in SPARSE_COLUMNS),
        *(
            f"""coalesce(r.{c}, (SELECT {c} FROM raw_listings WHERE {c} IS NOT NULL
                                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {c}"""
            for c in CATEGORY_COLUMNS
        ),
    ]
)

IMPUTE_MISSING = f"SELECT seq, {_IMPUTED_COLUMNS} FROM raw_listings r"

CLEAN_LISTINGS_BASIC = f"""
SELECT * EXCLUDE (living_area_m2, kitchen_area_m2)
         REPLACE ({_lookup("housing_type", "firsts.housing_type")} AS housing_type),
       {PRICE_USD} AS price_usd
FROM (SELECT * FROM raw_listings {_FIRST_PER_ID}) firsts WHERE price IS NOT NULL AND rooms < 7"""

CLEAN_LISTINGS_FULL = f"""
WITH firsts AS (SELECT * FROM ({_CAPPED}) {_FIRST_PER_ID}),
kept AS (
    SELECT * EXCLUDE (district, build_year, {", ".join(CATEGORY_COLUMNS)})
    FROM firsts JOIN ({_area_limits("firsts")}) ON total_area_m2 BETWEEN area_lower AND 400
    WHERE rooms < 7 AND floor < 100 AND total_floors < 100)
SELECT {", ".join(CLEAN_LISTING.names)}
FROM kept JOIN ({STANDARDIZE_CATEGORIES}) USING (seq) JOIN ({NORMALIZE_DISTRICTS}) USING (seq)
          JOIN ({LISTING_FEATURES}) USING (seq) JOIN ({TAG_FLAGS}) USING (seq)"""

ANALYSIS_EXTRACT_ROWS = (
    f"SELECT {csv_round_trip_columns(ANALYSIS_EXTRACT)} FROM ({CLEAN_LISTINGS_FULL})"
)

DATABASE_EXTRACT_ROWS = (
    f"SELECT {csv_round_trip_columns(DATABASE_EXTRACT)} FROM ({CLEAN_LISTINGS_FULL})"
)

RAW_TO_REGION_RANKING = f"""
SELECT region, (row_number() OVER (ORDER BY count(listing_id) DESC, region))::INT AS rank,
       count(listing_id) AS listings, median(price_usd) AS median_price_usd
FROM ({CLEAN_LISTINGS_FULL}) WHERE listing_type = 'Sale' AND region IS NOT NULL
GROUP BY region QUALIFY rank <= 10"""

# The output of each cleaning step, as CTEs ``s1`` to ``s9``.
CLEANING_STEPS = f"""
s1 AS (SELECT min(seq) AS seq, price FROM raw_listings GROUP BY {", ".join(LISTING.names)}),
s2 AS (FROM s1 WHERE price IS NOT NULL),
s3 AS (FROM ({_CAPPED}) SEMI JOIN s2 USING (seq)),
s4 AS (FROM s3 {_FIRST_PER_ID}),
s5 AS (FROM s4 WHERE rooms < 7),
s6 AS (FROM s5 WHERE total_area_m2 IS NOT NULL),
s7 AS (FROM s6 JOIN ({_area_limits("s6")}) ON total_area_m2 BETWEEN area_lower AND 400),
s8 AS (FROM s7 WHERE floor < 100),
s9 AS (FROM s8 WHERE total_floors < 100)"""

CLEANING_FUNNEL = f"""
WITH {CLEANING_STEPS},
steps (step_no, step, rows_after) AS (
    SELECT 0, 'stored', count(*) FROM raw_listings
    UNION ALL SELECT 1, 'distinct_rows', count(*) FROM s1
    UNION ALL SELECT 2, 'price_present', count(*) FROM s2
    UNION ALL SELECT 3, 'price_cap', count(*) FROM s3
    UNION ALL SELECT 4, 'first_per_id', count(*) FROM s4
    UNION ALL SELECT 5, 'rooms', count(*) FROM s5
    UNION ALL SELECT 6, 'area_present', count(*) FROM s6
    UNION ALL SELECT 7, 'area_range', count(*) FROM s7
    UNION ALL SELECT 8, 'floor', count(*) FROM s8
    UNION ALL SELECT 9, 'total_floors', count(*) FROM s9)
SELECT step_no, step, lag(rows_after) OVER (ORDER BY step_no) AS rows_before, rows_after,
       rows_before - rows_after AS rows_removed
FROM steps QUALIFY step_no > 0"""

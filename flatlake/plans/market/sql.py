"""Independent DuckDB SQL reference implementations of the market queries, used for expected results in tests."""

from flatlake.schema import AMENITY_FLAGS, AMENITY_TAGS

_union = "\nUNION ALL ".join

_LISTINGS = (
    f"(SELECT *, {' + '.join(AMENITY_FLAGS)} AS amenity_count FROM listing_extract)"
)
SALES = f"(FROM {_LISTINGS} WHERE listing_type = 'Sale')"
_PLACED_SALES = f"""(FROM {SALES}
    WHERE region IS NOT NULL AND district IS NOT NULL AND price_per_sqr IS NOT NULL)"""


def histogram_sql(rows: str, key: str) -> str:
    """Build SQL for the histogram, mean and median of column ``x`` per key. Column ``bins`` sets the number of bins."""
    return f"""
    WITH points AS ({rows}),
    ranges AS (
        SELECT {key}, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi,
               avg(x) AS mean, median(x) AS median
        FROM points GROUP BY {key}, bins),
    counts AS (
        SELECT {key}, least(1 + floor(bins * (x - lo) / (hi - lo)), bins)::INT AS bin, count(*) AS n
        FROM points JOIN ranges USING ({key}, bins) GROUP BY ALL)
    SELECT {key}, bin, lo + (bin - 1) * ((hi - lo) / bins) AS bin_low,
           lo + bin * ((hi - lo) / bins) AS bin_high, coalesce(n, 0) AS listings, mean, median
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges)
    LEFT JOIN counts USING ({key}, bin)"""


def _box_stats_sql(rows: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS listings, q1, median(x) AS median, q3,
           least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM (SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3
          FROM ({rows}) WINDOW box AS (PARTITION BY {keys}))
    GROUP BY {keys}, q1, q3"""


MARKET_REPORT = _union(
    f"""SELECT listing_type, '{name}' AS dimension, "{name}"::VARCHAR AS value, count(*) AS listings,
               median(price_usd) AS median_price_usd, median(price_per_sqr) AS median_price_per_sqr
        FROM (SELECT *, 'all' AS "all" FROM {_LISTINGS}) WHERE "{name}" IS NOT NULL GROUP BY ALL"""
    for name in (
        "region district rooms floor building_type renovation furnished negotiable seller_type "
        "near_metro_mentioned amenity_count all"
    ).split()
)

REGION_COUNT_MEDIAN = f"""
SELECT region, (row_number() OVER (ORDER BY count(listing_id) DESC, region))::INT AS rank,
       count(listing_id) AS listings, median(price_usd) AS median_price_usd
FROM {SALES} WHERE region IS NOT NULL GROUP BY region QUALIFY rank <= 10"""

DISTRICT_EXTREMES = _union(
    f"""SELECT '{side}' AS side, district,
               (row_number() OVER (ORDER BY median(price_per_sqr) {direction}, district))::INT AS rank,
               count(*) AS listings, median(price_per_sqr) AS median_price_per_sqr
        FROM {SALES} WHERE district IS NOT NULL AND price_per_sqr IS NOT NULL
        GROUP BY district HAVING listings > {count_threshold} QUALIFY rank <= 5"""
    for side, direction, count_threshold in (
        ("expensive", "DESC", 20),
        ("cheap", "ASC", 30),
    )
)

REGION_PRICE_PER_AREA = f"""
SELECT *, median(median_price_per_sqr) OVER () AS mid_of_medians,
       median_price_per_sqr >= mid_of_medians AS at_or_above
FROM (SELECT region, median(price_per_sqr) AS median_price_per_sqr
      FROM {SALES} WHERE region IS NOT NULL GROUP BY region)"""

SALE_RENT_SHARE = """
SELECT region, count(listing_id) AS listings,
       count(listing_id) FILTER (listing_type = 'Sale') AS sale_listings,
       CASE WHEN bool_or(listing_type = 'Sale') AND listings > 0
            THEN round_even(sale_listings / listings * 100 * 100, 0) / 100 END AS sale_pct,
       100 - sale_pct AS rent_pct
FROM listing_extract WHERE region IS NOT NULL GROUP BY region"""

_AMENITY_SUMS = _union(f"""SELECT '{tag}' AS amenity,
               coalesce(sum({flag}) FILTER (region = 'Capital Region'), 0)::BIGINT AS listings,
               count(*) AS all_sale_rows
        FROM {SALES}""" for tag, flag in zip(AMENITY_TAGS, AMENITY_FLAGS))

AMENITY_TOTALS = f"""
SELECT amenity, listings, avg(listings) OVER () AS mean_listings, listings >= mean_listings AS at_or_above,
       all_sale_rows
FROM ({_AMENITY_SUMS})"""

COMMISSION_DISTRICTS = f"""
SELECT district, (row_number() OVER (ORDER BY coalesce(sum(commission), 0) DESC, district))::INT AS rank,
       count(*) AS total_listings, coalesce(sum(commission), 0)::BIGINT AS commission_count,
       100 * avg(commission) AS commission_rate
FROM {SALES} WHERE region = 'Capital Region' AND district IS NOT NULL GROUP BY district QUALIFY rank <= 15"""

SALE_PRICE_DISTRIBUTION = f"""
SELECT bin, bin_low, bin_high, listings, mean AS mean_price_usd, median AS median_price_usd
FROM ({histogram_sql(f"SELECT listing_type, 50 AS bins, price_usd AS x FROM {SALES}", "listing_type")})"""

_BY_NEGOTIABLE = f"SELECT negotiable, 50 AS bins, price_usd AS x FROM {SALES} WHERE negotiable IN (0, 1)"

NEGOTIABLE_PRICE_HISTOGRAMS = f"""
SELECT negotiable, bin, bin_low, bin_high, listings, median AS median_price_usd
FROM ({histogram_sql(_BY_NEGOTIABLE, "negotiable")})"""

LUXURY_LISTINGS = f"""
SELECT seq, listing_id, region, district, rooms, total_area_m2, price_usd, price_per_sqr, renovation, url
FROM {SALES} WHERE price_usd > 500000"""

PRICE_BY_ROOMS = f"""
WITH boxes AS ({_box_stats_sql(f"SELECT rooms, price_usd AS x FROM {SALES} WHERE rooms IN (1, 2, 3)", "rooms")})
SELECT boxes.*, boxes.median - smaller.median AS median_step
FROM boxes LEFT JOIN boxes smaller ON smaller.rooms = boxes.rooms - 1"""

_FEATURE_VALUES = _union(
    f"""SELECT '{feature}' AS feature, {feature}::VARCHAR AS value, {measure} AS x
        FROM {SALES} WHERE {feature} IS NOT NULL AND {measure} IS NOT NULL"""
    for feature, measure in (
        ("building_type", "price_usd"),
        ("furnished", "price_usd"),
        ("renovation", "price_per_sqr"),
    )
)

PRICE_BOXES_BY_FEATURE = _box_stats_sql(_FEATURE_VALUES, "feature, value")

PRICE_BY_AMENITY_COUNT = _box_stats_sql(
    f"SELECT amenity_count, price_usd AS x FROM {SALES} WHERE amenity_count > 0",
    "amenity_count",
)

SELLER_SHARE_AND_PRICE = f"""
WITH sellers AS (SELECT seller_type, listing_id, price_usd AS x FROM {SALES} WHERE seller_type IS NOT NULL),
shares AS (
    SELECT seller_type,
           round_even(count(listing_id) / (SELECT count(*) FROM sellers) * 100 * 10, 0) / 10 AS share_pct,
           count(listing_id) AS listings
    FROM sellers GROUP BY seller_type)
SELECT shares.*, q1, median, q3, whisker_low, whisker_high
FROM shares JOIN ({_box_stats_sql("FROM sellers", "seller_type")}) USING (seller_type)"""

METRO_PREMIUM = """
SELECT listing_type, rooms, count(*) FILTER (near_metro_mentioned <> 0) AS metro_listings,
       count(*) FILTER (near_metro_mentioned = 0) AS other_listings,
       median(price_usd) FILTER (near_metro_mentioned <> 0) AS metro_median_usd,
       median(price_usd) FILTER (near_metro_mentioned = 0) AS other_median_usd,
       metro_median_usd - other_median_usd AS premium_usd
FROM listing_extract WHERE listing_type IN ('Sale', 'Rent') AND rooms IN (1, 2, 3)
GROUP BY listing_type, rooms"""

FLOOR_PRICE_EFFECT = _union(
    f"""SELECT '{breakdown}' AS breakdown, {value} AS value, count(*) AS listings,
               median(price_per_sqr) AS median_price_per_sqr
        FROM {SALES} WHERE price_per_sqr IS NOT NULL AND floor BETWEEN 1 AND 16 GROUP BY value"""
    for breakdown, value in {
        "floor": "floor::VARCHAR",
        "floor_class": "CASE floor WHEN 1 THEN 'first' WHEN total_floors THEN 'last' ELSE 'middle' END",
    }.items()
)

POPULAR_SIZES = f"""
SELECT rooms, area_m2, (row_number() OVER (ORDER BY count(*) DESC, rooms, area_m2))::INT AS rank,
       count(*) AS listings, rooms || ' xonali, ' || area_m2 || ' m²' AS label
FROM (SELECT rooms, round_even(total_area_m2, 0)::BIGINT AS area_m2 FROM {SALES})
GROUP BY rooms, area_m2 QUALIFY rank <= 10"""

BUILDING_AGE_SHARES = """
SELECT CASE WHEN age BETWEEN 1 AND 10 THEN 'new' WHEN age BETWEEN 11 AND 30 THEN 'mid'
            ELSE 'old' END AS age_category,
       count(listing_id) AS listings,
       round_even(listings / (SELECT count(age) FROM listing_extract) * 100 * 10, 0) / 10 AS share_pct
FROM listing_extract WHERE age IS NOT NULL GROUP BY age_category"""

VALUE_DISTRICTS = f"""
WITH used AS {_PLACED_SALES}
SELECT region, district, count(*) AS listings, median(price_per_sqr) AS median_price_per_sqr,
       avg(amenity_count) AS mean_amenities,
       median_price_per_sqr < (SELECT median(price_per_sqr) FROM used)
           AND mean_amenities > (SELECT avg(amenity_count) FROM used) AS good_value
FROM used GROUP BY region, district"""

UNDERVALUED_LISTINGS = f"""
SELECT seq, listing_id, region, district, total_area_m2, renovation, amenity_count, price_per_sqr,
       median(price_per_sqr) OVER peers AS peer_price_per_sqr
FROM {_PLACED_SALES} WINDOW peers AS (PARTITION BY region, district)
QUALIFY price_per_sqr < peer_price_per_sqr AND total_area_m2 >= median(total_area_m2) OVER peers
    AND amenity_count >= median(amenity_count) OVER peers
    AND renovation IN ('euro_renovation', 'designer_renovation')"""

BUILDING_REGION_VALUE = f"""
SELECT building_type, region, count(*) AS listings, median(price_per_sqr) AS median_price_per_sqr,
       (row_number() OVER (ORDER BY median_price_per_sqr, building_type, region))::INT AS rank
FROM {SALES} WHERE building_type IS NOT NULL AND region IS NOT NULL AND price_per_sqr IS NOT NULL
GROUP BY building_type, region"""

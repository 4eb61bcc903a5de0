"""Independent DuckDB SQL reference implementations of the exact modelling queries, used by the tests."""

from flatlake.plans.market.sql import SALES
from flatlake.schema import FLAGS

CEILING_PRICE_TREND = f"""
WITH line AS (
    SELECT regr_slope(price_usd, ceiling_height) AS slope,
           regr_intercept(price_usd, ceiling_height) AS intercept,
           CASE WHEN count(DISTINCT price_usd) > 1 THEN corr(price_usd, ceiling_height) END AS correlation,
           count(*) AS listings, min(ceiling_height) AS lo, max(ceiling_height) AS hi
    FROM {SALES} WHERE ceiling_height IS NOT NULL HAVING count(DISTINCT ceiling_height) > 1)
SELECT point_no, lo + point_no * (hi - lo) / 99 AS ceiling_height,
       intercept + slope * ceiling_height AS trend_price_usd, slope, intercept, correlation, listings
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM line)"""

CEILING_PRICE_GRID = f"""
WITH points AS (SELECT ceiling_height AS x, price_usd AS y FROM {SALES} WHERE ceiling_height IS NOT NULL),
placed AS (
    SELECT min(x) OVER () AS x0, max(x) OVER () - x0 AS dx, min(y) OVER () AS y0, max(y) OVER () - y0 AS dy,
           least(1 + floor(50 * (x - x0) / dx), 50) AS ceiling_bin, least(1 + floor(50 * (y - y0) / dy), 50) AS price_bin
    FROM points),
cells AS (
    SELECT *, (cell // 50 + 1)::INT AS ceiling_bin, (cell % 50 + 1)::INT AS price_bin
    FROM (SELECT *, unnest(range(2500)) AS cell FROM (SELECT DISTINCT x0, dx, y0, dy FROM placed)))
SELECT ceiling_bin, price_bin, x0 + (ceiling_bin - 1) * dx / 50 AS ceiling_low, x0 + ceiling_bin * dx / 50 AS ceiling_high,
       y0 + (price_bin - 1) * dy / 50 AS price_low, y0 + price_bin * dy / 50 AS price_high,
       (SELECT count(*) FROM placed p WHERE p.ceiling_bin = c.ceiling_bin AND p.price_bin = c.price_bin) AS listings,
       (SELECT count(*) FROM placed p WHERE p.ceiling_bin = c.ceiling_bin) AS ceiling_listings,
       (SELECT count(*) FROM placed p WHERE p.price_bin = c.price_bin) AS price_listings
FROM cells c"""

PRICE_CORRELATIONS = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*) AS pairs,
               CASE WHEN count(DISTINCT {c}) > 1 AND count(DISTINCT price_usd) > 1
                    THEN corr({c}, price_usd) END AS correlation
        FROM {SALES} WHERE {c} IS NOT NULL"""
    for c in [
        *"rooms total_area_m2 floor total_floors age ceiling_height furnished commission negotiable".split(),
        *FLAGS,
        "amenity_count",
    ]
)

"""Independent DuckDB SQL reference query for the ids in the raw store, used in tests."""

SEEN_LISTING_IDS = r"""
SELECT seen_id, bool_or(is_listing_id) AS as_listing_id, bool_or(NOT is_listing_id) AS as_url_id
FROM (SELECT listing_id AS seen_id, true AS is_listing_id FROM raw_listings
      UNION ALL
      SELECT coalesce(nullif(regexp_extract(url, '-ID([A-Za-z0-9]+)\.html', 1), ''), url), false
      FROM raw_listings)
WHERE seen_id IS NOT NULL GROUP BY seen_id"""

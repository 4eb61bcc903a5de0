"""Independent DuckDB SQL reference queries for the raw store merge and export, used in tests."""

from flatlake.plans.cleaning.sql import csv_round_trip_columns
from flatlake.schema import LISTING

UPSERT_FIRST_WINS = """
SELECT * FROM (SELECT 'stored' AS origin, * FROM raw_listings UNION ALL SELECT 'new', * FROM new_listings)
QUALIFY row_number() OVER (PARTITION BY listing_id, source ORDER BY origin = 'new', seq) = 1"""

EXPORT_RAW_STORE = f"SELECT row_number() OVER (ORDER BY seq) AS position, {csv_round_trip_columns(LISTING)} FROM raw_listings"

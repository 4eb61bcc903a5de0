"""Independent DuckDB reference queries for testing the final output of the streaming jobs."""

from flatlake.plans.cleaning.sql import CLASSIFY_SALE_RENT, CLEAN_LISTINGS_BASIC
from flatlake.plans.intake.sql import UPSERT_FIRST_WINS

STREAM_UPSERT_LISTINGS = (
    f"SELECT * EXCLUDE (origin) FROM ({UPSERT_FIRST_WINS}) WHERE origin = 'new'"
)

STREAM_CLEAN_LISTINGS = CLEAN_LISTINGS_BASIC

STREAM_REGION_MARKET = f"""
SELECT date_scraped, region, listing_type, count(*) AS listings, avg(price_usd) AS mean_price_usd
FROM raw_listings JOIN ({CLASSIFY_SALE_RENT}) USING (seq) WHERE region IS NOT NULL GROUP BY ALL"""

"""Identify listings already in the raw store using only their links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from flatlake.operators.joins import anti_join_known
from flatlake.operators.reshape import to_long
from flatlake.plans.collection.links import extract_listing_links
from flatlake.plans.pages.sites import SITE_A, SITE_B
from flatlake.sources.scratch import materialize
from flatlake.sources.store import select_listing_keys

# Join key that identifies a listing before its page is parsed.
LINK_KEY = ("source", "url_id")


def get_seen_ids(stored: DataFrame) -> DataFrame:
    """Return each distinct stored id, with flags for whether it occurs as a ``listing_id`` and in a URL.

    The two differ when a page's embedded id overrode the one from its URL.
    """
    id_columns = {
        "as_listing_id": col("listing_id"),
        "as_url_id": SITE_A.url_id(col("url")),
    }
    return (
        to_long(stored, [], id_columns, "string", "role", "seen_id")
        .filter(isnotnull("seen_id"))
        .groupBy("seen_id")
        .agg(*(bool_or(col("role") == role).alias(role) for role in id_columns))
    )


def get_known_links(listing_keys: DataFrame) -> DataFrame:
    """Return the (``source``, ``url_id``) pairs for the output of ``select_listing_keys``, including duplicates.

    Site A matches on the listing id or URL id of any row, because its older rows have no source. Site B
    matches only on the listing ids of its own rows.
    """
    listing_id = col("listing_id")
    ids_by_site = [
        (SITE_A, listing_id),
        (SITE_A, col("url_token")),
        (SITE_B, when(SITE_B.is_source(), listing_id)),
    ]
    pairs = (
        struct(lit(site.name).alias("source"), url_id.alias("url_id"))
        for site, url_id in ids_by_site
    )
    return listing_keys.select(inline(array(*pairs))).filter(isnotnull("url_id"))


def build_fetch_queue(search_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per listing linked from search pages but not yet stored, with where it was first seen."""
    first_occurrence = F.min(struct("page_id", "position", "link"))
    candidates = (
        extract_listing_links(search_pages)
        .groupBy("source", "url_id")
        .agg(first_occurrence.alias("first"), count_distinct("page_id").alias("pages"))
        .select(
            "source",
            "url_id",
            "first.link",
            col("first.page_id").alias("first_page_id"),
            "pages",
        )
    )
    return anti_join_known(
        materialize(candidates, "linked-listings"),
        get_known_links(select_listing_keys(stored)),
        LINK_KEY,
    )

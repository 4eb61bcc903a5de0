"""Composition of the listed housing stock by flat size and building age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, format_string, rint

from flatlake.functions.listings import is_sale
from flatlake.functions.numbers import percent
from flatlake.operators.ranking import get_top_ranked
from flatlake.plans.market.figures import Series, compute_listing_counts

_BY_AGE = Series("age_category")
SERIES = (_BY_AGE,)

# Size label format for the market report, in Uzbek: "2 xonali, 54 m²".
_SIZE_LABEL = "%d xonali, %d m²"


def find_most_common_sizes(extract: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most common combinations of room count and area (rounded to whole square metres) in sale listings."""
    size_counts = (
        extract.filter(is_sale())
        .groupBy("rooms", rint("total_area_m2").try_cast("long").alias("area_m2"))
        .agg(count("*").alias("listings"))
    )
    label = format_string(_SIZE_LABEL, "rooms", "area_m2").alias("label")
    ranked = get_top_ranked(size_counts, [desc("listings"), "rooms", "area_m2"], top_n)
    return ranked.select("rooms", "area_m2", "rank", "listings", label)


def age_shares(extract: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Count listings per building age category (new, mid, old), with their share of all rows with a non-null age."""
    category_counts = (
        compute_listing_counts(extract, _BY_AGE, shared)
        .groupBy(col("value").alias("age_category"))
        .agg(F.sum("identified").alias("listings"), F.sum("row_count").alias("rows"))
    )
    # An unpartitioned window is safe here: there are only three categories.
    total = F.sum("rows").over(Window.partitionBy())
    return category_counts.select(
        "age_category", "listings", percent("listings", total, 1).alias("share_pct")
    )

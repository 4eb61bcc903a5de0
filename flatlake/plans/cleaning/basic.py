"""The basic cleaning job. It deduplicates first, so a listing whose first row has no price is dropped."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, struct

from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import keep_first, keep_first_with_count
from flatlake.plans.cleaning.labels import with_standard_categories
from flatlake.plans.cleaning.prices import price_usd
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.schema import RAW_LISTING, require_columns
from flatlake.sources.parts import Parts

log = logging.getLogger(__name__)

_DROPPED_COLUMNS = ("living_area_m2", "kitchen_area_m2")
_OUTPUT_COLUMNS = tuple(
    name for name in RAW_LISTING.names if name not in _DROPPED_COLUMNS
)

# The output subdirectory for report versions, and the ``value`` label of the report's total rows.
REPORT_TABLE = "cleaning_report"
_TOTAL = "all"


class BasicCleaningResult(NamedTuple):
    """The cleaned listings and a data quality report with columns (metric, value, listings)."""

    listings: DataFrame
    report: DataFrame


def passes_basic_checks(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether a row has a price and a valid room count. The result is never null."""
    return isnotnull("price") & isnotnull("rooms") & (col("rooms") < rules.room_limit)


def clean_deduplicated_rows(
    deduped_df: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The steps after deduplication. They look at one row at a time, so batch and stream share them."""
    valid_df = deduped_df.filter(passes_basic_checks(rules))
    priced_df = valid_df.select(*_OUTPUT_COLUMNS, price_usd(rules).alias("price_usd"))
    return with_standard_categories(priced_df, vocabulary, ["housing_type"])


def run_basic_cleaning(
    raw: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> BasicCleaningResult:
    """Keep each listing's first row if it has a price and a valid room count. Publish a report and log its totals."""
    require_columns(raw, RAW_LISTING.names, "the raw store")
    report_versions = Parts(raw.sparkSession, f"{output_dir}/{REPORT_TABLE}")
    report_df = report_versions.write(_build_report(raw, vocabulary, rules))
    totals = dict(
        report_df.filter(col("metric").isin(*_total_metrics()))
        .select("metric", "listings")
        .collect()
    )
    for metric in _total_metrics():
        log.info("%s: %d", metric, totals.get(metric, 0))
    log.info("the counts by housing type and rooms are in %s", report_versions.newest())
    return BasicCleaningResult(
        clean_deduplicated_rows(keep_first(raw, ["listing_id"]), vocabulary, rules),
        report_df,
    )


def _total_metrics() -> dict[str, Column]:
    """Return the expression to sum over the deduplicated rows for each total."""
    return {
        "rows before deduplication": col("copies"),
        "rows after deduplication": lit(1),
        "rows without a price": isnull("price"),
    }


def _build_report(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules
) -> DataFrame:
    deduped_df = keep_first_with_count(
        raw.select("seq", "listing_id", "price", "housing_type", "rooms"),
        ["listing_id"],
    )
    has_price = isnotnull("price")
    metrics = {
        **{metric: (lit(_TOTAL), count) for metric, count in _total_metrics().items()},
        "housing type": (col("housing_type"), has_price),
        "rooms before the filter": (col("rooms"), has_price),
        "rooms after the filter": (col("rooms"), passes_basic_checks(rules)),
    }
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            value.cast("string").alias("value"),
            count.cast("long").alias("rows"),
        )
        for metric, (value, count) in metrics.items()
    )
    return (
        with_standard_categories(deduped_df, vocabulary, ["housing_type"])
        .select(inline(array(*metric_structs)))
        .groupBy("metric", "value")
        .agg(F.sum("rows").alias("listings"))
    )

"""Counts of the rows removed by each step of the full cleaning job, from a single scan of the raw store."""

import operator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import fingerprint
from flatlake.plans.cleaning.prices import price_checks, with_price_columns
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.cleaning.sizes import (
    SIZE_COLUMNS,
    AreaLimit,
    compute_area_limit,
    size_checks,
)
from flatlake.schema import LISTING
from flatlake.sources.scratch import materialize

_STEPS_BEFORE_SIZES = ("distinct_rows", "price_present", "price_cap", "first_per_id")


class CleaningFunnel(NamedTuple):
    """One row of counts per cleaning step, and the area limit computed along with them."""

    steps: DataFrame
    area_limit: AreaLimit


def compute_funnel(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> CleaningFunnel:
    """Count the rows before and after each step, without producing the cleaned rows themselves."""
    counts_df = materialize(_count_by_size(raw, vocabulary, rules), "funnel-tallies")
    area_limit = compute_area_limit(counts_df, rules, weight="first_per_id")

    checks = size_checks(area_limit, rules)
    cumulative_checks = dict(zip(checks, accumulate(checks.values(), operator.and_)))
    remaining_counts = {
        **{name: col(name) for name in ("stored", *_STEPS_BEFORE_SIZES)},
        **{
            name: when(condition, col("first_per_id"))
            for name, condition in cumulative_checks.items()
        },
    }
    totals_df = counts_df.agg(
        array(*(zeroifnull(F.sum(count)) for count in remaining_counts.values())).alias(
            "totals"
        )
    )

    index = col("index")
    rows_before = get("totals", index)
    rows_after = get("totals", index + 1)
    steps_df = totals_df.select(
        "totals",
        posexplode(lit([*_STEPS_BEFORE_SIZES, *checks])).alias("index", "step"),
    )
    return CleaningFunnel(
        steps_df.select(
            (index + 1).alias("step_no"),
            "step",
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            (rows_before - rows_after).alias("rows_removed"),
        ),
        area_limit,
    )


def _count_by_size(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules
) -> DataFrame:
    """Count the rows left after each step through deduplication, by the size columns of each ID's retained row.

    Exact duplicates get the same result on every check, so rows are grouped by a fingerprint instead of their text.
    """
    checks = price_checks(rules)
    distinct_df = (
        with_price_columns(raw, vocabulary, rules)
        .groupBy(
            *fingerprint(LISTING.names),
            "listing_id",
            *SIZE_COLUMNS,
            checks["price_present"].alias("priced"),
            (checks["price_present"] & checks["price_cap"]).alias("plausible"),
        )
        .agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
    )
    valid_price_seq = when(col("plausible"), col("seq"))
    listing_counts_df = distinct_df.groupBy("listing_id").agg(
        F.sum("copies").alias("stored"),
        F.count("*").alias("distinct_rows"),
        count_if("priced").alias("price_present"),
        count_if("plausible").alias("price_cap"),
        bool_or("plausible").cast("int").alias("first_per_id"),
        *(min_by(name, valid_price_seq).alias(name) for name in SIZE_COLUMNS),
    )
    return listing_counts_df.groupBy(*SIZE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("stored", *_STEPS_BEFORE_SIZES))
    )

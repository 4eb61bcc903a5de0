"""Cleaning steps that validate the size columns: rooms, area and floors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from flatlake.functions.arrays import all_of
from flatlake.operators.quantiles import IQR_MULTIPLIER, quantiles
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules

SIZE_COLUMNS = ("rooms", "total_area_m2", "floor", "total_floors")


class AreaLimit(NamedTuple):
    """The area quartiles and the lower bound derived from them."""

    q1: float | None
    q3: float | None
    lower: float


def compute_area_limit(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES, weight: str | None = None
) -> AreaLimit:
    """Compute the lower IQR outlier bound for area, using listings with a valid room count.

    The limit is collected as Python numbers so that filters on it support predicate pushdown.
    """
    valid_listings = listings.filter(
        (col("rooms") < rules.room_limit) & isnotnull("total_area_m2")
    )
    quartiles = quantiles(
        valid_listings, [], "total_area_m2", {"q1": 0.25, "q3": 0.75}, weight
    ).first()
    if quartiles is None:
        return AreaLimit(None, None, float(rules.min_area_m2))
    lower_bound = quartiles.q1 - IQR_MULTIPLIER * (quartiles.q3 - quartiles.q1)
    return AreaLimit(
        quartiles.q1, quartiles.q3, float(max(rules.min_area_m2, lower_bound))
    )


def size_checks(
    limit: AreaLimit, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return the size predicates by name, in the order they are applied. A null value fails its check."""
    return {
        "rooms": col("rooms") < rules.room_limit,
        "area_present": isnotnull("total_area_m2"),
        "area_range": col("total_area_m2").between(limit.lower, rules.max_area_m2),
        "floor": col("floor") < rules.floor_limit,
        "total_floors": col("total_floors") < rules.floor_limit,
    }


def filter_valid_sizes(
    listings: DataFrame, limit: AreaLimit, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop listings whose rooms, area or floors are null or out of range."""
    return listings.filter(all_of(size_checks(limit, rules).values()))

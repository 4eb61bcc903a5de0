"""Exact price statistics across any number of dimensions of the extract, computed in a few shared scans.

Each market query declares the series it needs and builds its result from their statistics. A standalone query computes
only its own series. The report computes the series for all queries at once and passes the result as ``shared``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from flatlake.functions.arrays import any_of
from flatlake.functions.listings import (
    age_category,
    amenity_count,
    floor_class,
    has_id,
    is_sale,
)
from flatlake.operators.quantiles import QUARTILES, quantiles, with_whiskers

PRICE = "price_usd"
PRICE_PER_AREA = "price_per_sqr"

# Highest floor included in floor comparisons; higher floors have too few listings.
MAX_FLOOR = 16

# Dimensions computed from an expression rather than read directly from an extract column.
_DERIVED_DIMENSIONS: dict[str, Callable[[], Column]] = {
    "all": lambda: lit("all"),
    "amenity_count": amenity_count,
    "age_category": age_category,
    "floor_class": lambda: when(col("floor").between(1, MAX_FLOOR), floor_class()),
    "rooms_near_metro": lambda: when(col("near_metro_mentioned") != 0, col("rooms")),
    "rooms_elsewhere": lambda: when(col("near_metro_mentioned") == 0, col("rooms")),
}

_GROUP_KEY = ("listing_type", "dimension", "value", "measure")


class Series(NamedTuple):
    """Specifies the median of ``measure`` by ``dimension``. ``extremes`` adds min/max; ``box`` adds box plot statistics."""

    dimension: str
    measure: str = PRICE
    extremes: bool = False
    box: bool = False


def explode_measurements(extract: DataFrame, series: Sequence[Series]) -> DataFrame:
    """Return one row per listing and series with a non-null dimension value, with the columns ``price_figures`` sums."""
    measurement_structs = (
        struct(
            lit(dimension).alias("dimension"),
            (
                _DERIVED_DIMENSIONS[dimension]()
                if dimension in _DERIVED_DIMENSIONS
                else col(dimension)
            )
            .cast("string")
            .alias("value"),
            lit(measure).alias("measure"),
            col(measure).alias("total"),
        )
        for dimension, measure in dict.fromkeys(
            (spec.dimension, spec.measure) for spec in series
        )
    )
    return (
        extract.select(
            "listing_type",
            has_id().alias("identified"),
            inline(array(*measurement_structs)),
        )
        .filter(isnotnull("value"))
        .withColumn("measured", isnotnull("total").cast("int"))
    )


def price_figures(
    extract: DataFrame, series: Sequence[Series], shared: DataFrame | None = None
) -> DataFrame:
    """Aggregate prices by ``listing_type``, ``dimension``, non-null ``value`` (as a string) and ``measure``.

    ``row_count`` counts all rows, ``identified`` those with an ID and ``measured`` those with a non-null measure.
    ``total`` and ``median`` are the measure's sum and median. ``extremes`` adds ``low`` and ``high``; ``box`` adds
    the remaining quartiles and the whiskers. Requires two scans, plus a third for whiskers.
    """
    if shared is not None:
        return shared.filter(_matches_any_series(series))
    box_series = [spec for spec in series if spec.box]
    probabilities = QUARTILES if box_series else {"median": 0.5}
    if any(spec.extremes for spec in series):
        probabilities = {**probabilities, "low": 0.0, "high": 1.0}
    stats = quantiles(
        explode_measurements(extract, series),
        _GROUP_KEY,
        "total",
        probabilities,
        sums=["identified", "measured", "total"],
    )
    return (
        with_whiskers(
            stats, explode_measurements(extract, box_series), _GROUP_KEY, "total"
        )
        if box_series
        else stats
    )


def compute_sale_stats(
    extract: DataFrame, series: Sequence[Series], shared: DataFrame | None = None
) -> DataFrame:
    """Return ``price_figures`` for sale listings only."""
    return price_figures(extract.filter(is_sale()), series, shared).filter(is_sale())


def compute_listing_counts(
    extract: DataFrame, series: Series, shared: DataFrame | None = None
) -> DataFrame:
    """Return rows whose ``row_count`` and ``identified`` sum to those of ``price_figures``, without computing quantiles."""
    if shared is None:
        return explode_measurements(extract, [series]).withColumn("row_count", lit(1))
    return shared.filter(_matches_any_series([series]))


def number() -> Column:
    """Cast the ``value`` of an integer dimension back to int."""
    return col("value").try_cast("int")


def _matches_any_series(series: Sequence[Series]) -> Column:
    return any_of(
        (col("dimension") == spec.dimension) & (col("measure") == spec.measure)
        for spec in series
    )

"""Validate raw listings against the data dictionary, which defines each column's allowed values and ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from flatlake.functions.dates import parse_day_first
from flatlake.plans.cleaning.prices import price_usd
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.profiling.columns import null_counts
from flatlake.sources.parts import Parts

# Output subdirectory for the versioned violations table.
VIOLATIONS_TABLE = "dictionary_violations"

# Data dictionary: id format, allowed category and flag values, and inclusive ranges (prices in USD).
_LISTING_ID_PATTERN = r"^[A-Za-z0-9]{5}\z"
_ALLOWED_VALUES = {
    "seller_type": ("private", "business"),
    "housing_type": ("resale", "new building"),
    "building_type": ("panel", "brick", "monolith"),
    "layout": ("adjacent", "separate", "Смежно-раздельная"),
    "bathroom": ("separate", "combined"),
    "renovation": ("euro renovation", "average condition", "designer renovation"),
    "currency": ("USD", "UZS"),
    "furnished": (0, 1),
    "commission": (0, 1),
    "negotiable": (0, 1),
}
_MIN_VALUES = {"rooms": 1, "floor": 1, "total_floors": 2}
_VALID_RANGES = {
    "living_area_m2": (10, 200),
    "kitchen_area_m2": (4, 30),
    "total_area_m2": (15, 500),
    "ceiling_height": (2.5, 4),
}
_PRICE_RANGE = (500, 2_000_000)
_EARLIEST_BUILD_YEAR = 1950


def find_violations(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``seq``, ``column_name`` and raw ``value`` of every data dictionary violation."""
    violations = (
        when(
            ~is_valid,
            struct(
                lit(name).alias("column_name"), col(name).cast("string").alias("value")
            ),
        )
        for name, is_valid in _validation_checks(rules).items()
    )
    return raw.select("seq", inline_outer(array(*violations))).filter(
        isnotnull("value")
    )


def check_against_dictionary(
    raw: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write a new version of the violations table for review, and count null, valid and invalid values per column."""
    violations = Parts(raw.sparkSession, f"{output_dir}/{VIOLATIONS_TABLE}").write(
        find_violations(raw, rules)
    )
    invalid_counts = violations.groupBy("column_name").agg(
        count("*").alias("invalid"), F.min("seq").alias("first_invalid_seq")
    )
    return (
        null_counts(raw, list(_validation_checks(rules)))
        .join(invalid_counts, "column_name", "left")
        .select(
            "column_name",
            "null_rows",
            (col("total_rows") - col("null_rows") - zeroifnull("invalid")).alias(
                "valid_rows"
            ),
            zeroifnull("invalid").alias("invalid_rows"),
            "first_invalid_seq",
        )
    )


def _validation_checks(rules: CleaningRules) -> dict[str, Column]:
    return {
        "listing_id": col("listing_id").rlike(_LISTING_ID_PATTERN),
        **{name: col(name).isin(*values) for name, values in _ALLOWED_VALUES.items()},
        **{name: col(name) >= min_value for name, min_value in _MIN_VALUES.items()},
        **{name: col(name).between(*bounds) for name, bounds in _VALID_RANGES.items()},
        "build_year": col("build_year").between(
            _EARLIEST_BUILD_YEAR, rules.current_year
        ),
        "price": price_usd(rules).between(*_PRICE_RANGE),
        "published_date": isnotnull(parse_day_first(col("published_date"))),
    }

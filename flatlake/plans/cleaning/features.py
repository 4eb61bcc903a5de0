"""Feature engineering for analysis and modelling, and null imputation for sparse columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_diff,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from flatlake.functions.arrays import any_of, bind
from flatlake.functions.dates import parse_day_first
from flatlake.operators.quantiles import quantiles
from flatlake.operators.reshape import to_long
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.schema import CATEGORY_COLUMNS, SPARSE_COLUMNS
from flatlake.session import run_concurrently

METRO_KEYWORDS = ("metro", "метро")


def building_age(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the building's age in years, or null if the build year is out of range."""
    build_year = col("build_year")
    return when(
        build_year.between(rules.earliest_build_year, rules.current_year),
        rules.current_year - build_year,
    )


def with_features(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``age``, ``near_metro_mentioned``, ``floor_ratio`` and ``days_since_posted``.

    An out-of-range build year gives a null age; ``build_year`` itself is unchanged.
    """
    mentions_metro = bind(
        lower(concat_ws(" ", "url", "description")),
        lambda text: any_of(map(text.contains, METRO_KEYWORDS)),
    )
    return listings.withColumns(
        {
            "age": building_age(rules),
            "near_metro_mentioned": mentions_metro.cast("int"),
            "floor_ratio": try_divide("floor", "total_floors"),
            "days_since_posted": date_diff(
                "date_scraped", parse_day_first(col("published_date"))
            ),
        }
    )


def impute_nulls(
    listings: DataFrame,
    numeric_cols: Sequence[str] = SPARSE_COLUMNS,
    categorical_cols: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Impute numeric nulls with the median, flagged in ``<column>_missing``, and categorical nulls with the mode."""
    medians, modes = run_concurrently(
        listings.sparkSession,
        lambda: _compute_medians(listings, numeric_cols),
        lambda: _compute_modes(listings, categorical_cols),
    )
    return listings.withColumns(
        {
            **{f"{name}_missing": isnull(name).cast("int") for name in numeric_cols},
            **{
                name: coalesce(name, lit(medians.get(name)).cast("double"))
                for name in numeric_cols
            },
            **{name: coalesce(name, lit(modes.get(name))) for name in categorical_cols},
        }
    )


def _compute_medians(listings: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    values_df = to_long(listings, [], columns, "double").filter(isnotnull("value"))
    medians_df = quantiles(values_df, ["column_name"], "value", {"median": 0.5})
    return dict(medians_df.select("column_name", "median").collect())


def _compute_modes(listings: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode, taking the smallest on a tie. Avoids Spark's ``mode``, which counts in one task."""
    values_df = to_long(listings, [], columns, "string").filter(isnotnull("value"))
    most_frequent = F.min(struct(-col("count"), "value"))["value"]
    return dict(
        values_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(most_frequent)
        .collect()
    )

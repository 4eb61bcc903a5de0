"""Profile how the vocabulary maps spellings in raw listings to standardized values.

Rows are aggregated by spelling first, so the rules run once per spelling rather than once per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from flatlake.functions.words import Vocabulary
from flatlake.plans.cleaning.labels import (
    with_standard_categories,
    with_standard_district,
)
from flatlake.plans.profiling.columns import value_counts
from flatlake.schema import CATEGORY_COLUMNS
from flatlake.sources.scratch import materialize


def count_standard_categories(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count rows and distinct raw spellings per category column and standardized ``category``, including null."""
    return (
        _category_spellings(raw, vocabulary)
        .groupBy("column_name", "category")
        .agg(F.sum("frequency").alias("listings"), count("value").alias("spellings"))
    )


def find_unmapped_categories(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return raw category values that map to null, with their frequency, as candidates for new vocabulary terms."""
    return (
        _category_spellings(raw, vocabulary)
        .filter(isnotnull("value") & isnull("category"))
        .drop("category")
    )


def count_standard_districts(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the row count, distinct raw spelling count and most frequent spelling per standardized district.

    Near-duplicate names in the result indicate a single district that still needs an override.
    """
    spelling_counts = (
        raw.groupBy("district").count().withColumn("spelling", col("district"))
    )
    most_frequent_spelling = F.min(struct(-col("count"), "spelling"))["spelling"]
    return (
        with_standard_district(spelling_counts, vocabulary)
        .groupBy("district")
        .agg(
            F.sum("count").alias("listings"),
            count("spelling").alias("spellings"),
            most_frequent_spelling.alias("commonest_spelling"),
        )
    )


def _category_spellings(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return value counts for the category columns, with the standardized ``category`` of each value."""
    counts = materialize(value_counts(raw, CATEGORY_COLUMNS), "category-counts")
    category_exprs = {
        name: when(col("column_name") == name, col("value"))
        for name in CATEGORY_COLUMNS
    }
    standardized = with_standard_categories(
        counts.withColumns(category_exprs), vocabulary
    )
    return standardized.select(
        *counts.columns, coalesce(*CATEGORY_COLUMNS).alias("category")
    )

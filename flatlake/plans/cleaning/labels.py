"""Standardization of categories and district names written in three languages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flatlake.functions.arrays import bind
from flatlake.functions.text import (
    collapse_spaces,
    fold,
    remove_each,
    title_case,
    transliterate,
)
from flatlake.functions.words import Vocabulary
from flatlake.schema import CATEGORY_COLUMNS

# The word for "district" and its associated adjective suffixes, in the order they are removed.
_DISTRICT_AFFIXES = (" district", " район", "ский", "ская", "ское")

# Identifies CSS that was scraped in place of a district name.
_INVALID_VALUE_MARKER = "css"


def _normalize_for_lookup(column: str) -> Column:
    if column == "housing_type":
        return col(column)
    return remove_each(fold(column), ["."]) if column == "bathroom" else fold(column)


def with_standard_categories(
    listings: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Map free text to categories using the word list named after each column. Unmatched values become null."""
    # ``bind`` normalizes each value only once and keeps the lookup from generating a method too large for the JVM to compile.
    return listings.withColumns(
        {
            column: bind(_normalize_for_lookup(column), vocabulary[column].lookup)
            for column in columns
        }
    )


def with_standard_district(listings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Normalize ``district`` spellings to a canonical, title-cased name in Latin script."""
    district = col("district")
    translit_map = {
        char: replacement or ""
        for char, replacement in vocabulary["translit"].as_dict().items()
    }
    latin_name = title_case(
        collapse_spaces(
            transliterate(remove_each(district, _DISTRICT_AFFIXES), translit_map)
        )
    )
    is_valid = (district != "") & ~district.contains(_INVALID_VALUE_MARKER)
    return listings.withColumn("district", fold(district)).withColumn(
        "district",
        when(
            is_valid,
            vocabulary["district_override"].lookup(district, default=latin_name),
        ),
    )

"""Multi-hot encoding of the comma-separated amenity and nearby-place lists."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    transform,
    translate,
    when,
)

from flatlake.functions.arrays import typed_literal
from flatlake.functions.text import comma_items
from flatlake.operators.ranking import with_row_number
from flatlake.operators.reshape import multi_hot_encode, to_long
from flatlake.plans.cleaning.features import METRO_KEYWORDS
from flatlake.schema import AMENITY_TAGS, NEARBY_TAGS, flag_name
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import materialize

_METRO_TAG = "Metro"

# Source column for each flag prefix.
_LIST_COLUMNS = {"amenity": "amenities", "nearby": "nearby"}

# Output subdirectory that holds the versions of the wide table.
WIDE_TABLE = "tag_flags"

# Spark planning and Parquet slow down beyond roughly this many columns, so wider tables are split into groups.
COLUMNS_PER_GROUP = 500


def with_tag_flags(listings: DataFrame) -> DataFrame:
    """Add a 0/1 flag column for each predefined amenity and nearby tag; other items are ignored."""
    for prefix, tags in {"amenity": AMENITY_TAGS, "nearby": NEARBY_TAGS}.items():
        flags = {flag_name(prefix, tag): [tag] for tag in tags}
        listings = multi_hot_encode(
            listings, comma_items(_LIST_COLUMNS[prefix]), prefix, flags
        )
    return listings


def build_tag_catalogue(listings: DataFrame) -> DataFrame:
    """Return one row per prefix and tag in the data, with its ``position``, ``column_name`` and ``listings`` count."""
    list_columns = {prefix: col(column) for prefix, column in _LIST_COLUMNS.items()}
    tag_counts = (
        to_long(listings, [], list_columns, "string", "prefix", "list")
        # Many rows share the same list, so pre-aggregate to split each distinct list only once.
        .groupBy("prefix", "list")
        .count()
        .select(
            "prefix",
            "count",
            explode(_extract_tags(col("prefix"), "list")).alias("tag"),
        )
        .groupBy("prefix", "tag")
        .agg(F.sum("count").alias("listings"))
    )
    return with_row_number(tag_counts, ["tag"], "position", ["prefix"]).select(
        "prefix",
        "tag",
        col("position").cast("int"),
        _column_name(col("prefix"), col("tag")).alias("column_name"),
        "listings",
    )


def write_wide_tag_table(
    listings: DataFrame, output_dir: str, columns_per_group: int = COLUMNS_PER_GROUP
) -> DataFrame:
    """Publish a new version of the table with a flag for every tag in the data, and return the catalogue.

    To support any number of tags, the table is split into ``columns-0.parquet``, ``columns-1.parquet`` and so on.
    Each contains every row, with ``seq`` and up to ``columns_per_group`` flag columns.
    """
    catalogue = materialize(build_tag_catalogue(listings), "tag-catalogue")
    first_positions = catalogue.groupBy("prefix", "column_name").agg(
        F.min("position").alias("position")
    )
    columns = materialize(
        with_row_number(first_positions, ["prefix", "position"], "number"),
        "tag-columns",
    )
    listing_tags = listings.select("seq", _tag_column_names().alias("names"))
    with Parts(
        listings.sparkSession, f"{output_dir}/{WIDE_TABLE}"
    ).adding() as version_dir:
        for group, offset in enumerate(
            range(0, max(columns.count(), 1), columns_per_group)
        ):
            group_columns = columns.filter(
                col("number").between(offset + 1, offset + columns_per_group)
            )
            names = [
                name
                for _, name in sorted(
                    group_columns.select("number", "column_name").collect()
                )
            ]
            flags = (
                array_contains("names", name).cast("int").alias(name) for name in names
            )
            listing_tags.select("seq", *flags).write.parquet(
                f"{version_dir}/columns-{group}.parquet"
            )
    return catalogue


def _column_name(prefix: Column, tag: Column) -> Column:
    return concat_ws("_", prefix, translate(lower(tag), " ", "_"))


def _tag_column_names() -> Column:
    def to_column_names(prefix: Column, list_column: str) -> Column:
        names = transform(
            _extract_tags(prefix, list_column), lambda tag: _column_name(prefix, tag)
        )
        return coalesce(names, array())

    return concat(
        *(
            to_column_names(lit(prefix), column)
            for prefix, column in _LIST_COLUMNS.items()
        )
    )


def _extract_tags(prefix: Column, list_column: str) -> Column:
    """Extract the distinct tags from a list column, keeping all amenities but only known nearby-place types."""
    items = transform(
        array_remove(comma_items(list_column), ""),
        lambda item: when(lower(item).isin(*METRO_KEYWORDS), _METRO_TAG).otherwise(
            item
        ),
    )
    known_places = typed_literal([_METRO_TAG, *NEARBY_TAGS], "array<string>")
    return when(prefix == "nearby", array_intersect(items, known_places)).otherwise(
        array_distinct(items)
    )

"""Column expressions on cleaned listings, shared across analyses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

from flatlake.functions.arrays import row_sum
from flatlake.schema import AMENITY_FLAGS, NEARBY_FLAGS

SALE = "Sale"
RENT = "Rent"

TOP_RENOVATION_LEVEL = 2


def is_sale() -> Column:
    """Return whether the flat is for sale."""
    return col("listing_type") == SALE


def has_id() -> Column:
    """Return 1 if ``listing_id`` is not null, else 0. Shares and rankings only count listings with an id."""
    return isnotnull("listing_id").cast("int")


def amenity_count() -> Column:
    """Count the predefined amenities that the flat has."""
    return row_sum(AMENITY_FLAGS)


def nearby_count() -> Column:
    """Count the predefined place categories that are near the flat."""
    return row_sum(NEARBY_FLAGS)


def renovation_level() -> Column:
    """Encode renovation as 2 for high-end, 1 for average condition, and 0 for other or unknown values."""
    renovation = col("renovation")
    return (
        when(
            renovation.isin("euro_renovation", "designer_renovation"),
            TOP_RENOVATION_LEVEL,
        )
        .when(renovation == "average_condition", 1)
        .otherwise(0)
    )


def floor_class() -> Column:
    """Classify the floor as ``first``, ``last`` or ``middle``. A one-storey building's floor counts as ``first``."""
    floor = col("floor")
    return (
        when(floor == 1, "first")
        .when(floor == col("total_floors"), "last")
        .otherwise("middle")
    )


def age_category() -> Column:
    """Bucket age into ``new`` (1 to 10 years), ``mid`` (11 to 30) or ``old`` (any other non-null age, including 0)."""
    age = col("age")
    return (
        when(age.between(1, 10), "new")
        .when(age.between(11, 30), "mid")
        .when(age.isNotNull(), "old")
    )

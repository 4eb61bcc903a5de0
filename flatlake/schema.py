"""Schemas for listings, extracts and fetched pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def flag_name(prefix: str, tag: str) -> str:
    """Return a tag's 0/1 flag column name, e.g. ``amenity_cable_tv`` for ``("amenity", "Cable TV")``."""
    return f"{prefix}_{tag.lower().replace(' ', '_')}"


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


# A scraped listing, in canonical column order.
LISTING = struct_of(
    listing_id=TEXT,
    source=TEXT,
    seller_type=TEXT,
    housing_type=TEXT,
    region=TEXT,
    district=TEXT,
    rooms=INT,
    living_area_m2=DOUBLE,
    kitchen_area_m2=DOUBLE,
    total_area_m2=DOUBLE,
    floor=INT,
    total_floors=INT,
    building_type=TEXT,
    layout=TEXT,
    build_year=INT,
    ceiling_height=DOUBLE,
    bathroom=TEXT,
    furnished=INT,
    renovation=TEXT,
    commission=INT,
    amenities=TEXT,
    nearby=TEXT,
    negotiable=INT,
    price=DOUBLE,
    currency=TEXT,
    published_date=TEXT,
    description=TEXT,
    date_scraped=DATE,
    url=TEXT,
)

# A listing with a sequence number unique within its store or batch. All keep-first rules order by ``seq``.
RAW_LISTING = StructType([StructField("seq", BIGINT), *LISTING])

# Composite key that identifies a listing across sites.
LISTING_KEY = ("listing_id", "source")

# Physical attributes that most sellers omit, and free-text columns treated as categorical.
SPARSE_COLUMNS = ("living_area_m2", "kitchen_area_m2", "build_year", "ceiling_height")
CATEGORY_COLUMNS = ("housing_type", "building_type", "layout", "bathroom", "renovation")

# Tags encoded as flag columns in the extracts.
AMENITY_TAGS = (
    "Air Conditioning",
    "Balcony",
    "Cable TV",
    "Internet",
    "Kitchen",
    "Refrigerator",
    "TV",
    "Telephone",
    "Washing Machine",
)
NEARBY_TAGS = (
    "Bus Stop",
    "Cafe",
    "Clinic",
    "Entertainment",
    "Green Area",
    "Hospital",
    "Kindergarten",
    "Park",
    "Parking",
    "Playground",
    "Restaurant",
    "School",
    "Shops",
    "Supermarket",
)
AMENITY_FLAGS = tuple(flag_name("amenity", tag) for tag in AMENITY_TAGS)
NEARBY_FLAGS = tuple(flag_name("nearby", tag) for tag in NEARBY_TAGS)
FLAGS = (*AMENITY_FLAGS, *NEARBY_FLAGS, "near_metro_mentioned")

# A fully cleaned listing, and the two extracts projected from it.
CLEAN_LISTING = struct_of(
    seq=BIGINT,
    listing_id=TEXT,
    url=TEXT,
    listing_type=TEXT,
    seller_type=TEXT,
    housing_type=TEXT,
    region=TEXT,
    district=TEXT,
    rooms=INT,
    total_area_m2=DOUBLE,
    price=DOUBLE,
    currency=TEXT,
    price_usd=DOUBLE,
    price_per_sqr=DOUBLE,
    floor=INT,
    total_floors=INT,
    building_type=TEXT,
    layout=TEXT,
    build_year=INT,
    age=INT,
    ceiling_height=DOUBLE,
    bathroom=TEXT,
    furnished=INT,
    renovation=TEXT,
    **dict.fromkeys(FLAGS, INT),
    commission=INT,
    negotiable=INT,
    published_date=TEXT,
    date_scraped=DATE,
    description=TEXT,
)
ANALYSIS_EXTRACT = _drop_fields(CLEAN_LISTING, "seq", "description")
DATABASE_EXTRACT = _drop_fields(CLEAN_LISTING, "seq", "price", "currency")

# A fetched listing page. ``page_id`` is unique and reflects arrival order.
DETAIL_PAGE = struct_of(
    page_id=BIGINT,
    source=TEXT,
    url=TEXT,
    fetched_at=TimestampType(),
    http_status=INT,
    html=TEXT,
)

# A fetched search results page. ``page_no`` is its page number within the crawl ``run_id``.
SEARCH_PAGE = StructType([*DETAIL_PAGE, *struct_of(run_id=BIGINT, page_no=INT)])

# A term in one of the ordered vocabularies used by the jobs.
VOCABULARY = struct_of(
    term_id=BIGINT, list_name=TEXT, match_kind=TEXT, term=TEXT, maps_to=TEXT
)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Fail fast with a ``MissingColumnsError`` listing every required column missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema`` exactly.

    Missing columns, values that fail to cast and NaN all become null. Spark sorts NaN above
    every number, so it would otherwise be treated as a very high price.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {}
    for field in schema:
        if field.name not in actual_types:
            cast_exprs[field.name] = lit(None).cast(field.dataType)
        elif field.dataType == DOUBLE:
            cast_exprs[field.name] = nanvl(col(field.name).try_cast(DOUBLE), lit(None))
        elif field.dataType != actual_types[field.name]:
            cast_exprs[field.name] = col(field.name).try_cast(field.dataType)
    return df.withColumns(cast_exprs).select(*schema.names)

"""Definitions and storage locations of the four star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from flatlake.schema import (
    BIGINT,
    BOOLEAN,
    DATABASE_EXTRACT,
    DATE,
    DOUBLE,
    FLAGS,
    INT,
    TEXT,
    struct_of,
)
from flatlake.sources.parts import Parts
from flatlake.sources.tables import Target


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. Its first column is its primary key."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return self.schema.names[1:]


LOCATION_DIM = Table(
    "location_dim", struct_of(location_dim_id=BIGINT, region=TEXT, district=TEXT)
)
PROPERTY_DIM = Table(
    "property_dim",
    struct_of(
        property_dim_id=BIGINT,
        housing_type=TEXT,
        building_type=TEXT,
        layout=TEXT,
        bathroom=TEXT,
        furnished=BOOLEAN,
        renovation=TEXT,
    ),
)
LISTING_FACT = Table(
    "listing_fact",
    struct_of(
        listing_id=TEXT,
        property_dim_id=BIGINT,
        location_dim_id=BIGINT,
        rooms=INT,
        total_area_m2=DOUBLE,
        floor=INT,
        total_floors=INT,
        build_year=INT,
        age=INT,
        ceiling_height=DecimalType(3, 2),
        seller_type=TEXT,
        price_usd=DecimalType(12, 2),
        price_per_sqr=DecimalType(10, 2),
        listing_type=TEXT,
        negotiable=BOOLEAN,
        commission=BOOLEAN,
        date_scraped=DATE,
        published_date=DATE,
        url=TEXT,
        description=TEXT,
    ),
)
LISTING_ATTRIBUTES = Table(
    "listing_attributes", struct_of(listing_id=TEXT, **dict.fromkeys(FLAGS, BOOLEAN))
)

DIMENSIONS = (LOCATION_DIM, PROPERTY_DIM)
TABLES = (*DIMENSIONS, LISTING_FACT, LISTING_ATTRIBUTES)

# (child, parent) pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (LISTING_FACT, PROPERTY_DIM),
    (LISTING_FACT, LOCATION_DIM),
    (LISTING_ATTRIBUTES, LISTING_FACT),
)

# Quarantine table for rejected rows, with their original values and the rejection reason.
REJECTED_ROWS = Table(
    "rejected_rows",
    StructType([*struct_of(seq=BIGINT), *DATABASE_EXTRACT, *struct_of(reason=TEXT)]),
)

# Subdirectory that holds the published warehouse versions.
BUILDS_DIR = "warehouse"


class Warehouse:
    """The star schema and rejected rows tables, with storage targets keyed by table name."""

    def __init__(self, spark: SparkSession, targets: Mapping[str, Target]):
        self.spark = spark
        self.targets = targets

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open the ``<table>.parquet`` tables in the folder's latest build, or in the folder itself if it has none.

        Missing tables are treated as empty.
        """
        base_path = Parts(spark, f"{folder}/{BUILDS_DIR}").newest() or folder
        return cls(
            spark,
            {
                table.name: Target(f"{base_path}/{table.name}.parquet")
                for table in (*TABLES, REJECTED_ROWS)
            },
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.targets[table.name].read(self.spark, table.schema)

    def write(self, table: Table, df: DataFrame, mode: str) -> None:
        """Select the table's columns from ``df`` and write them with the given Spark save mode."""
        self.targets[table.name].write(df.select(*table.schema.names), mode)

"""Test helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flatlake.functions.words import Term, Vocabulary, WordList
from flatlake.schema import CLEAN_LISTING, DETAIL_PAGE, FLAGS, RAW_LISTING

DAY = datetime.date(2026, 5, 2)
FETCH_TIME = datetime.datetime(2026, 5, 2, 23, 30, tzinfo=datetime.UTC)

_DEFAULT_LISTING = {
    "source": "site_a",
    "region": "North",
    "district": "Hill",
    "rooms": 2,
    "total_area_m2": 50.0,
    "floor": 3,
    "total_floors": 9,
    "price": 50_000.0,
    "currency": "USD",
    "date_scraped": DAY,
}


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given schema from dicts. Missing keys become null."""
    return spark.createDataFrame(
        [[row.get(name) for name in schema.names] for row in rows], schema
    )


def raw_listings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build raw listings in the given order. Each row overrides a default listing with a unique ID."""
    records = (
        {"seq": seq, "listing_id": f"id{seq}", **_DEFAULT_LISTING, **row}
        for seq, row in enumerate(rows, 1)
    )
    return make_df(spark, RAW_LISTING, records)


def make_clean_listings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build cleaned listings in the given order. Each row overrides a default sale listing."""
    defaults = {**_DEFAULT_LISTING, **dict.fromkeys(FLAGS, 0)}
    defaults |= {
        "listing_type": "Sale",
        "price_usd": 50_000.0,
        "price_per_sqr": 1_000.0,
    }
    records = (
        {"seq": seq, "listing_id": f"id{seq}", **defaults, **row}
        for seq, row in enumerate(rows, 1)
    )
    return make_df(spark, CLEAN_LISTING, records)


def detail_pages(spark: SparkSession, source: str, *pages: str | Mapping) -> DataFrame:
    """Build fetched detail pages in the given order from HTML strings or dicts of column values."""
    defaults = {
        "source": source,
        "url": "https://x.example/p",
        "fetched_at": FETCH_TIME,
        "http_status": 200,
    }
    overrides = ({"html": page} if isinstance(page, str) else page for page in pages)
    return make_df(
        spark,
        DETAIL_PAGE,
        ({"page_id": n, **defaults, **page} for n, page in enumerate(overrides, 1)),
    )


def make_vocabulary(**lists: Mapping[str, str | None]) -> Vocabulary:
    """Build a vocabulary whose terms match whole strings rather than substrings."""
    return Vocabulary(
        {
            name: WordList(
                tuple(Term(*pair, substring=False) for pair in terms.items())
            )
            for name, terms in lists.items()
        }
    )


def check_cases(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    cases: Mapping,
    input_type="string",
):
    """Assert that ``column_fn`` maps each key of ``cases`` to its expected value."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def collect_column(df: DataFrame, column_name: str, order_by: str = "seq") -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[column_name] for row in df.orderBy(order_by).collect()]


def read_published_rows(folder) -> list[dict]:
    """Read the rows of the latest committed version in a folder."""
    return pq.read_table(max(folder.glob("*/_SUCCESS")).parent).to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding differences."""
    columns, expected = actual.columns, list(expected)
    if expected:
        assert sorted(columns) == sorted(expected[0])
    actual_rows = sorted((tuple(row) for row in actual.collect()), key=_sort_key)
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert (
            not differences
        ), f"row {actual_row[:3]} (actual, expected): {differences}"
    assert len(actual_rows) == len(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right

import datetime
from decimal import Decimal

import pytest

from flatlake import session
from flatlake.plans.warehouse import checks, loading, queries, screening, views
from flatlake.plans.warehouse.dimensions import extend_dimension
from flatlake.plans.warehouse.tables import (
    LISTING_ATTRIBUTES,
    LISTING_FACT,
    LOCATION_DIM,
    PROPERTY_DIM,
    REJECTED_ROWS,
    TABLES,
    Warehouse,
)
from flatlake.sources.tables import Target
from tests.support import make_clean_listings, collect_column, make_df


class FailingTarget(Target):
    """A table target that simulates an interruption before any data is written."""

    def write(self, df, mode):
        raise InterruptedError


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.in_folder(spark, str(tmp_path))


def row_counts(warehouse):
    return [warehouse.read(table).count() for table in TABLES]


def test_build_casts_types_rejects_invalid_rows_and_replaces_previous_load(
    spark, warehouse, tmp_path
):
    warehouse.write(
        LISTING_FACT,
        make_df(spark, LISTING_FACT.schema, [{"listing_id": "earlier load"}]),
        "append",
    )
    extract_df = make_clean_listings(
        spark,
        {"listing_id": "a", "price_usd": 9_999_999_999.995},
        {
            "listing_id": "a",
            "price_usd": 1.005,
            "ceiling_height": 9.995,
            "published_date": "30/02/2026",
        },
        {"listing_id": "a"},
        {"listing_id": None},
        {
            "listing_id": "b",
            "region": None,
            "commission": 2,
            "published_date": "01/03/2026",
        },
        {"listing_id": "c", "region": None, "commission": 0},
    )
    cast_failure_counts = loading.build_warehouse(extract_df, str(tmp_path))
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    assert cast_failure_counts == {
        "ceiling_height": 1,
        "price_usd": 0,
        "price_per_sqr": 0,
        "published_date": 1,
    }

    row_a, row_b, row_c = (
        views.denormalize_listings(warehouse).orderBy("listing_id").collect()
    )
    assert (row_a.price_usd, row_a.ceiling_height, row_a.published_date) == (
        Decimal("1.01"),
        None,
        None,
    )
    assert (row_a.commission, row_b.commission, row_c.commission) == (None, True, False)
    assert row_b.published_date == datetime.date(2026, 3, 1)
    assert row_a.location_dim_id != row_b.location_dim_id == row_c.location_dim_id

    rejected_df = warehouse.read(REJECTED_ROWS)
    assert dict(rejected_df.select("seq", "reason").collect()) == {
        1: "price_overflow",
        3: "repeated_key",
        4: "null_key",
    }


def test_failed_rebuild_keeps_previous_warehouse_version(spark, tmp_path, monkeypatch):
    def raise_violation(_):
        raise checks.ConstraintViolation

    loading.build_warehouse(make_clean_listings(spark, {}), str(tmp_path))
    monkeypatch.setattr(loading, "enforce_constraints", raise_violation)
    with pytest.raises(checks.ConstraintViolation):
        loading.build_warehouse(
            make_clean_listings(spark, {"district": "Other"}, {}), str(tmp_path)
        )
    assert collect_column(
        views.denormalize_listings(Warehouse.in_folder(spark, str(tmp_path))),
        "district",
        "listing_id",
    ) == ["Hill"]


def test_empty_extract_builds_empty_warehouse(spark, tmp_path):
    assert set(
        loading.build_warehouse(make_clean_listings(spark), str(tmp_path)).values()
    ) == {0}
    assert row_counts(Warehouse.in_folder(spark, str(tmp_path))) == [0] * 4


def test_rejected_rows_accumulate_across_merges_without_duplicates(spark, warehouse):
    first_df = make_clean_listings(spark, {"listing_id": None})
    second_df = make_clean_listings(spark, {"price_usd": 1e12})
    for extract_df in (first_df, second_df, first_df):
        loading.merge_into_warehouse(extract_df, warehouse)
    assert collect_column(warehouse.read(REJECTED_ROWS), "reason", "reason") == [
        "null_key",
        "price_overflow",
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "stopped_at", [LISTING_ATTRIBUTES, LISTING_FACT], ids=lambda table: table.name
)
def test_rerun_completes_interrupted_merge(spark, warehouse, stopped_at):
    extract_df = make_clean_listings(
        spark, {"district": None}, {"layout": "studio"}, {}
    )
    failing_targets = {
        stopped_at.name: FailingTarget(warehouse.targets[stopped_at.name].path)
    }
    with pytest.raises(InterruptedError):
        loading.merge_into_warehouse(
            extract_df, Warehouse(spark, {**warehouse.targets, **failing_targets})
        )
    assert warehouse.read(LISTING_FACT).count() == 0

    assert loading.merge_into_warehouse(extract_df, warehouse).inserted.count() == 3
    assert row_counts(warehouse) == [2, 2, 3, 3]
    checks.enforce_constraints(warehouse)


def test_merge_reuses_lowest_surrogate_key_and_skips_existing_listings(
    spark, warehouse
):
    duplicate_locations_df = spark.createDataFrame(
        [(9, "North", None), (4, "North", None)], LOCATION_DIM.schema
    )
    warehouse.write(LOCATION_DIM, duplicate_locations_df, "append")
    merge_result = loading.merge_into_warehouse(
        make_clean_listings(spark, {"district": None}, {}), warehouse
    )
    assert collect_column(merge_result.inserted, LOCATION_DIM.key, "listing_id") == [
        4,
        10,
    ]

    changed_df = make_clean_listings(spark, {"district": "Moved"}, {"price_usd": 1.0})
    assert loading.merge_into_warehouse(changed_df, warehouse).inserted.collect() == []
    assert row_counts(warehouse) == [3, 1, 2, 2]


def test_extend_dimension_assigns_keys_in_first_seen_order_on_json_target(
    spark, tmp_path
):
    target = Target(str(tmp_path / "places"), "json", {"compression": "gzip"})
    extract_df = make_clean_listings(
        spark, {"district": "Z"}, {"district": None}, {"district": "Z"}
    )
    assert [extend_dimension(extract_df, LOCATION_DIM, target) for _ in range(2)] == [
        0,
        2,
    ]
    assert sorted(target.read(spark, LOCATION_DIM.schema).collect()) == [
        (1, "North", "Z"),
        (2, "North", None),
    ]


def test_constraint_error_lists_each_violation(spark, warehouse):
    facts_df = make_df(
        spark, LISTING_FACT.schema, [{"listing_id": "a", "location_dim_id": 5}] * 2
    )
    warehouse.write(LISTING_FACT, facts_df, "append")
    with pytest.raises(checks.ConstraintViolation) as exc_info:
        checks.enforce_constraints(warehouse)
    assert str(exc_info.value).split("; ") == [
        "listing_fact: key_repeated in 2 rows",
        "listing_fact: location_dim_id has no parent in 2 rows",
        "listing_fact: price_null in 2 rows",
    ]


def test_finds_type_violations_at_boundary_values(spark):
    extract_df = make_clean_listings(
        spark,
        {
            "listing_id": "a",
            "ceiling_height": 9.994,
            "price_per_sqr": 99_999_999.99,
            "published_date": "29/02/2024",
        },
        {"listing_id": "a", "ceiling_height": 9.995, "published_date": "29/02/2026"},
        {"listing_id": None, "price_usd": 1e10},
        {"listing_id": None},
        {"listing_id": "A"},
    )
    assert sorted(
        row[:3] for row in screening.find_type_violations(extract_df).collect()
    ) == [
        (2, "ceiling_height", "overflow"),
        (2, "listing_id", "repeated_key"),
        (2, "published_date", "bad_date"),
        (3, "listing_id", "null_key"),
        (3, "price_usd", "overflow"),
        (4, "listing_id", "null_key"),
    ]


def test_sales_summary_counts_each_fact_once_despite_constraint_violations(
    spark, warehouse
):
    sale = {"listing_type": "Sale", "location_dim_id": 1, "property_dim_id": 1}
    rows_by_table = {
        LOCATION_DIM: [{"location_dim_id": 1, "region": "North"}],
        PROPERTY_DIM: [{"property_dim_id": 1, "building_type": "brick"}],
        LISTING_ATTRIBUTES: [
            {"listing_id": listing_id, "near_metro_mentioned": near_metro}
            for listing_id, near_metro in [
                ("a", True),
                ("a", True),
                ("a", False),
                (None, True),
            ]
        ],
        LISTING_FACT: [
            sale | {"listing_id": "a", "price_usd": Decimal(10)},
            sale
            | {
                "listing_id": "a",
                "price_usd": Decimal(21),
                "price_per_sqr": Decimal(3),
            },
            sale | {"location_dim_id": 9},
            sale | {"listing_id": "b", "listing_type": "Rent"},
        ],
    }
    for table, rows in rows_by_table.items():
        warehouse.write(table, make_df(spark, table.schema, rows), "append")
    assert set(views.summarize_sales(warehouse).collect()) == {
        ("North", "brick", True, 2, 15.5, 3.0),
        (None, "brick", False, 1, None, None),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.check_warehouse_constraints,
        queries.check_warehouse_orphans,
        queries.star_market_summary,
    ],
)
def test_shuffle_partitions_scale_with_fact_table_size(
    spark, data_root, monkeypatch, query
):
    folder = data_root / "sf0.01"
    monkeypatch.setattr(
        session,
        "_STORED_BYTES_PER_PARTITION",
        (folder / "listing_fact.parquet").stat().st_size // 70,
    )
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.shuffle.partitions")
    query(new_session, str(folder))
    assert int(new_session.conf.get("spark.sql.shuffle.partitions")) == max(
        70, spark.sparkContext.defaultParallelism
    )

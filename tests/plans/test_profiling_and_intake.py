import pytest
from pyspark.sql.functions import col, lit

from flatlake.plans.intake.queries import append_listings
from flatlake.plans.profiling import (
    audits,
    cleaned,
    columns,
    dictionary,
    queries,
    spellings,
)
from flatlake.schema import LISTING
from tests.support import (
    assert_same_rows,
    make_vocabulary,
    read_published_rows,
    raw_listings,
    read_table_rows,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = read_table_rows(data_dir, "raw_listings")
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == LISTING.names
    for name, non_null_count, estimate in profile:
        values = [row[name] for row in rows if row[name] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_approx_distinct_counts(spark):
    mod_cols = {f"mod_{size}": col("id") % size for size in (10, 1_500, 3_000, 60_000)}
    df = spark.range(0, 60_000, numPartitions=1).withColumns(
        mod_cols | {"blank": lit(""), "none": lit(None)}
    )
    column_names = df.columns[1:]
    original_counts, duplicated_counts = (
        [
            row.approx_distinct
            for row in columns.estimated_distinct_counts(
                input_df, column_names
            ).collect()
        ]
        for input_df in (df, df.union(df).repartition(50))
    )
    assert (
        original_counts
        == duplicated_counts
        == pytest.approx([10, 1_500, 3_000, 60_000, 1, 0], rel=0.05)
    )


def test_profiling_handles_empty_input(spark):
    empty_df = raw_listings(spark)
    assert columns.null_counts(empty_df, ["url"]).collect() == [("url", 0, 0, None)]
    assert columns.describe(empty_df, ["rooms"]).collect() == [
        ("rooms", 0, *[None] * 7)
    ]
    assert audits.count_duplicates(empty_df).collect() == [(0,) * 6]
    assert audits.log_scale_histograms(empty_df).collect() == []


def test_stddev_of_single_value_is_null(spark):
    stats_df = columns.describe(
        raw_listings(spark, {"rooms": 3}, {"rooms": None}), ["rooms"]
    )
    assert stats_df.collect() == [("rooms", 1, 3.0, None, *[3.0] * 5)]


def offers(spark, column_name, cases):
    """Build raw listings from (column value, price) pairs."""
    return raw_listings(
        spark, *({column_name: value, "price": price} for value, price in cases)
    )


def test_suspect_value_bounds_are_exclusive(spark):
    edge_cases = [
        {"price": price} for price in (3_000.0, 3_000.5, 5_000.0, 30_000.0, None)
    ]
    edge_cases += [
        {"total_area_m2": 125.0, "floor": 30},
        {"total_area_m2": 125.1, "floor": 31},
    ]
    assert sorted(
        row[:2]
        for row in audits.find_suspect_listings(
            raw_listings(spark, *edge_cases)
        ).collect()
    ) == [
        (2, "price_3000_30000"),
        (2, "price_3000_5000"),
        (3, "price_3000_30000"),
        (5, "no_price"),
        (7, "area_over_125"),
        (7, "floor_over_30"),
    ]


def test_counts_listings_matching_both_or_neither_keyword_list(spark):
    vocabulary = make_vocabulary(rent_word={"let": None}, sale_word={"buy": None})
    raw_df = offers(
        spark,
        "description",
        [("buy to let", 9e4), ("buy", 9e4), (None, 9e4), ("", 5.0), ("buy let", None)],
    )
    assert sorted(audits.count_ambiguous_keywords(raw_df, vocabulary).collect()) == [
        ("Rent", 1, 0, 1),
        ("Sale", 3, 1, 1),
    ]


def test_all_null_column_has_only_the_missing_group(spark):
    raw_df = offers(
        spark,
        "build_year",
        [(2000, 1.0), (2000, 2.0), (1990, 9.0), (None, 20.0), (None, None)],
    )
    stats = {row[:2]: row[2:] for row in audits.prices_by_missingness(raw_df).collect()}
    assert (stats["build_year", False], stats["build_year", True]) == (
        (3, 4.0, 2.0),
        (1, 20.0, 20.0),
    )
    assert (
        stats["ceiling_height", True] == (4, 8.0, 5.5)
        and ("ceiling_height", False) not in stats
    )


def test_currency_audit_groups_by_raw_value(spark):
    raw_df = offers(
        spark,
        "currency",
        [
            ("UZS", 12_700.0),
            ("UZS", 38_100.0),
            ("uzs", 9.0),
            (None, 5.0),
            ("EUR", None),
        ],
    )
    assert set(audits.prices_by_currency(raw_df).collect()) == {
        ("UZS", 2, 1.0, 2.0, 3.0),
        ("uzs", 1, 9.0, 9.0, 9.0),
        (None, 1, 5.0, 5.0, 5.0),
    }


def test_null_counts_as_one_distinct_value(spark):
    raw_df = raw_listings(
        spark, *({"layout": layout} for layout in ("a", "a", "A", "", None, None))
    )
    assert sorted(columns.distinct_counts(raw_df, ["layout", "rooms"]).collect()) == [
        ("layout", 4, 2, True),
        ("rooms", 1, 0, False),
    ]


def test_spelling_variants_are_counted_by_standardized_value(spark):
    vocabulary = make_vocabulary(
        layout={"open": "studio"},
        district_override={"hil": "Hill"},
        translit={"ы": "y"},
    )
    pairs = zip(
        ("open", "open", " OPEN", "maze", "maze", None),
        ("Hill", "hill district", "HIL", "HIL", " ", None),
    )
    raw_df = raw_listings(
        spark, *({"layout": layout, "district": district} for layout, district in pairs)
    )
    assert spellings.find_unmapped_categories(raw_df, vocabulary).collect() == [
        ("layout", "maze", 2)
    ]
    assert ("layout", "studio", 3, 2) in spellings.count_standard_categories(
        raw_df, vocabulary
    ).collect()
    assert ("Hill", 4, 3, "HIL") in spellings.count_standard_districts(
        raw_df, vocabulary
    ).collect()


def test_data_dictionary_bounds_are_inclusive_and_violations_keep_raw_values(
    spark, tmp_path
):
    raw_df = raw_listings(
        spark,
        {
            "listing_id": "aB123",
            "price": 500.0,
            "total_area_m2": 500.0,
            "total_floors": 2,
        },
        {
            "listing_id": "aB123\n",
            "price": 1_000_000.0,
            "currency": "UZS",
            "layout": "",
        },
        {"listing_id": None, "price": None, "published_date": "31/04/2026"},
    )
    counts = {
        row[0]: row[1:]
        for row in dictionary.check_against_dictionary(raw_df, str(tmp_path)).collect()
    }
    assert (
        len(counts) == 21
        and counts["price"] == (1, 1, 1, 2)
        and counts["rooms"] == (0, 3, 0, None)
    )
    assert sorted(
        tuple(row.values())
        for row in read_published_rows(tmp_path / dictionary.VIOLATIONS_TABLE)
    ) == [
        (2, "layout", ""),
        (2, "listing_id", "aB123\n"),
        (2, "price", "1000000.0"),
        (3, "published_date", "31/04/2026"),
    ]


def test_profiles_floors_before_floor_filter_and_details_after(spark, vocabulary):
    raw_df = raw_listings(
        spark,
        {"build_year": 1899},
        {"floor": 100, "build_year": 2000},
        {"rooms": 7, "floor": 500},
    )
    profile = cleaned.profile_cleaned(raw_df, vocabulary).collect()
    stats = {(row.column_name, row.statistic, row.bin): row.value for row in profile}
    assert len(stats) == 5 * 9 + 100 + 17
    assert [
        stats["floor", *key] for key in (("max", 0), ("log_bin", 1), ("log_bin", 17))
    ] == [100, 1, 1]
    assert [stats[name, "n", 0] for name in ("total_area_m2", "build_year", "age")] == [
        2,
        1,
        0,
    ]
    assert (stats["age", "nulls", 0], stats["age", "mean", 0]) == (1, None)


def test_sample_is_subset_of_extract(spark, data_dir):
    sample_df = queries.sample_listings(spark, data_dir)
    extract = {
        tuple(row[name] for name in sample_df.columns)
        for row in read_table_rows(data_dir, "listing_extract")
    }
    assert len(extract.intersection(sample_df.collect())) == 7


def test_append_preserves_all_rows_of_both_tables_in_order(spark, data_dir):
    expected = [
        {"origin": origin, **row}
        for origin, table in (("stored", "raw_listings"), ("new", "new_listings"))
        for row in sorted(read_table_rows(data_dir, table), key=lambda row: row["seq"])
    ]
    store_df = append_listings(spark, data_dir)
    assert_same_rows(store_df.drop("store_seq"), expected)
    positions = sorted(store_df.select("store_seq", "origin", "seq").collect())
    assert [row[1:] for row in positions] == [
        (row["origin"], row["seq"]) for row in expected
    ]
    assert len({row.store_seq for row in positions}) == len(expected)
    assert all(row.store_seq == row.seq for row in positions if row.origin == "stored")

import logging

import pyarrow.parquet as pq
import pytest

from flatlake.plans.cleaning import (
    basic,
    features,
    full,
    funnel,
    labels,
    prices,
    sizes,
    tags,
)
from flatlake.plans.cleaning.rules import CleaningRules
from flatlake.schema import ANALYSIS_EXTRACT, MissingColumnsError
from flatlake.sources.extracts import read_extract
from flatlake.sources.parts import Parts
from flatlake.sources.tables import read_table
from tests.support import (
    collect_column,
    executed_plan,
    read_published_rows,
    raw_listings,
)


def make_listings_with_values(spark, column, values):
    return raw_listings(spark, *({column: value} for value in values))


def test_only_uzs_is_converted(spark):
    offers = [
        (28_575.0, "UZS"),
        (500.55, "EUR"),
        (500.0, "uzs"),
        (-1.0, None),
        (None, "USD"),
    ]
    raw_df = raw_listings(
        spark, *({"price": price, "currency": currency} for price, currency in offers)
    )
    assert collect_column(prices.filter_priced(raw_df), "price_usd") == [
        2.2,
        500.55,
        500.0,
        -1.0,
    ]


def test_keywords_determine_listing_type_only_between_price_thresholds(
    spark, vocabulary
):
    cases = [
        ("Сдаётся квартира", None, 60_000.0, (3, 0, "Sale")),
        ("ПРОДАЕТСЯ", None, 1_999.0, (0, 3, "Rent")),
        ("ПРОДАЕТСЯ", None, 2_000.0, (0, 3, "Sale")),
        ("продаю или сдаю", None, 5_000.0, (3, 3, "Rent")),
        ("продаю или сдаю", "/Sotiladi", 5_000.0, (3, 4, "Sale")),
        ("Арендага берилади", None, 300.0, (6, 0, "Rent")),
        (None, None, 9_999.9, (0, 0, "Rent")),
        (None, None, 10_000.0, (0, 0, "Sale")),
    ]
    raw_df = raw_listings(
        spark,
        *(
            {"description": text, "url": url, "price": price}
            for text, url, price, _ in cases
        ),
    )
    classified_df = (
        prices.classify_listing_type(raw_df, vocabulary)
        .orderBy("seq")
        .select("rent_score", "sale_score", "listing_type")
    )
    assert classified_df.collect() == [expected for *_, expected in cases]


def test_price_cap_is_inclusive_and_keeps_null_price_per_area(spark, vocabulary):
    cases = [(50_000.0, 1.0), (50_000.01, 1.0), (1e9, 0.0), (1e9, None), (500.0, 0.001)]
    raw_df = raw_listings(
        spark, *({"price": price, "total_area_m2": area} for price, area in cases)
    )
    valid_df = prices.filter_valid_prices(raw_df, vocabulary)
    assert dict(valid_df.select("seq", "price_per_sqr").collect()) == {
        1: 50_000.0,
        3: None,
        4: None,
        5: None,
    }


def test_area_limit_is_derived_from_data(spark):
    areas = [
        {"total_area_m2": area}
        for area in (29.0, 30.0, 60.0, 60.0, 70.0, 70.0, 80.0, 400.0, 400.1, None)
    ]
    raw_df = raw_listings(spark, *areas, {"total_area_m2": 1.0, "rooms": 7})
    limit = sizes.compute_area_limit(raw_df)
    assert limit == (60.0, 80.0, 30.0)
    assert collect_column(sizes.filter_valid_sizes(raw_df, limit), "seq") == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_size_filters_are_pushed_down(spark, data_root):
    raw_df = read_table(spark, str(data_root / "sf0.001"), "raw_listings")
    plan = executed_plan(
        sizes.filter_valid_sizes(raw_df, sizes.AreaLimit(1.0, 2.0, 10.0)).select("seq")
    )
    assert "PushedFilters: [IsNotNull(rooms)" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "housing_type",
            {
                "Новостройка.": "new building",
                "Resale": None,
                " resale": None,
                None: None,
            },
        ),
        (
            "building_type",
            {
                " КИРПИЧНЫЙ ": "brick",
                "газоблок": "block",
                "css-brick": None,
                "каркас": None,
            },
        ),
        (
            "layout",
            {
                "Смежно-раздельная": "adjacent_separate",
                "Separate ": "separate",
                "separate door": None,
            },
        ),
        (
            "bathroom",
            {"2.": "2+ bathrooms", "Совмещенный": "combined", ".": None, "1": None},
        ),
        (
            "renovation",
            {
                "евро ремонт керак": "needs_renovation",
                "Евроремонт": "euro_renovation",
                "good": None,
            },
        ),
    ],
)
def test_standardises_categories(spark, vocabulary, name, cases):
    standardised_df = labels.with_standard_categories(
        make_listings_with_values(spark, name, cases), vocabulary, [name]
    )
    assert collect_column(standardised_df, name) == list(cases.values())


def test_standardises_districts(spark, vocabulary):
    cases = {
        " MIRU-ZARMBEK District": "Miru Zarmbek",
        "Жовизарский  район": "Zhovizar",
        "zumo-ota o'rda 2б": "Zumo-Ota O'Rda 2B",
        "ский": "",
        ".CSS-1x": None,
        " ": None,
        None: None,
    }
    standardised_df = labels.with_standard_district(
        make_listings_with_values(spark, "district", cases), vocabulary
    )
    assert collect_column(standardised_df, "district") == list(cases.values())


def test_out_of_range_build_year_is_preserved_with_null_age(spark):
    years = [1899, 1900, 2030, 2031, None]
    features_df = features.with_features(
        make_listings_with_values(spark, "build_year", years),
        CleaningRules(current_year=2030),
    )
    assert collect_column(features_df, "age") == [None, 130, 0, None, None]
    assert collect_column(features_df, "build_year") == years


def test_metro_match_is_case_insensitive_and_does_not_span_columns(spark):
    raw_df = raw_listings(
        spark,
        {"description": "5 МЕТРОВ"},
        {"url": "/Metro"},
        {"url": "me", "description": "tro"},
        {},
    )
    assert collect_column(features.with_features(raw_df), "near_metro_mentioned") == [
        1,
        1,
        0,
        0,
    ]


def test_imputes_nulls_except_in_all_null_columns(spark):
    raw_df = raw_listings(
        spark,
        {"build_year": 1990, "layout": "b"},
        {"build_year": 1991, "layout": ""},
        {},
    )
    imputed = features.impute_nulls(raw_df).filter("seq = 3").first()
    assert (imputed.build_year, imputed.build_year_missing, imputed.layout) == (
        1990.5,
        1,
        "",
    )
    assert (
        imputed.ceiling_height,
        imputed.ceiling_height_missing,
        imputed.bathroom,
    ) == (None, 1, None)


def test_tag_flags_require_exact_match_and_replace_existing_flags(spark):
    raw_df = make_listings_with_values(
        spark, "amenities", ["Cable TV, tv", " ,TV ,TV", None]
    )
    flagged_df = tags.with_tag_flags(
        raw_df.withColumn("amenity_sauna", raw_df["rooms"])
    )
    assert collect_column(flagged_df, "amenity_tv") == [0, 1, 0]
    assert "amenity_sauna" not in flagged_df.columns


def test_wide_table_is_rebuilt_with_one_column_per_normalised_tag(spark, tmp_path):
    path = str(tmp_path / "wide")
    tags.write_wide_tag_table(
        make_listings_with_values(spark, "amenities", ["Sauna"]), path
    )
    raw_df = raw_listings(
        spark,
        {"amenities": "TV, Сейф (1.5 м)", "nearby": "МЕТРО, Zoo"},
        {"amenities": "tv,"},
        {},
    )
    tags.write_wide_tag_table(raw_df, path)
    wide_df = spark.read.parquet(
        f"{Parts(spark, f'{path}/{tags.WIDE_TABLE}').newest()}/columns-0.parquet"
    )
    assert wide_df.columns == [
        "seq",
        "amenity_tv",
        "amenity_сейф_(1.5_м)",
        "nearby_metro",
    ]
    assert sorted(wide_df.collect()) == [(1, 1, 1, 1), (2, 1, 0, 0), (3, 0, 0, 0)]


def test_wide_table_supports_thousands_of_tags(spark, tmp_path):
    tag_lists = [", ".join(f"T{n}" for n in range(start, 5_001, 2)) for start in (0, 1)]
    catalogue_df = tags.write_wide_tag_table(
        make_listings_with_values(spark, "amenities", tag_lists).coalesce(1),
        str(tmp_path),
    )
    flags = {}
    for group_path in tmp_path.glob(f"{tags.WIDE_TABLE}/*/columns-*.parquet"):
        flags |= (
            pq.read_table(group_path).sort_by("seq").drop_columns("seq").to_pydict()
        )
    assert catalogue_df.count() == 5_001
    assert flags == {f"amenity_t{n}": [1 - n % 2, n % 2] for n in range(5_001)}


@pytest.mark.parametrize("rows", [0, 150])
def test_basic_cleaning_writes_complete_report_and_logs_totals(
    spark, vocabulary, tmp_path, caplog, rows
):
    with caplog.at_level(logging.INFO, "flatlake"):
        basic.run_basic_cleaning(
            make_listings_with_values(spark, "rooms", range(rows)),
            vocabulary,
            str(tmp_path),
        )
    report = read_published_rows(tmp_path / basic.REPORT_TABLE)
    assert sum(row["metric"] == "rooms before the filter" for row in report) == rows
    assert (
        f"rows after deduplication: {rows}" in caplog.text
        and "rows without a price: 0" in caplog.text
    )
    assert str(tmp_path / basic.REPORT_TABLE) in caplog.text


def test_keywords_are_scored_once_for_listing_type_and_price_cap(spark, vocabulary):
    plan = executed_plan(
        prices.filter_valid_prices(raw_listings(spark, {}), vocabulary).select(
            "price_per_sqr"
        )
    )
    assert plan.count("lower(description") == 1


def test_only_full_cleaning_keeps_listing_whose_first_row_has_null_price(
    spark, vocabulary, tmp_path
):
    duplicate = {"listing_id": "a", "price": 500_000_000.0, "currency": "UZS"}
    raw_df = raw_listings(
        spark,
        {"listing_id": "a", "price": None},
        duplicate,
        duplicate,
        {"listing_id": "a"},
        {"rooms": 9},
    )

    basic_result = basic.run_basic_cleaning(raw_df, vocabulary, str(tmp_path))
    assert basic_result.listings.collect() == []
    assert {
        (row.metric, row.value): row.listings
        for row in basic_result.report.filter("listings > 0").collect()
    } == {
        ("rows before deduplication", "all"): 5,
        ("rows after deduplication", "all"): 2,
        ("rows without a price", "all"): 1,
        ("housing type", None): 1,
        ("rooms before the filter", "9"): 1,
    }

    full_result = full.run_full_cleaning(
        raw_df, vocabulary, str(tmp_path), CleaningRules(uzs_per_usd=10_000)
    )
    assert full_result.listings.select("seq", "price_usd").collect() == [(2, 50_000.0)]
    removed_by_step = {
        step: count for step, count in full_result.rows_removed.items() if count
    }
    assert removed_by_step == {
        "distinct_rows": 1,
        "price_present": 1,
        "first_per_id": 1,
        "rooms": 1,
    }
    assert (
        read_extract(
            spark, ANALYSIS_EXTRACT, f"{full_result.folder}/{full.ANALYSIS_CSV}"
        ).count()
        == 1
    )


def test_rerun_replaces_all_extracts_atomically(
    spark, vocabulary, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)

    def run_cleaning(listing_id):
        return full.run_full_cleaning(
            raw_listings(spark, {"listing_id": listing_id}), vocabulary, output_dir
        )

    def read_published_ids():
        paths = (
            full.get_latest_extract_path(spark, output_dir, name)
            for name in (full.ANALYSIS_CSV, full.DATABASE_CSV)
        )
        tables = [
            full.read_clean_table(spark, output_dir),
            *(spark.read.csv(path, header=True) for path in paths),
        ]
        return [row.listing_id for table in tables for row in table.collect()]

    def interrupt_write(*_):
        raise InterruptedError

    first_result = run_cleaning("old")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full, "write_extract", interrupt_write)
        run_cleaning("lost")
    assert read_published_ids() == ["old"] * 3
    run_cleaning("new")
    assert read_published_ids() == ["new"] * 3
    assert first_result.listings.first().listing_id == "old"


def test_funnel_reports_all_steps_for_empty_input(spark, vocabulary):
    steps_df = funnel.compute_funnel(raw_listings(spark), vocabulary).steps
    assert collect_column(steps_df, "rows_after", "step_no") == [0] * 9


def test_missing_columns_are_listed_in_error(spark, vocabulary, tmp_path):
    raw_df = raw_listings(spark, {}).drop("kitchen_area_m2", "url")
    with pytest.raises(MissingColumnsError, match="kitchen_area_m2, url"):
        basic.run_basic_cleaning(raw_df, vocabulary, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="kitchen_area_m2, url"):
        full.run_full_cleaning(raw_df, vocabulary, str(tmp_path))

import bisect
import itertools
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from flatlake.plans.market import bargains, prices, queries, regions, report, sql, stock
from flatlake.plans.modelling.sql import CEILING_PRICE_TREND
from flatlake.schema import MissingColumnsError
from flatlake.sources.parts import Parts
from flatlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_clean_listings,
    collect_column,
    run_sql,
    read_table_rows,
)


def test_region_ranking_counts_non_null_ids_but_uses_all_rows_for_median(spark):
    extract_df = make_clean_listings(
        spark,
        {"region": "b", "price_usd": 10.0},
        {"region": "b", "price_usd": 20.0, "listing_id": None},
        {"region": "B"},
        {"region": None},
        {"region": "c", "listing_type": "Rent"},
    )
    assert regions.rank_regions_by_listing_count(extract_df).collect() == [
        ("B", 1, 1, 50_000.0),
        ("b", 2, 1, 15.0),
    ]


def test_sale_share_is_null_for_region_without_sales(spark):
    rent = {"listing_type": "Rent"}
    extract_df = make_clean_listings(
        spark,
        {"region": "a", **rent},
        {"region": "b", **rent},
        {"region": "b", "listing_id": None},
        {"region": "c", "listing_id": None},
    )
    assert collect_column(
        regions.sale_and_rent_shares(extract_df), "sale_pct", "region"
    ) == [None, 0.0, None]


def test_median_step_is_null_for_non_consecutive_room_counts(spark):
    box_stats_df = prices.box_stats_by_rooms(
        make_clean_listings(spark, {"rooms": 1}, {"rooms": 3}, {"rooms": 4})
    )
    assert collect_column(box_stats_df, "median_step", "rooms") == [None, None]


def test_age_zero_counts_as_old(spark):
    extract_df = make_clean_listings(
        spark, *({"age": age} for age in (0, 1, 10, 11, 30, 31, 31, 31, None))
    )
    assert sorted(stock.age_shares(extract_df).collect()) == [
        ("mid", 2, 25.0),
        ("new", 2, 25.0),
        ("old", 4, 50.0),
    ]


def test_sizes_round_ties_to_even(spark):
    extract_df = make_clean_listings(
        spark, {"total_area_m2": 54.5}, {"total_area_m2": 53.5}
    )
    assert stock.find_most_common_sizes(extract_df).collect() == [
        (2, 54, 1, 2, "2 xonali, 54 m²")
    ]


def test_every_amenity_is_listed_even_without_sales(spark):
    assert (
        collect_column(
            regions.count_amenity_mentions(make_clean_listings(spark)),
            "listings",
            "amenity",
        )
        == [0] * 9
    )


def test_score_is_strictly_monotonic_in_each_feature(spark):
    feature_values = {
        "price_per_sqr": [1e8, 25_000.01, 25_000.0, 900.0, 0.0, -5.0],
        "amenity_tv": [0, 1],
        "nearby_park": [0, 1],
        "renovation": [None, "average_condition", "euro_renovation"],
    }
    level_grid = list(
        itertools.product(*(range(len(values)) for values in feature_values.values()))
    )
    rows = (
        {
            name: feature_values[name][level]
            for name, level in zip(feature_values, levels)
        }
        for levels in level_grid
    )
    scores = dict(
        zip(
            level_grid,
            collect_column(
                bargains.score_flats(make_clean_listings(spark, *rows)), "score"
            ),
            strict=True,
        )
    )
    assert all(0 <= score <= 100 for score in scores.values())
    for worse, better in itertools.combinations(level_grid, 2):
        if all(low <= high for low, high in zip(worse, better)):
            assert scores[worse] < scores[better]


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "listing_extract"):
        if None not in (key := (row["region"], row["district"], row["listing_type"])):
            bisect.insort(groups[key], row["price_usd"])
    estimates = queries.approx_district_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.listings for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:3]]
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def flats(count, **columns):
    return [columns] * count


def test_district_ranking_requires_over_20_prices_for_expensive_and_over_30_for_cheap(
    spark,
):
    extract_df = make_clean_listings(
        spark,
        *flats(20, district="twenty", price_per_sqr=9.0),
        *flats(5, district="twenty", price_per_sqr=None),
        *flats(21, district="b", price_per_sqr=5.0),
        *flats(30, district="thirty", price_per_sqr=1.0),
        *flats(31, district="a", price_per_sqr=5.0),
    )
    assert sorted(regions.rank_districts_by_price(extract_df).collect()) == [
        ("cheap", "a", 1, 31, 5.0),
        ("expensive", "a", 1, 31, 5.0),
        ("expensive", "b", 2, 21, 5.0),
        ("expensive", "thirty", 3, 30, 1.0),
    ]


def test_median_across_regions_weights_regions_equally(spark):
    by_region = {"a": [1.0] * 9, "b": [2.0, 4.0], "c": [8.0], "d": [None], None: [99.0]}
    rows = (
        {"region": region, "price_per_sqr": price}
        for region, values in by_region.items()
        for price in values
    )
    assert sorted(
        regions.compare_regions_to_median(make_clean_listings(spark, *rows)).collect()
    ) == [
        ("a", 1.0, 3.0, False),
        ("b", 3.0, 3.0, True),
        ("c", 8.0, 3.0, True),
        ("d", None, 3.0, None),
    ]


def test_null_commission_is_included_in_listing_count_but_excluded_from_rate(spark):
    by_district = {"b": [1, 0, None, None], "a": [1], "c": [None], None: [1, 1]}
    rows = (
        {"district": district, "commission": flag}
        for district, flags in by_district.items()
        for flag in flags
    )
    extract_df = make_clean_listings(
        spark, *rows, {"region": "South", "district": "c", "commission": 1}
    )
    assert regions.rank_districts_by_commission(extract_df, "North").collect() == [
        ("a", 1, 1, 1, 100.0),
        ("b", 2, 4, 1, 50.0),
        ("c", 3, 1, 0, None),
    ]


def test_metro_premium_requires_both_metro_and_non_metro_listings(spark):
    near_metro = {"near_metro_mentioned": 1}
    extract_df = make_clean_listings(
        spark,
        near_metro | {"price_usd": 60_000.0},
        near_metro,
        {},
        near_metro | {"rooms": 4},
        {"rooms": 3, "listing_type": "Rent"},
    )
    assert sorted(prices.compute_metro_premiums(extract_df).collect()) == [
        ("Rent", 3, 0, 1, None, 50_000.0, None),
        ("Sale", 2, 2, 1, 55_000.0, 50_000.0, 5_000.0),
    ]


def test_floor_medians_cover_floors_1_to_16_and_classify_single_storey_as_first(spark):
    cases = [
        (0, 5, 9.0),
        (1, 1, 1.0),
        (1, 9, 2.0),
        (2, 9, None),
        (16, 16, 4.0),
        (16, 17, 8.0),
        (17, 17, 9.0),
    ]
    extract_df = make_clean_listings(
        spark,
        *(
            dict(zip(("floor", "total_floors", "price_per_sqr"), case))
            for case in cases
        ),
    )
    assert sorted(prices.medians_by_floor(extract_df).collect()) == [
        ("floor", "1", 2, 1.5),
        ("floor", "16", 2, 6.0),
        ("floor_class", "first", 2, 1.5),
        ("floor_class", "last", 1, 4.0),
        ("floor_class", "middle", 1, 8.0),
    ]


def test_good_value_district_requires_below_median_price_and_above_mean_amenities(
    spark,
):
    cases = {
        "good": (1.0, 2),
        "mean amenities": (2.0, 1),
        "median price": (3.0, 2),
        "x": (4.0, 0),
        "y": (5.0, 0),
    }
    rows = (
        {
            "district": name,
            "price_per_sqr": price,
            "amenity_tv": int(count > 0),
            "amenity_kitchen": int(count > 1),
        }
        for name, (price, count) in cases.items()
    )
    flagged_df = bargains.flag_good_value_districts(make_clean_listings(spark, *rows))
    assert collect_column(flagged_df, "good_value", "district") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_undervalued_flat_requires_below_median_price_and_at_least_median_area(spark):
    renovated = {"renovation": "euro_renovation"}
    extract_df = make_clean_listings(
        spark,
        renovated | {"price_per_sqr": 999.0},
        renovated | {"price_per_sqr": 1.0, "total_area_m2": 49.9},
        {"price_per_sqr": 1.0, "renovation": "average_condition"},
        renovated,
        *flats(3, price_per_sqr=2_000.0),
        renovated | {"price_per_sqr": 1.0, "region": "South"},
    )
    assert bargains.find_undervalued_flats(extract_df).select(
        "seq", "peer_price_per_sqr"
    ).collect() == [(1, 1_000.0)]


def test_median_ties_are_broken_by_building_type_then_region(spark):
    cases = [
        ("panel", "a", 2.0),
        ("brick", "b", 1.0),
        ("brick", "b", 3.0),
        ("brick", "a", 2.0),
        ("wood", "z", 1.0),
    ]
    cases += [(None, "a", 0.5), ("wood", "a", None)]
    rows = (
        dict(zip(("building_type", "region", "price_per_sqr"), case)) for case in cases
    )
    assert bargains.rank_buildings_by_region(make_clean_listings(spark, *rows)).orderBy(
        "rank"
    ).collect() == [
        ("wood", "z", 1, 1.0, 1),
        ("brick", "a", 1, 2.0, 2),
        ("brick", "b", 2, 2.0, 3),
        ("panel", "a", 1, 2.0, 4),
    ]


def test_report_writes_all_tables_in_at_most_eight_scans(spark, data_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_rows(seq: pa.Array) -> pa.Array:
        rows_read.add(len(seq))
        return seq.is_valid()

    extract_df = read_table(spark, data_dir, "listing_extract")
    report.write_market_report(
        extract_df.filter(count_rows.asNondeterministic()("seq")), str(tmp_path)
    )
    assert rows_read.value <= 8 * extract_df.count()

    table_paths = [
        path for path in tmp_path.glob(f"{report.REPORTS}/*/*") if path.is_dir()
    ]
    assert len(table_paths) == 18
    statements = {
        **vars(sql),
        "OVERVIEW": sql.MARKET_REPORT,
        "CEILING_PRICE_TREND": CEILING_PRICE_TREND,
    }
    for table_path in table_paths:
        assert_same_rows(
            spark.read.parquet(str(table_path)),
            run_sql(data_dir, statements[table_path.name.upper()]),
        )


def test_report_on_empty_extract_fully_replaces_previous_version(spark, tmp_path):
    versions = Parts(spark, str(tmp_path / report.REPORTS))
    with versions.adding() as previous_dir:
        for name in ("popular_sizes", "retired_table"):
            spark.range(3).write.parquet(f"{previous_dir}/{name}")
    assert (
        report.write_market_report(make_clean_listings(spark), str(tmp_path)).collect()
        == []
    )
    assert not Path(versions.newest(), "retired_table").exists()
    assert spark.read.parquet(f"{versions.newest()}/popular_sizes").count() == 0


def test_report_validates_columns_before_writing(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="price_per_sqr"):
        report.write_market_report(
            make_clean_listings(spark).drop("price_per_sqr"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

"""Tests for key-based operators on a skewed table where a third of the rows have a null key."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc_nulls_last,
    spark_partition_id,
    when,
)

from flatlake.operators import constraints, dedup, ranking
from flatlake.operators.joins import join_null_safe, lookup
from flatlake.operators.partitioning import spread
from flatlake.sources.scratch import materialize
from tests.support import assert_same_rows, collect_column, executed_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def seqs_by_key():
    rng = random.Random(5)
    grouped_seqs = defaultdict(list)
    for seq in sorted(rng.sample(range(-(10**12), 10**12), 3_000)):
        grouped_seqs[
            None if rng.random() < 1 / 3 else f"k{rng.randrange(1_500)}"
        ].append(seq)
    return grouped_seqs


@pytest.fixture(scope="module")
def rows(spark, seqs_by_key):
    pairs = [(seq, key) for key, seqs in seqs_by_key.items() for seq in seqs]
    random.Random(6).shuffle(pairs)
    return spark.createDataFrame(pairs, "seq long, key string")


def test_keep_first(rows, seqs_by_key):
    expected = [{"seq": seqs[0], "key": key} for key, seqs in seqs_by_key.items()]
    assert_same_rows(dedup.keep_first(rows, ["key"]), expected)


def test_keep_first_applies_group_limit_before_shuffle(rows):
    after_shuffle, _, before_shuffle = executed_plan(
        dedup.keep_first(rows, ["key"])
    ).partition("Exchange")
    assert "WindowGroupLimit" in after_shuffle
    assert "WindowGroupLimit" in before_shuffle


def test_keep_first_with_count(rows, seqs_by_key):
    expected = [
        {"seq": seqs[0], "key": key, "copies": len(seqs)}
        for key, seqs in seqs_by_key.items()
    ]
    assert_same_rows(dedup.keep_first_with_count(rows, ["key"]), expected)


def test_find_duplicates_excludes_first_occurrence(rows, seqs_by_key):
    expected = [
        {"seq": seq, "key": key}
        for key, seqs in seqs_by_key.items()
        for seq in seqs[1:]
    ]
    assert_same_rows(dedup.find_duplicates(rows, ["key"]), expected)


def test_duplicate_rows_are_numbered_across_partitions(rows, seqs_by_key):
    expected = [
        {"seq": seq, "key": key, "copy_no": copy_no, "copies": len(seqs)}
        for key, seqs in seqs_by_key.items()
        for copy_no, seq in enumerate(seqs, 1)
        if len(seqs) > 1
    ]
    assert_same_rows(dedup.repeated_rows(rows, ["key"]), expected)


def test_row_number_splits_hot_key_across_range_partitions(spark, rows, seqs_by_key):
    partitioned_df = spark.read.parquet(
        *ranking.with_row_number(rows, ["seq"], "number", ["key"]).inputFiles()
    )
    max_partition_size = (
        partitioned_df.groupBy("_range").count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < len(seqs_by_key[None]) * 0.6


def test_global_row_number_with_mixed_sort_directions(rows):
    sort_cols = [desc_nulls_last("key"), "seq"]
    numbered_rows = (
        ranking.with_row_number(rows, sort_cols, "number").orderBy(*sort_cols).collect()
    )
    assert [row.number for row in numbered_rows] == list(range(1, 3_001))


def test_get_first_rows(rows, seqs_by_key):
    expected = sorted(seq for seqs in seqs_by_key.values() for seq in seqs)[:4]
    assert [
        row.seq for row in ranking.get_first_rows(rows, "seq", 4).collect()
    ] == expected
    assert ranking.get_first_rows(rows.limit(0), "seq", 4).collect() == []


def test_sample_depends_on_seed_but_not_partitioning(rows):
    sample = collect_column(ranking.sample_rows(rows, "seq", 7, seed=1), "seq")
    assert len(set(sample)) == 7
    assert (
        collect_column(
            ranking.sample_rows(rows.repartition(3), "seq", 7, seed=1), "seq"
        )
        == sample
    )
    assert collect_column(ranking.sample_rows(rows, "seq", 7, seed=2), "seq") != sample


def test_sample_is_uniformly_distributed(spark):
    sample_df = ranking.sample_rows(spark.range(0, 1_000_000, 100), "id", 2_000, seed=0)
    counts_by_quartile = Counter(row.id // 250_000 for row in sample_df.collect())
    assert all(430 < count < 570 for count in counts_by_quartile.values())


def test_fingerprints_differ_exactly_when_rows_differ(spark):
    values = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        (None, None, None),
    ]
    df = spark.createDataFrame(values, "x string, y string, z double")
    assert (
        df.select(*dedup.fingerprint(df.columns)).distinct().count()
        == df.distinct().count()
        == 5
    )


@pytest.mark.parametrize("threshold", ["-1", "1MB"])
def test_first_unseen_is_null_safe(spark, rows, seqs_by_key, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    existing_key = next(key for key in seqs_by_key if key)
    batch_df = spark.createDataFrame(
        enumerate([None, existing_key, existing_key.upper(), "new", "new"]), rows.schema
    )
    assert collect_column(dedup.first_unseen(batch_df, rows, ["key"]), "seq") == [2, 3]


@pytest.fixture(scope="module")
def labels(spark):
    keys = [None, *(f"k{number}" for number in range(0, 2_000, 2))]
    return materialize(
        spark.createDataFrame(
            [(key, str(key)) for key in keys], "key string, label string"
        ),
        "labels",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(rows, labels, how):
    expected = [
        row.asDict() for row in join_null_safe(rows, labels, ["key"], how).collect()
    ]
    assert_same_rows(lookup(rows, labels, ["key"], how), expected)


@pytest.mark.parametrize("row_key", [(), ["id"]])
def test_salted_lookup_redistributes_hot_key_from_single_partition(
    spark, settings, row_key
):
    settings({"spark.sql.shuffle.partitions": "32"})
    join_key = when(col("id") < 30_000, 0).otherwise(col("id") % 5_000).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=3).select(
        "id", join_key, create_map("id", "id").alias("unhashable")
    )
    joined_df = lookup(
        skewed_df, spark.range(5_000).toDF("key"), ["key"], row_key=row_key
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 32


def test_lookup_broadcasts_only_when_file_size_is_below_threshold(
    spark, rows, labels, settings
):
    for threshold, is_salted in {"1MB": False, "1KB": True}.items():
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert ("_salt" in executed_plan(lookup(rows, labels, ["key"]))) == is_salted


def test_join_without_keys_raises(rows):
    with pytest.raises(ValueError, match="at least one key"):
        join_null_safe(rows, rows, [])


def test_check_key_does_not_count_nulls_as_duplicates(rows, seqs_by_key):
    duplicate_count = sum(
        len(seqs) for key, seqs in seqs_by_key.items() if key and len(seqs) > 1
    )
    assert tuple(constraints.check_key(rows, ["key"]).first()) == (
        3_000,
        len(seqs_by_key[None]),
        duplicate_count,
    )
    assert tuple(constraints.check_key(rows.limit(0), ["key"]).first()) == (0, 0, 0)


def test_find_orphans_ignores_null_keys_and_duplicate_parents(spark):
    child_df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(
        constraints.find_orphans(child_df, parent_df, "key"),
        [{"key": "b", "orphan_rows": 2}],
    )


def test_spread_repartitions_only_scans_with_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_splits_df = spark.range(0, 100, numPartitions=parallelism + 1)
    many_files_df = materialize(
        spark.range(0, 100, numPartitions=parallelism), "numbers"
    )
    assert spread(many_splits_df) is many_splits_df
    assert spread(many_files_df) is many_files_df
    assert (
        spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_running_total_accumulates_across_range_partitions(spark):
    totals_df = ranking.with_running_total(spark.range(1_000), "id", "id", "total")
    assert collect_column(totals_df, "total", "id") == [
        n * (n + 1) // 2 for n in range(1_000)
    ]


def test_global_position_concatenates_groups_and_preserves_gaps(spark):
    df = spark.createDataFrame(
        [("b", 70, "z"), ("a", 8, "y"), ("a", 5, "x")],
        "file string, line long, text string",
    )
    assert sorted(
        ranking.with_global_position(df, "file", "line", "seq").collect()
    ) == [(1, "x"), (4, "y"), (5, "z")]

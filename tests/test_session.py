import pytest

from flatlake.session import run_concurrently, get_conf_bytes, tune_shuffle_partitions
from flatlake.sources import filesystem

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("512", 512), ("2048b", 2048), ("3k", 3072), ("1MB", 2**20)],
)
def test_get_conf_bytes_parses_size_strings(spark, settings, text, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": text})
    assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_shuffle_partitions_grow_with_input_size_unless_set_by_user(spark, monkeypatch):
    monkeypatch.setattr(
        filesystem,
        "total_size",
        lambda _spark, path: {"small": 1, "terabyte": 2**40}[path],
    )
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    assert tune_shuffle_partitions(session, "small").conf.get(
        SHUFFLE_PARTITIONS_SETTING
    ) == str(spark.sparkContext.defaultParallelism)
    assert (
        tune_shuffle_partitions(
            tune_shuffle_partitions(session, "terabyte"), "small"
        ).conf.get(SHUFFLE_PARTITIONS_SETTING)
        == "16384"
    )
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, 5)
    assert (
        tune_shuffle_partitions(session, "terabyte").conf.get(
            SHUFFLE_PARTITIONS_SETTING
        )
        == "5"
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)

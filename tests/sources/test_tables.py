from types import SimpleNamespace

import pytest

from flatlake.session import run_concurrently
from flatlake.sources import filesystem
from flatlake.sources.scratch import materialize, scratch_scope, get_shared_folder
from flatlake.sources.tables import MAX_TERMS_SETTING, Target, to_vocabulary

TERM_SCHEMA = (
    "term_id long, list_name string, match_kind string, term string, maps_to string"
)


def test_vocabulary_orders_terms_by_id_and_enforces_max_terms(spark):
    terms_df = spark.createDataFrame(
        [(9, "a", "equals", "late", "1"), (2, "a", "contains", "early", None)],
        TERM_SCHEMA,
    )
    assert to_vocabulary(terms_df)["a"].terms == (
        ("early", None, True),
        ("late", "1", False),
    )
    with pytest.raises(ValueError, match="more than 1 terms"):
        to_vocabulary(terms_df, max_terms=1)


def test_session_config_overrides_max_terms(spark):
    session = spark.newSession()
    session.conf.set(MAX_TERMS_SETTING, 2)
    with pytest.raises(ValueError, match="more than 2 terms"):
        to_vocabulary(
            session.createDataFrame(
                [(n, "a", "equals", "x", None) for n in range(3)], TERM_SCHEMA
            )
        )


def test_target_repr_omits_options():
    # Dummy password, not a real credential.
    assert "swordfish" not in repr(
        Target(format="jdbc", options={"password": "swordfish"})
    )


def test_append_ignores_task_output_left_by_killed_job(spark, tmp_path):
    target = Target(str(tmp_path / "table"))
    spark.range(3).write.parquet(
        f"{target.path}/_temporary/0/task_202601010000_0001_m_000000"
    )
    target.write(spark.range(3), "append")
    assert target.read(spark, spark.range(0).schema).count() == 3


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with scratch_scope(spark):
        [files] = run_concurrently(
            spark, lambda: materialize(outer_df, "inside").inputFiles()
        )
        assert all(filesystem.exists(spark, path) for path in files)
    assert not any(filesystem.exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

"""Compare each query that has a reference SQL statement against that statement's DuckDB result."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql

PACKAGES = (
    "flatlake.plans.cleaning",
    "flatlake.plans.collection",
    "flatlake.plans.intake",
    "flatlake.plans.market",
    "flatlake.plans.modelling",
    "flatlake.plans.profiling",
    "flatlake.plans.warehouse",
    "flatlake.streaming",
)


def queries_with_sql():
    for package in PACKAGES:
        queries, statements = import_module(f"{package}.queries"), vars(
            import_module(f"{package}.sql")
        )
        for name, query in vars(queries).items():
            if (
                getattr(query, "__module__", None) == queries.__name__
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)

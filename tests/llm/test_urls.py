"""Tests for URL rule matching, using a brute-force matcher as the reference. All URLs are synthetic."""

import random
import re

import pytest

from flatlake.llm import queries, sql
from flatlake.llm.urls import ALLOW, BLOCK, Rule, judge_urls, rule_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, executed_plan, run_sql

RULE_SCHEMA = "verdict string, host string, path string"


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def brute_force_match_url(url: str, rules: list[Rule]) -> dict:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    result = {
        "rule": best_rule and best_rule.host + best_rule.path,
        "verdict": best_rule.verdict if best_rule else ALLOW,
    }
    return {"url": url, "host": host, "path": path, **result}


def test_host_and_path_edge_cases(spark):
    long_path = "/en/" + "x" * 1_000_000
    long_host = "a." * 50_000 + "net"
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://EXAMPLE.com/en/#/x": ("example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://a.www.example.com/en/1": (
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "http://É.net/fr/\n\U0010ffff!?u=http://a.com/": (
            "É.net",
            "/fr/\n\U0010ffff!",
            "net/fr/",
            BLOCK,
        ),
        "http://a.network/es/": ("a.network", "/es/", None, ALLOW),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", BLOCK),
    }
    verdicts_df = judge_urls(pages(spark, cases), rule_table(spark, queries.URL_RULES))
    assert {row.url: row[1:] for row in verdicts_df.collect()} == cases


def test_nested_rules_match_brute_force_across_range_partitions_with_hot_url(
    spark, as_on_a_cluster, settings
):
    settings({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(7)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_parts))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_parts)))[
                : rng.randint(0, max_parts + 1)
            ],
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3)) for _ in range(120)
    ]
    urls = ["http://{}{}".format(*generate_host_and_path(5)) for _ in range(2_000)] + [
        "http://a.a/ab"
    ] * 1_000
    verdicts_df = judge_urls(
        pages(spark, urls), spark.createDataFrame(rules, RULE_SCHEMA)
    )
    assert_same_rows(verdicts_df, [brute_force_match_url(url, rules) for url in urls])


def test_handles_malformed_rules_and_column_name_collisions(spark):
    rules = [
        (BLOCK, None, "/"),
        (None, "b.org", "/"),
        ("maybe", "b.org", "/"),
        (ALLOW, "A.org", None),
    ]
    pages_df = with_clashing_columns(
        pages(spark, ["x://a.org", "x://b.org/"]), "host", "verdict", "best", "key"
    )
    verdicts_df = judge_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default=BLOCK
    )
    assert {
        (row.host, row.rule, row.verdict, row.best, row["a.b"])
        for row in verdicts_df.collect()
    } == {
        ("a.org", "a.org", ALLOW, "best", "a.b"),
        ("b.org", None, BLOCK, "best", "a.b"),
    }


@pytest.mark.parametrize(
    ("urls", "rules"), [([], queries.URL_RULES), (["http://a.com/"], [])]
)
def test_handles_empty_url_or_rule_table(spark, urls, rules):
    verdicts_df = judge_urls(pages(spark, urls), rule_table(spark, rules))
    assert [(row.rule, row.verdict) for row in verdicts_df.collect()] == [
        (None, ALLOW)
    ] * len(urls)


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(verdicts_df, run_sql(data_dir, sql.URL_VERDICTS_SQL))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|html", executed_plan(verdicts_df)
    )

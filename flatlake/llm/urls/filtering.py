"""URL rule matching as a range join on canonical keys.

A key is the host in reverse domain notation followed by the path: ``com.example?/en/``. Reversing the labels makes
parent domains prefixes of the host. Each URL gets one key per domain depth that occurs in the rules, and a rule
matches if and only if its key is a prefix of one of the URL's keys.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
)

from flatlake.llm.texts import sanitize_text
from flatlake.llm.urls.sweep import match_longest_prefixes
from flatlake.operators.joins import lookup
from flatlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read large rule sets from files with the same schema instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rows.cast("array<struct<verdict: string, host: string, path: string>>")
    )


def judge_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null URL, or one without ``://``, has an empty host and path. URLs are never truncated for
    matching.

    Ties on rule length go to the longer host, and block overrides allow for otherwise identical rules. A null rule
    path is treated as empty, and rules with no host or an unknown verdict are ignored. Duplicate rows are retained,
    and each distinct URL is matched once. Empty input returns no rows, and result columns overwrite input columns of
    the same name.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    url = sanitize_text("url")
    parsed_df = pages_df.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    prefixes_df = _build_rule_keys(rules_df)
    matches_df = match_longest_prefixes(
        _build_url_keys(parsed_df, prefixes_df.agg(collect_set("depth")).first()[0]),
        prefixes_df,
    )
    best_match_df = (
        matches_df.select("probe.*", "prefix")
        .groupBy("host", "path")
        .agg(F.max("prefix").alias("best"))
    )
    return lookup(
        parsed_df, materialize(best_match_df, "url-rules"), ["host", "path"], "left"
    ).select(
        "row.*",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _build_rule_keys(rules_df: DataFrame) -> DataFrame:
    """Return each distinct rule's ``key``, ``depth`` and a ``prefix`` struct that sorts by ascending priority."""
    rule_name = concat("host", "path")
    priority = struct(
        length(rule_name).alias("size"),
        length("host").alias("host_size"),
        rule_name.alias("rule"),
        "verdict",
    )
    return (
        rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .select(
            _build_match_key(_reversed_host_labels()).alias("key"),
            size(_reversed_host_labels()).alias("depth"),
            priority.alias("prefix"),
        )
    )


def _build_url_keys(parsed_df: DataFrame, depths: list[int]) -> DataFrame:
    return (
        parsed_df.select("host", "path")
        .distinct()
        .withColumn("labels", _reversed_host_labels())
        .withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(col("depth") <= size("labels"))
        .select(
            _build_match_key(F.slice("labels", 1, "depth")).alias("key"),
            struct("host", "path").alias("probe"),
        )
    )


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_match_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("?"), "path")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)

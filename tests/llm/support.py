"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CORPUS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "É é é İ ΟΔΟΣ ß no-break em\x1cfile\x85next\x00nul",
    "😀 日本語のテキスト، نص عربي 123 ４５",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a corpus DataFrame with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), CORPUS_SCHEMA)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo ze pha gru blé"
) -> str:
    """Generate synthetic text from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``key_col``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[key_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some that collide with operators' internal columns. Each value is the column's name."""
    clashing_names = (
        *names,
        "row",
        "address",
        "identity",
        "copy",
        "item",
        "draw",
        "_salt",
        "_shares",
        "_0",
        "a.b",
    )
    return df.select("*", *(lit(name).alias(name) for name in clashing_names))

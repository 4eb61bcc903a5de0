"""Read input tables from a data folder, and read or write tables at caller-specified locations."""

import secrets
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatlake.functions.words import Term, Vocabulary, WordList
from flatlake.schema import VOCABULARY, conform_to_schema
from flatlake.session import tune_shuffle_partitions
from flatlake.sources import filesystem

# Word lists are embedded in every task's plan, so their size is capped. The session setting overrides the limit.
MAX_VOCABULARY_TERMS = 10_000
MAX_TERMS_SETTING = "spark.flatlake.maxVocabularyTerms"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` and tune the session's shuffle partitions to its size."""
    path = f"{data_dir}/{name}.parquet"
    return tune_shuffle_partitions(spark, path).read.parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Read the word lists from a data folder."""
    return to_vocabulary(
        spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    )


def to_vocabulary(terms_df: DataFrame, max_terms: int | None = None) -> Vocabulary:
    """Collect rows of (term_id, list_name, match_kind, term, maps_to) into word lists ordered by ``term_id``."""
    max_terms = max_terms or int(
        terms_df.sparkSession.conf.get(MAX_TERMS_SETTING, str(MAX_VOCABULARY_TERMS))
    )
    rows = terms_df.orderBy("term_id").take(max_terms + 1)
    if len(rows) > max_terms:
        raise ValueError(
            f"the vocabulary has more than {max_terms} terms; {MAX_TERMS_SETTING} allows more"
        )
    terms_by_list = defaultdict(list)
    for row in rows:
        terms_by_list[row.list_name].append(
            Term(row.term, row.maps_to, substring=row.match_kind == "contains")
        )
    return Vocabulary(
        {name: WordList(tuple(terms)) for name, terms in terms_by_list.items()}
    )


@dataclass(frozen=True)
class Target:
    """The location, format and connection options of a table.

    File formats require a ``path``. Tables in other formats, such as ``jdbc``, are identified by ``options``
    alone and must already exist. Options may contain credentials, so they are excluded from ``repr``.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, tuning shuffle partitions for file sources. A missing path returns an empty DataFrame."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.path is None:
            return conform_to_schema(reader.load(), schema)
        if not filesystem.exists(spark, self.path):
            return empty_table(spark, schema)
        tune_shuffle_partitions(spark, self.path)
        return reader.schema(schema).load(self.path)

    def write(self, df: DataFrame, mode: str) -> None:
        """Write the DataFrame using the given Spark save mode."""
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if self.path is not None:
            # This ID names the staging directory. Randomize it so an append doesn't also commit a killed job's files.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        writer.save(self.path)

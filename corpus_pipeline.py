"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, regardless of name. Every stage
processes untruncated text, accepts duplicate rows and nulls in any column, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from flatlake.llm.folds import LANGUAGE_ID_FOLD, QUALITY_FOLD
from flatlake.llm.language_id import fit_language_identifier, keep_identified
from flatlake.llm.near_copies import drop_near_copies
from flatlake.llm.packing import pack_pieces
from flatlake.llm.quality import fit_to_labels, keep_good
from flatlake.llm.queries import SEQUENCE_TOKENS, training_pieces
from flatlake.llm.repeats import remove_repeats
from flatlake.sources.scratch import materialize
from flatlake.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``lang``.

    Drops null texts, texts with no letters and ambiguous predictions. If no row has a ``lang``, no language can be identified.
    """
    return keep_identified(
        docs, fit_language_identifier(docs.filter(~LANGUAGE_ID_FOLD.held_out))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, using the ``labels`` table to estimate the low-quality fraction.

    Null text is scored as empty text, and ties at the threshold are kept. If either label class is missing, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~QUALITY_FOLD.held_out)
    return keep_good(docs, fit_to_labels(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id per cluster. Texts with no words form one cluster."""
    return drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents left empty are dropped. Null and empty inputs are kept, and rows with the same id are not compared.
    """
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into chunks and assign each a position in a sequence. Null text yields only the end token."""
    return pack_pieces(
        training_pieces(docs).withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    ).pieces


STAGES = [
    ("language_id", filter_by_language),
    ("quality", filter_by_quality),
    ("near_copies", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

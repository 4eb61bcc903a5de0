"""Queries that run the corpus operators on the full tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from flatlake.llm.bpe import BytePairCodec, tokenizer_path
from flatlake.llm.folds import LANGUAGE_ID_FOLD, LANGUAGE_MODEL_FOLD, QUALITY_FOLD
from flatlake.llm.language_id import fit_language_identifier, identify_languages
from flatlake.llm.language_model import fit_suffix_tree, score_texts
from flatlake.llm.near_copies import group_near_copies
from flatlake.llm.neighbours import build_index, search
from flatlake.llm.packing import cut_pieces, pack_pieces
from flatlake.llm.quality import fit_to_labels, grade
from flatlake.llm.repeats import find_repeats
from flatlake.llm.urls import ALLOW, BLOCK, Rule, judge_urls, rule_table
from flatlake.operators.partitioning import spread
from flatlake.sources.tables import read_table

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Query the five nearest neighbours of every 50th vector.
QUERY_INTERVAL = 50
NEIGHBOURS = 5

WORD_TOKENIZER = "word_bpe_49k.json"

# Settings for building training sequences.
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with and without a suffix tree trained on 6/7 of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = LANGUAGE_MODEL_FOLD.held_out
    model = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    return find_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker trained on 2/3 of the labels."""
    docs = _documents(spark, data_dir)
    held_out = QUALITY_FOLD.held_out
    ranker = fit_to_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return grade(spread(docs), ranker).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 4/5 of the corpus."""
    held_out = LANGUAGE_ID_FOLD.held_out
    model = fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(spread(_documents(spark, data_dir)), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find five approximate nearest neighbours by cosine for every 50th, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_INTERVAL == 0),
        NEIGHBOURS,
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_copies(spread(_documents(spark, data_dir)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(WORD_TOKENIZER))
    round_trips = spread(_documents(spark, data_dir)).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and token id checksum."""
    pieces = training_pieces(spread(_documents(spark, data_dir)))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces for packing into training sequences."""
    return cut_pieces(
        docs,
        BytePairCodec(tokenizer_path(TRAINING_TOKENIZER)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

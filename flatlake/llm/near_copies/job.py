"""Cluster near-duplicate documents as connected components of fingerprints within a Hamming distance.

Texts are read once. Fingerprints are deduplicated before comparison, so a group of exact duplicates costs the same
as a single document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64

from flatlake.llm.near_copies.balls import TASK_VARIANTS, HammingBall, link_fingerprints
from flatlake.llm.near_copies.components import connected_components
from flatlake.llm.near_copies.simhash import SHINGLE_WORDS, simhash
from flatlake.operators.joins import lookup
from flatlake.sources.scratch import materialize

MAX_DISTANCE = 3


def group_near_copies(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_variants: int = TASK_VARIANTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Rows share a cluster if they are connected by a path of fingerprints, each within ``max_distance`` bits of the
    next. No matching pair is missed, and ``task_variants`` does not affect the result.

    Texts that are null or contain no words have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows and ids are preserved. ``component_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs_df, shingle_words, HammingBall(max_distance), task_variants
    )
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    mapping_df = materialize(
        lookup(
            clusters_df.select("fingerprint", "root"), component_ids_df, ["root"]
        ).drop("root"),
        "group-ids",
    )
    return lookup(
        fingerprints_df.select("identity.doc_id", "fingerprint"),
        mapping_df,
        ["fingerprint"],
    )


def drop_near_copies(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_variants: int = TASK_VARIANTS,
) -> DataFrame:
    """Keep only the row with the minimum id in each ``group_near_copies`` cluster, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then arbitrarily.
    """
    _, clusters_df = _cluster_fingerprints(
        docs_df, shingle_words, HammingBall(max_distance), task_variants
    )
    representatives_df = clusters_df.groupBy("root").agg(
        F.min("first").alias("identity")
    )
    return (
        docs_df.select(struct("*").alias("row"), _identity())
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter(col("copy") == 1)
        .join(representatives_df, "identity", "left_semi")
        .select("row.*")
    )


def _identity() -> Column:
    """Build a row key that sorts the preferred row first during deduplication."""
    is_id_null = col("doc_id").isNull().alias("nameless")
    return struct(is_id_null, "doc_id", xxhash64("text").alias("text")).alias(
        "identity"
    )


def _cluster_fingerprints(
    docs_df: DataFrame, shingle_words: int, ball: HammingBall, task_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint's ``first`` row key and cluster ``root``."""
    fingerprints_df = materialize(
        docs_df.select(
            _identity(), simhash("text", shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "distinct-fingerprints",
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, ball, task_variants)
    ).toDF("fingerprint", "root")
    clusters_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return fingerprints_df, materialize(clusters_df, "groups")

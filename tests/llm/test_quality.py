"""Tests for pairwise ranking accuracy on held-out texts. The corrupted texts are synthetic."""

import numpy as np
import pytest

from flatlake.llm import queries
from flatlake.llm.quality import fit_to_labels, fit_to_preferences, grade, keep_good
from tests.llm.support import (
    CORPUS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(12)),
]


def is_high_quality(number: int) -> bool:
    return number % 4 != 0


def text_of(number: int) -> str:
    text = generate_text(number, 30 + number % 90)
    return (
        text if is_high_quality(number) else TEXT_CORRUPTIONS[number % 3](text.split())
    )


@pytest.fixture(scope="module")
def ranker(spark):
    docs = [
        *((n, text_of(n)) for n in range(200)),
        (1, text_of(1)),
        (None, "no id"),
        (200, None),
    ]
    labels = [
        *((n, int(is_high_quality(n))) for n in range(200)),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (5, 7),
        (999, 0),
    ]
    dfs = spark.createDataFrame(docs, CORPUS_SCHEMA), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    return fit_to_labels(
        with_clashing_columns(dfs[0], "quality"),
        with_clashing_columns(dfs[1], "text"),
        150,
    )


def test_classifies_unseen_texts_correctly(spark, ranker):
    rows_by_id = collect_by_id(
        grade(
            spark.createDataFrame(
                [(n, text_of(n)) for n in range(300, 600)], CORPUS_SCHEMA
            ),
            ranker,
        )
    )
    assert all(
        row.predicted == is_high_quality(n) == (row.score >= 0.5)
        and 0 <= row.score <= 1
        for n, row in rows_by_id.items()
    )


def test_quality_filter_leaves_clean_corpus_unchanged(spark, ranker):
    docs = with_clashing_columns(
        make_corpus(spark, [text_of(n) for n in range(300, 400) if is_high_quality(n)]),
        "score",
        "strength",
    )
    assert collect_by_id(keep_good(docs, ranker)) == collect_by_id(docs)


def test_reject_share_sets_threshold_at_exact_quantile(spark, ranker):
    rows = grade(
        make_corpus(spark, map(text_of, range(101))), ranker, reject_share=0.6
    ).collect()
    threshold = np.quantile([row.strength for row in rows], 0.6)
    assert sum(1 - row.predicted for row in rows) == 60
    assert all(
        row.score == pytest.approx(1 / (1 + np.exp(threshold - row.strength)))
        for row in rows
    )


def test_ties_at_threshold_are_accepted(spark, ranker):
    rows = grade(
        spark.createDataFrame([(1, "the same text")] * 50, CORPUS_SCHEMA),
        ranker,
        reject_share=0.5,
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 1)] * 50


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, ranker):
    texts = [
        generate_text(1, 2_000),
        generate_text(1, 2_000) + " SPAM!!" * 300_000,
        *EDGE_CASE_TEXTS,
        *map(text_of, range(40)),
    ]
    rows_by_id = collect_by_id(grade(make_corpus(spark, texts), ranker))
    assert len(rows_by_id) == len(texts) and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (rows_by_id[0].predicted, rows_by_id[1].predicted) == (1, 0)
    assert rows_by_id[2].score == rows_by_id[3].score


def test_recovers_full_ranking_from_neighbouring_preference_pairs(spark):
    docs = make_corpus(spark, [generate_text(1, 100) + " $$$" * n for n in range(30)])
    pairs = [*((n, n + 2) for n in range(0, 28, 2)), (None, 1), (3, 999), (5, 5)]
    model = fit_to_preferences(
        docs, spark.createDataFrame(pairs, "winner long, loser long")
    )
    assert [
        row.doc_id for row in docs.orderBy(model.strength("text").desc()).collect()
    ] == list(range(30))
    with pytest.raises(ValueError, match="needs a reject_share"):
        grade(docs, model)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_rejects_nothing_when_a_label_class_is_missing(spark, labels):
    docs = make_corpus(spark, map(text_of, range(5)))
    rows = grade(
        docs, fit_to_labels(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 1)] * 5


def test_empty_input_returns_no_rows(spark, ranker):
    assert grade(make_corpus(spark, []), ranker).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    rows_by_id = collect_by_id(queries.quality_scores(spark, data_dir))
    labels = [
        row for row in read_table_rows(data_dir, "labels") if row["quality"] is not None
    ]
    is_correct = [
        rows_by_id[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if rows_by_id[row["doc_id"]].held_out
    ]
    assert (
        len(rows_by_id) == len(read_table_rows(data_dir, "documents"))
        and len(is_correct) > len(labels) / 4
    )
    assert np.mean(is_correct) > 0.96

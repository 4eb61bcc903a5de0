"""Test similarity digests against naive per-window feature selection and on synthetic edits."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flatlake.llm.digests import Rarity, digest, fit_rarity, likeness
from flatlake.llm.digests.features import (
    MIN_VOTES,
    SHORT_MIN_VOTES,
    SHORT_WINDOW,
    MAX_ENTROPY_CLASS,
    WINDOW,
    compute_entropy_classes,
)
from flatlake.llm.digests.filters import FILTER_BYTES, FILTER_FEATURES
from flatlake.llm.texts import Bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def rarity(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 500) for seed in range(40))]
    return fit_rarity(
        with_clashing_columns(make_corpus(spark, texts), "class", "windows")
    )


def classes_of(text: str, width: int = WINDOW) -> list[int]:
    return compute_entropy_classes(Bytes.of(pa.array([text])), width)[
        : 1 - width
    ].tolist()


def reference_selected_windows(text: str, rarity: Rarity) -> list[bytes]:
    selected = []
    for width, min_votes, ranks in (
        (WINDOW, MIN_VOTES, rarity.ranks),
        (SHORT_WINDOW, SHORT_MIN_VOTES, rarity.short_ranks),
    ):
        ranked = [
            (ranks[entropy_class], start)
            for start, entropy_class in enumerate(classes_of(text, width))
        ]
        votes = Counter(
            min(ranked[max(first, 0) : first + width])[1]
            for first in range(1 - width, len(ranked))
        )
        selected += [
            (start, text.encode()[start : start + width])
            for start in votes
            if votes[start] >= min_votes
        ]
    return list(
        dict.fromkeys(
            window for _, window in sorted(selected, key=lambda item: item[0])
        )
    )


def compute_similarities(spark, rarity, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            likeness(digest("one", rarity), digest("other", rarity))
        ).collect()
    ]


def test_rolling_entropy_matches_per_window_entropy():
    text = generate_text(1, 100) + "=" * 100 + "".join(map(chr, range(32, 127)))
    windows = (
        text.encode()[start : start + WINDOW]
        for start in range(len(text.encode()) - WINDOW + 1)
    )
    entropies = [
        sum(n / WINDOW * math.log(WINDOW / n, WINDOW) for n in Counter(window).values())
        for window in windows
    ]
    assert classes_of(text) == pytest.approx(
        [entropy * MAX_ENTROPY_CLASS for entropy in entropies], abs=1.1
    )


def test_rare_classes_rank_first_and_zero_entropy_ranks_last(rarity):
    counts = Counter(
        entropy_class
        for seed in range(40)
        for entropy_class in classes_of(generate_text(seed, 500))
    ).most_common()
    assert (
        rarity.ranks[counts[-1][0]]
        < rarity.ranks[counts[20][0]]
        < rarity.ranks[counts[0][0]]
        < rarity.ranks[0]
    )


def test_features_are_distinct_windows_meeting_vote_threshold(rarity):
    texts = [
        generate_text(1, 400),
        "x" * 300,
        generate_text(2, 40) * 9,
        "y" * WINDOW,
        generate_text(3, 50) + generate_text(1, 400),
    ]
    doc_indices, hashes = rarity.features(pa.array(texts))
    expected = [
        (doc_index, window)
        for doc_index, text in enumerate(texts)
        for window in reference_selected_windows(text, rarity)
    ]
    windows = [window for _, window in expected]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    assert (
        len(set(zip(hashes, windows)))
        == len(set(hashes))
        == len(set(windows))
        < len(windows)
    )


def test_long_text_digest_spans_multiple_filters(spark, rarity):
    text = generate_text(1, 300_000)
    num_features = len(rarity.features(pa.array([text]))[0])
    text_digest = make_corpus(spark, [text]).select(digest("text", rarity)).first()[0]
    assert (
        len(text_digest)
        == FILTER_BYTES * math.ceil(num_features / FILTER_FEATURES)
        > len(text) / 50
    )


def test_identical_texts_have_equal_digests_regardless_of_adjacent_rows(spark, rarity):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 12),
        generate_text(2, 3_000),
        "z" * 1_000,
    ]
    rows = collect_by_id(
        make_corpus(spark, texts + texts[::-1])
        .coalesce(1)
        .withColumn("own", digest("text", rarity))
    )
    assert [rows[n].own for n in range(len(texts))] == [
        rows[len(rows) - 1 - n].own for n in range(len(texts))
    ]
    assert (
        rows[0].own == rows[1].own
        and len({row.own for row in rows.values()}) == len(texts) - 1
    )
    assert compute_similarities(spark, rarity, list(zip(texts, texts))) == [1.0] * len(
        texts
    )


@pytest.mark.parametrize("words", [400, 20_000])
def test_similarity_is_proportional_to_overlap_and_symmetric(spark, rarity, words):
    text = generate_text(1, words)
    other = generate_text(2, words)
    offsets = [len(text) * quarters // 4 for quarters in range(5)]
    edits = [other[:offset] + text[offset:] for offset in offsets]
    scores = compute_similarities(spark, rarity, [(text, edit) for edit in edits])
    assert scores == pytest.approx([1, 0.75, 0.5, 0.25, 0], abs=0.15) and np.all(
        np.diff(scores) < 0
    )
    assert scores == compute_similarities(
        spark, rarity, [(edit, text) for edit in edits]
    )


@pytest.mark.parametrize("length", [56, 110])
def test_half_overlapping_short_texts_score_higher_than_unrelated_texts(
    spark, rarity, length
):
    unrelated_pairs = [
        (generate_text(seed, 40)[:length], generate_text(seed + 100, 40)[:length])
        for seed in range(40)
    ]
    edited_pairs = [
        (text, text[: length // 2] + other[: length // 2])
        for text, other in unrelated_pairs
    ]
    edited_scores, unrelated_scores = np.reshape(
        compute_similarities(spark, rarity, edited_pairs + unrelated_pairs), (2, -1)
    )
    assert np.mean(edited_scores > unrelated_scores) > 0.9
    assert edited_scores.mean() > 0.15 > 0.02 > unrelated_scores.mean()


def test_detects_passage_at_end_of_long_text(spark, rarity):
    passage = generate_text(1, 300)
    long_text = generate_text(2, 100_000)
    contained_score, unrelated_score = compute_similarities(
        spark, rarity, [(passage, f"{long_text} {passage}"), (passage, long_text)]
    )
    assert contained_score > 0.5 > 0.05 > unrelated_score


def test_similarity_is_null_for_invalid_digest_and_zero_for_empty_filter(spark, rarity):
    df = spark.createDataFrame(
        [(None,), (b"",), (b"abc",), (bytes(FILTER_BYTES),)], "value binary"
    ).coalesce(1)
    rows = df.select(likeness("value", digest(lit("text"), rarity))).collect()
    assert [row[0] for row in rows] == [None, None, None, 0.0]


def test_empty_input_returns_valid_ranks_and_no_rows(spark):
    empty_df = make_corpus(spark, [])
    rarity = fit_rarity(empty_df)
    assert empty_df.select(digest("text", rarity)).collect() == []
    assert compute_similarities(
        spark, rarity, [(generate_text(1, 99), generate_text(1, 99))]
    ) == [1.0]

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flatlake.llm.queries import repeated_passages
from flatlake.llm.repeats import find_repeats, remove_repeats
from flatlake.llm.repeats.factors import longest_previous_factors, nearest_smaller
from tests.llm.support import (
    CORPUS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
)
from tests.support import assert_same_rows, executed_plan, read_table_rows


def brute_force_deduplicate_spans(docs, min_length=50):
    """Return the removed spans and retained bytes per document ID, using a set of all windows from earlier documents."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removed_mask)
        ]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def found(docs, **options):
    rows_by_id = collect_by_id(find_repeats(docs, **options))
    return {
        doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in rows_by_id.items()
    }


@given(st.lists(st.integers(0, 9), max_size=70))
def test_nearest_smaller_matches_linear_scan(values):
    prev_smaller, next_smaller = nearest_smaller(np.array(values, int))
    for index, value in enumerate(values):
        smaller_indices = [i for i, other in enumerate(values) if other < value]
        assert prev_smaller[index] == max(
            (i for i in smaller_indices if i < index), default=-1
        )
        assert next_smaller[index] == min(
            (i for i in smaller_indices if i > index), default=len(values)
        )


def test_longest_previous_factors_match_textbook_example():
    text = b"abbaabbbaaabab"
    suffixes = np.array(
        [
            list(text[start:].ljust(len(text), bytes([start])))
            for start in range(len(text))
        ],
        np.uint8,
    )
    factors = longest_previous_factors(suffixes, np.arange(len(text)))
    assert factors.tolist() == [0, 0, 1, 1, 3, 2, 4, 3, 2, 3, 2, 2, 2, 1]


def test_query_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(retained_bytes) + sum(length for _, length in spans),
            "n_removed": sum(length for _, length in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
        for doc_id, (spans, retained_bytes) in brute_force_deduplicate_spans(
            docs
        ).items()
    ]
    assert any(row["n_spans"] > 1 for row in expected)
    assert_same_rows(repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 10_000), (9, 10_000), (12, 3), (50, 2)]
)
def test_overlapping_repeats_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    parts = ["a", "b", "ab" * 20, "é", "a" * 30, generate_text(1, 7)]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    assert found(
        make_corpus(spark, texts), min_length=length, crowd=crowd
    ) == brute_force_deduplicate_spans(enumerate(texts), length)


def test_repeat_requires_at_least_fifty_bytes_from_an_earlier_document(spark):
    passage = "0123456789" + "abcdefghijklmnopqrstuvwxyz" + "ABCDEFGHIJKLMN"
    texts = [
        f"{passage} {passage}",
        f"<{passage[:49]}>",
        f"({passage})",
        passage[:25],
        passage[25:],
        passage * 2,
    ]
    spans_by_id = {
        doc_id: spans for doc_id, (spans, _) in found(make_corpus(spark, texts)).items()
    }
    assert spans_by_id == {0: [], 1: [], 2: [(1, 50)], 3: [], 4: [], 5: [(0, 100)]}


def test_long_and_periodic_texts_match_brute_force(spark):
    texts = [
        generate_text(1, 60_000),
        "la " * 150_000,
        f"{generate_text(2, 60_000)} {generate_text(1, 60_000)[-70:]}",
        "a l" * 100_000,
    ]
    assert found(make_corpus(spark, texts)) == brute_force_deduplicate_spans(
        enumerate(texts)
    )


def test_skew_from_phrase_in_every_document_does_not_change_results(spark):
    texts = [
        f"{generate_text(n % 700, 3)} read our cookie policy before you go on {generate_text(n, 3)}"
        for n in range(3_000)
    ]
    assert found(
        make_corpus(spark, texts), crowd=100, block_bytes=50_000
    ) == brute_force_deduplicate_spans(enumerate(texts))


def test_equal_ids_do_not_deduplicate_each_other_and_null_id_sorts_last(spark):
    text = generate_text(3, 30)
    docs = spark.createDataFrame(
        [(None, text), (-4, text), (-4, text), (9, text)], CORPUS_SCHEMA
    )
    rows = find_repeats(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_removed > 0) for row in rows] == [
        (None, True),
        (-4, False),
        (-4, False),
        (9, True),
    ]


def test_handles_empty_input_and_column_name_collisions(spark):
    docs = make_corpus(spark, ["one"]).withColumns(
        {name: lit("own") for name in ("kept", "address", "_0", "a.b")}
    )
    assert find_repeats(docs.limit(0)).collect() == []
    row = find_repeats(docs).first()
    assert (bytes(row.kept), row.address, row["_0"], row["a.b"]) == (
        b"one",
        "own",
        "own",
        "own",
    )
    assert remove_repeats(docs).collect() == docs.collect()


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(4, 20)
    docs = make_corpus(spark, [f"é{passage}é", f"1ĩ{passage}è2", passage, None, ""])
    assert dict(remove_repeats(docs).collect()) == {
        0: f"é{passage}é",
        1: "12",
        3: None,
        4: "",
    }


def test_query_plan_has_single_file_scan(spark, data_root):
    plan = executed_plan(repeated_passages(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1


def test_multi_stage_shuffle_does_not_change_results(spark, relayed):
    texts = [
        f"{generate_text(seed, 15)} {generate_text(seed % 7, 30)} {generate_text(0, 12)}"
        for seed in range(60)
    ]
    assert found(
        make_corpus(spark, texts), block_bytes=3_500, crowd=20
    ) == brute_force_deduplicate_spans(enumerate(texts))

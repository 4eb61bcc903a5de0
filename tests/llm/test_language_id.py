"""Test language identification accuracy on held-out texts. The small corpora use synthetic languages."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flatlake.llm import queries
from flatlake.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    keep_identified,
    profiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table_rows

# Languages in the same family differ by only two syllables.
SYLLABLES = {
    "n1": "ka lo mi ne ru sa ti vo",
    "n2": "ka lo mi ne ru sa tu va",
    "n3": "ka lo mi ne ru sa té vi",
    "s1": "да ко ли му не ро",
    "s2": "да ко ли му ні ра",
    "lone": "thr gg wy ch ff",
}
FAMILIES = {"north": ["n1", "n2", "n3"], "south": ["s1", "s2"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_corpus(spark, seeds, extra_rows=()):
    rows = [
        (seed, generate_text(seed, 8 + seed % 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]
    return spark.createDataFrame([*rows, *extra_rows], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "n1"),
        (1, "123", "digits"),
        (2, "text", None),
        (3, "text", "und"),
    ]
    duplicates = [
        (1_000 + n, generate_text(0, 9, SYLLABLES["n1"]), "n1") for n in range(200)
    ]
    docs_df = with_clashing_columns(
        make_labelled_corpus(spark, range(100), edge_cases + duplicates),
        "place",
        "buckets",
        "count",
    )
    return fit_language_identifier(docs_df, FAMILIES, sample_per_language=80)


def reference_profile(text: str) -> np.ndarray:
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [
        normalized[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized) - size + 1)
    ]
    buckets = [
        int.from_bytes(ngram) * 2654435761 % 2**32 * profiles.BUCKETS // 2**32
        for ngram in ngrams
    ]
    return np.sqrt(np.bincount(buckets, minlength=profiles.BUCKETS) / len(ngrams))


@pytest.mark.parametrize("stretch", [1, 2, 7, 2**17])
def test_ngrams_are_counted_once_across_chunk_boundaries(monkeypatch, stretch):
    monkeypatch.setattr(profiles, "_COUNTED_AT_ONCE", stretch)
    texts = [
        *((text or "").lower() for text in EDGE_CASE_TEXTS),
        "Two,  WORDS!",
        generate_text(1, 30),
    ]
    assert np.allclose(
        profiles.profiles(pa.array(texts)), [reference_profile(text) for text in texts]
    )


def test_model_classifies_by_family_then_one_vs_one_within_family(model):
    assert model.families.names == ("lone", "north", "south")
    assert [
        (classifier.names, len(classifier.weights)) for classifier in model.members
    ] == [
        (("lone",), 0),
        (("n1", "n2", "n3"), 3),
        (("s1", "s2"), 1),
    ]


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    predictions = identify_languages(
        make_labelled_corpus(spark, range(500, 600)), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.99
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_texts_and_clashing_columns(spark, model):
    n2_text = generate_text(1, 30, SYLLABLES["n2"])
    mostly_s2_text = f"{generate_text(2, 20_000, SYLLABLES['n1'])} {generate_text(3, 300_000, SYLLABLES['s2'])}"
    texts = [
        None,
        "",
        " 12 ½ 😀 —",
        n2_text,
        n2_text,
        n2_text.upper().replace(" ", "!! "),
        mostly_s2_text,
    ]
    docs_df = with_clashing_columns(
        make_corpus(spark, texts), "score", "lang_pred", "lang"
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert [predictions[n].lang_pred for n in range(7)] == [
        "und",
        "und",
        "und",
        "n2",
        "n2",
        "n2",
        "s2",
    ]
    assert (
        predictions[0].score == 0
        and predictions[3].score == predictions[4].score == predictions[5].score > 0.9
    )


def test_filter_drops_undetermined_excluded_and_unknown_languages(spark, model):
    texts = [
        None,
        "42",
        generate_text(1, 30, SYLLABLES["n1"]),
        generate_text(1, 30, SYLLABLES["s1"]),
        "日本語のテキスト" * 9,
    ]
    docs_df = with_clashing_columns(make_corpus(spark, texts), "score")
    assert set(collect_by_id(keep_identified(docs_df, model))) == {2, 3}
    assert (
        keep_identified(docs_df, model, ["s1", "und"]).collect()
        == docs_df.filter(col("doc_id") == 3).collect()
    )


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_labelled_corpus(spark, range(60))
    model_a, model_b = (
        fit_language_identifier(
            docs_df.repartition(n), FAMILIES, sample_per_language=20
        )
        for n in (1, 5)
    )
    assert np.array_equal(model_a.families.weights, model_b.families.weights)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0)), ([(1, "some words", "xx")], ("xx", 1.0))],
)
def test_handles_fewer_than_two_languages(spark, examples, expected):
    model = fit_language_identifier(spark.createDataFrame(examples, LABELLED_SCHEMA))
    assert (
        identify_languages(make_corpus(spark, ["text"]), model).first()[2:] == expected
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    docs = read_table_rows(data_dir, "documents")
    eval_docs = [
        doc
        for doc in docs
        if predictions[doc["doc_id"]].held_out and doc["lang"] and doc["text"]
    ]
    assert len(predictions) == len(docs) and len(eval_docs) > len(docs) / 7
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in eval_docs]
        )
        > 0.98
    )

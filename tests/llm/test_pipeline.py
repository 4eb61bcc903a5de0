"""Tests for the pipeline stages on a synthetic corpus with known defects and on the provided tables."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flatlake.llm.bpe import tokenizer_path
from flatlake.llm.queries import TRAINING_TOKENIZER
from flatlake.sources.scratch import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at",
    "fr": "eau ou ai é è ç oi que eux ier",
}

CLEAN_IDS = set(range(80))
LOW_QUALITY_IDS = set(range(100, 130))
NON_ALPHABETIC_IDS = {200, 201, 202}
DUPLICATE_IDS = {300, 301}
BORROWER, ALL_BORROWED = 400, 401


def language_of(doc_id: int) -> str:
    return "fr" if doc_id % 2 else "en"


def make_clean_text(doc_id: int) -> str:
    return generate_text(
        doc_id, 40_000 if doc_id == 2 else 60 + doc_id, SYLLABLES[language_of(doc_id)]
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory with quality labels and an empty documents table."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [
        (doc_id, int(doc_id in CLEAN_IDS)) for doc_id in CLEAN_IDS | LOW_QUALITY_IDS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    return path


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    texts = {n: make_clean_text(n) for n in CLEAN_IDS} | {
        n: make_clean_text(n).upper().replace(" ", "!! ") for n in LOW_QUALITY_IDS
    }
    texts |= {
        200: None,
        201: "",
        202: "12 + 30",
        300: f"{make_clean_text(2)} end",
        301: make_clean_text(1),
    }
    texts |= {
        BORROWER: f"{make_clean_text(BORROWER)}\n{make_clean_text(4)}",
        ALL_BORROWED: make_clean_text(79)[:400],
    }
    rows = [
        (n, text, language_of(n), "web", len(text or "")) for n, text in texts.items()
    ]
    rows += [rows[5], (None, make_clean_text(98), None, None, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "score",
        "kept",
        "fingerprint",
        "length",
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("before", "stage", "dropped"),
    [
        ("input", "language_id", NON_ALPHABETIC_IDS),
        ("language_id", "quality", LOW_QUALITY_IDS),
        ("quality", "near_copies", DUPLICATE_IDS),
        ("near_copies", "repeated_passages", {ALL_BORROWED}),
    ],
)
def test_each_stage_drops_expected_documents_and_preserves_clean_rows(
    outputs, before, stage, dropped
):
    assert {row.doc_id for row in outputs[before]} - {
        row.doc_id for row in outputs[stage]
    } == dropped
    assert {row for row in outputs["input"] if row.doc_id in CLEAN_IDS} <= set(
        outputs[stage]
    )
    assert outputs[stage][0].__fields__ == outputs["input"][0].__fields__


def test_removes_duplicate_passage_and_updates_n_chars(outputs):
    rows = outputs["repeated_passages"]
    assert [row.text for row in rows if row.doc_id == BORROWER] == [
        f"{make_clean_text(BORROWER)}\n"
    ]
    assert len(rows) == len(CLEAN_IDS) + 2 and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_packed_sequences_decode_to_retained_text(outputs):
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    token_ids_by_doc = {}
    for row in sorted(outputs["packing"], key=lambda row: row.piece):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == {row.doc_id: row.text for row in outputs["repeated_passages"]}


def test_empty_corpus_returns_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_end_to_end_run_retains_most_high_quality_and_few_low_quality_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    labels = read_table_rows(data_dir, "labels")
    false_positive_rate, recall = (
        np.mean(
            [row["doc_id"] in retained_ids for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.05 and recall > 0.88

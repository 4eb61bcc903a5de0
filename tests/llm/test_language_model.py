import math
import os
import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatlake.llm import sql
from flatlake.llm.language_model import fit_suffix_tree, score_texts
from flatlake.llm.language_model.model import ShardCopies
from flatlake.llm.language_model.tree import SMOOTHING_WEIGHTS
from flatlake.llm.language_model.waves import stored_blocks
from flatlake.llm.queries import language_model_scores
from flatlake.sources.scratch import get_shared_folder
from tests.llm.support import (
    CORPUS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
)
from tests.support import assert_same_rows, run_sql

END_TOKEN = b""


class ReferenceContextTree:
    """Dict-based reference implementation of the model. It evaluates every context, so ``trunk_share`` is ignored."""

    def __init__(self, texts, max_depth, trunk_share, min_divergence):
        self.max_depth = max_depth
        self.weights = {}
        self.counts = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        for context in sorted(self.counts, key=len)[1:]:
            total = self.counts[context].total()
            gain, weight = max(
                (self.gain(context, weight), weight) for weight in SMOOTHING_WEIGHTS
            )
            self.weights[context] = weight if gain / total >= min_divergence else 0

    def events(self, text):
        tokens = [
            END_TOKEN,
            *re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()),
            END_TOKEN,
        ]
        return [
            (tuple(tokens[max(n - self.max_depth, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def gain(self, context, weight):
        self.weights[context] = weight
        return sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def probability(self, context, token, held_out_count=0):
        counts = self.counts.get(context, Counter())
        weight = self.weights.get(context, 0)
        count = counts[token] - held_out_count
        total = counts.total() - held_out_count
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        return (
            count * weight + self.probability(context[1:], token, held_out_count)
        ) / (total * weight + 1)

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_markov_sequence(seed, length=40):
    """Generate random single-letter tokens, where the token after each "x" repeats the token before that "x"."""
    rng, tokens = random.Random(seed), ["a"]
    while len(tokens) < length:
        tokens.append(tokens[-2] if tokens[-1] == "x" else rng.choice("abcdx"))
    return " ".join(tokens)


def file_sizes(folders):
    """Return the size of each file under ``folders``, skipping files that Spark deletes during the scan."""
    sizes = {}
    for parent, _, names in (entry for folder in folders for entry in os.walk(folder)):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[parent, name] = os.path.getsize(os.path.join(parent, name))
    return sizes


def test_query_matches_sql_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    scores_df = language_model_scores(spark, data_dir).cache()
    assert_same_rows(scores_df.drop("score"), run_sql(data_dir, sql.UNIGRAM_SCORES_SQL))
    score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
    scores_df.unpersist()


@pytest.mark.parametrize("block_bytes", [3_000, 10**7])
def test_scores_match_reference_at_any_block_size(spark, block_bytes):
    train_texts = (
        [generate_markov_sequence(seed) for seed in range(150)]
        + EDGE_CASE_TEXTS
        + [generate_text(1, 12)] * 9
    )
    texts = (
        [generate_markov_sequence(seed) for seed in range(140, 420)]
        + EDGE_CASE_TEXTS
        + [generate_text(1, 20)]
    )
    options = {"max_depth": 3, "trunk_share": 0.001, "min_divergence": 0.02}
    model = fit_suffix_tree(
        make_corpus(spark, train_texts), block_bytes=block_bytes, **options
    )
    rows = collect_by_id(score_texts(make_corpus(spark, texts), model, block_bytes))
    reference = ReferenceContextTree(train_texts, **options)
    assert [rows[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )


def test_peak_disk_usage_with_small_trunk_is_below_three_times_input_size(spark):
    texts = [generate_text(seed % 1_300, 600) for seed in range(1_500)]
    docs_df = make_corpus(spark, texts)
    block_bytes = 2**19
    local_dirs = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: os.environ["SPARK_LOCAL_DIRS"])
        .first()
    )
    folders = [*local_dirs.split(","), get_shared_folder(spark).removeprefix("file:")]
    existing_files = file_sizes(folders)
    peak_bytes = 0

    def count_scored_tokens():
        scores_df = score_texts(
            docs_df,
            fit_suffix_tree(docs_df, trunk_share=0.01, block_bytes=block_bytes),
            block_bytes,
        )
        return scores_df.agg(F.sum("n_tokens")).first()[0]

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(count_scored_tokens)
        while not wait([future], 0.1).done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in file_sizes(folders).items()
                    if path not in existing_files
                ),
            )
    assert future.result() == 1_500 * 601
    assert 0 < peak_bytes < 3 * sum(len(text.encode()) for text in texts)


def test_count_shard_size_stays_bounded_across_multiple_waves(spark):
    texts = [" ".join(f"w{doc_id}-{n}" for n in range(199)) for doc_id in range(320)]
    block_bytes = 6_000
    model = fit_suffix_tree(
        make_corpus(spark, texts), max_depth=0, block_bytes=block_bytes
    )
    count_shards = model.counts.collect()
    assert len(model.waves) == 8
    assert sum(row.tokens for row in count_shards) == model.train_tokens == 64_000
    assert (
        max(len(zstandard.decompress(row.counts)) for row in count_shards)
        < 5 * block_bytes
    )


@pytest.mark.parametrize(
    "learning_bytes, scoring_bytes", [(10_000, 10**7), (10**7, 9_000), (15_000, 9_000)]
)
def test_scores_match_reference_with_lexicon_overflow_and_different_block_sizes(
    spark, monkeypatch, learning_bytes, scoring_bytes
):
    monkeypatch.setattr("flatlake.llm.language_model.lexicon.CODES", 6)
    train_texts = (
        [generate_markov_sequence(seed) for seed in range(60)]
        + [generate_text(seed % 50, 30) for seed in range(70)]
        + EDGE_CASE_TEXTS
    )
    texts = (
        [generate_markov_sequence(seed) for seed in range(50, 80)]
        + [generate_text(seed, 40) for seed in range(70)]
        + EDGE_CASE_TEXTS
    )
    options = {"max_depth": 4, "trunk_share": 0.02, "min_divergence": 0.01}
    model = fit_suffix_tree(
        make_corpus(spark, train_texts), block_bytes=learning_bytes, **options
    )
    rows = collect_by_id(score_texts(make_corpus(spark, texts), model, scoring_bytes))
    reference = ReferenceContextTree(train_texts, **options)
    assert len(model.lexicon.hashes) == 6
    assert [rows[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )


def test_stored_blocks_yields_one_block_per_batch_and_preserves_session_config(spark):
    texts = [" ".join(f"w{doc_id}-{n}" for n in range(150_000)) for doc_id in range(3)]
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with stored_blocks(make_corpus(spark, texts).select("text"), 2**20) as blocks_df:
        sizes_df = blocks_df.coalesce(1).mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        assert [row.n for row in sizes_df.collect()] == [1, 1, 1]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_handles_text_with_vocabulary_larger_than_lexicon(spark):
    docs_df = make_corpus(spark, [" ".join(f"w{n}" for n in range(70_000))])
    row = score_texts(docs_df, fit_suffix_tree(docs_df)).first()
    assert (row.n_tokens, row.n_known) == (70_001, 70_001)
    assert [row.base_score, row.score] == pytest.approx(
        [70_001 * math.log10(2 / 140_003)] * 2
    )


def test_shard_with_skewed_token_is_replicated(spark, relayed):
    texts = [" the ".join(generate_text(seed, 20).split()) for seed in range(100)]
    options = {"max_depth": 1, "trunk_share": 0.01, "min_divergence": 0.02}
    model = fit_suffix_tree(make_corpus(spark, texts), block_bytes=3_000, **options)
    rows = collect_by_id(score_texts(make_corpus(spark, texts), model, 4_000))
    reference = ReferenceContextTree(texts, **options)
    assert [rows[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert np.diff(ShardCopies.serving(1_000, model).offsets).max() >= 235


def test_rare_context_is_retained_in_large_corpus(spark):
    model = fit_suffix_tree(
        make_corpus(
            spark,
            [generate_markov_sequence(1, 100_000), *["p q r s one", "t q r s two"] * 2],
        )
    )
    rows = collect_by_id(
        score_texts(make_corpus(spark, ["p q r s one", "p q r s two"]), model)
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 0.5


@pytest.mark.parametrize("max_depth, trunk_share", [(4, 1.0), (4, 0.02), (0, 0.02)])
def test_all_contexts_are_evaluated_regardless_of_trunk_size(
    spark, max_depth, trunk_share
):
    train_texts = (
        [generate_markov_sequence(seed) for seed in range(60)]
        + [generate_text(seed % 50, 30) for seed in range(70)]
        + EDGE_CASE_TEXTS
    )
    texts = (
        [generate_markov_sequence(seed) for seed in range(50, 80)]
        + [generate_text(seed, 40) for seed in range(70)]
        + EDGE_CASE_TEXTS
    )
    options = {
        "max_depth": max_depth,
        "trunk_share": trunk_share,
        "min_divergence": 0.01,
    }
    model = fit_suffix_tree(make_corpus(spark, train_texts), **options)
    rows = collect_by_id(score_texts(make_corpus(spark, texts), model))
    reference = ReferenceContextTree(train_texts, **options)
    assert [rows[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    num_retained = np.count_nonzero(model.tree.weights) + sum(
        row.retained for row in model.branches.collect()
    )
    assert num_retained == np.count_nonzero(list(reference.weights.values()))


def test_only_informative_contexts_are_retained(spark):
    model = fit_suffix_tree(
        make_corpus(spark, [generate_markov_sequence(1, 400_000)]),
        max_depth=3,
        trunk_share=0.001,
    )
    retained_by_depth = Counter(model.tree.depths[model.tree.weights > 0].tolist())
    assert (retained_by_depth[2], retained_by_depth[3]) == (4, 0)
    rows = collect_by_id(
        score_texts(make_corpus(spark, ["a x a b x b", "a x b b x a"]), model)
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score > rows[1].score


def test_text_probabilities_sum_to_one(spark):
    model = fit_suffix_tree(
        make_corpus(spark, [""] * 60 + ["a"] * 30 + ["a a"] * 3), trunk_share=0.001
    )
    texts = [
        " ".join("az"[n >> bit & 1] for bit in range(size))
        for size in range(9)
        for n in range(2**size)
    ]
    total = (
        score_texts(make_corpus(spark, texts), model)
        .agg(F.sum(F.pow(10, "score")))
        .first()[0]
    )
    assert model.tree.weights.any()
    assert total == pytest.approx(1, abs=1e-5)


def test_handles_empty_input(spark):
    docs_df = make_corpus(spark, ["some words", None])
    empty_model = fit_suffix_tree(docs_df.limit(0))
    assert empty_model.train_tokens == 0
    assert {
        (row.n_known, row.score) for row in score_texts(docs_df, empty_model).collect()
    } == {(0, 0.0)}
    assert (
        score_texts(
            docs_df.limit(0), fit_suffix_tree(make_corpus(spark, [None]))
        ).collect()
        == []
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_clashing_columns(spark):
    rows = [(1, "A b"), (1, "A b"), (None, "a B"), (2, "word " * 400_000)]
    docs_df = spark.createDataFrame(rows, CORPUS_SCHEMA).withColumns(
        {"score": lit("own"), "address": lit("own")}
    )
    scored_rows = (
        score_texts(docs_df, fit_suffix_tree(docs_df)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.n_tokens) for row in scored_rows] == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 400_001),
    ]
    assert len({(row.score, row.address) for row in scored_rows[:3]}) == 1

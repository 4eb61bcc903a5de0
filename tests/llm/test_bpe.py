"""Test BPE encoding and decoding against the ``tokenizers`` library and a naive merge implementation."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatlake.llm import queries
from flatlake.llm.bpe import BytePairCodec, tokenizer_path
from flatlake.llm.bpe.merging import MergeTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows

# Edge cases for both tokenizers' rules, including Unicode letters too recent for some regex engines to recognize.
EDGE_CASE_FRAGMENTS = [
    *"aZéßİΣ9٣.,'!_😀中",
    *" \n\t\r\x0b\x1c\x00\x85\xa0",
    *map(chr, (0x301, 0x558, 0x1680, 0x180E, 0x2003, 0x2028, 0x3000, 0x11DE0)),
    *(
        "'s",
        "'LL",
        "the",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ),
]


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER, queries.TRAINING_TOKENIZER]
)
def both(request):
    path = tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def reference_bpe_merge(
    word: list[int], rules: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
    return word


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 4)),
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6),
    st.sampled_from([1, 20]),
)
def test_merges_leftmost_lowest_rank_pair_at_any_batch_size(
    pair_to_token, words, num_copies
):
    rules, words = [
        (*pair, token) for pair, token in pair_to_token.items()
    ], words * num_copies
    merges = MergeTable(*np.array(rules, np.int32).reshape(-1, 3).T)
    tokens, lengths = merges.apply(
        np.array(sum(words, []), np.int32), np.array([len(word) for word in words], int)
    )
    expected = [reference_bpe_merge(word, rules) for word in words]
    assert (tokens.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(word) for word in expected],
    )


def test_edge_case_and_long_texts_match_reference_tokenizer(spark, both):
    codec, reference = both
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        generate_text(1, 30_000).replace(" ", ""),
        generate_text(2, 700_000),
        " " * 5_000,
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(5_000)
    ]
    encoded_df = with_clashing_columns(make_corpus(spark, texts), "ids").withColumn(
        "ids", codec.encode("text")
    )
    actual = (
        encoded_df.select("doc_id", "ids", codec.decode("ids").alias("decoded"))
        .toArrow()
        .sort_by("doc_id")
    )
    for text, ids, decoded in zip(
        texts, actual["ids"].to_pylist(), actual["decoded"].to_pylist(), strict=True
    ):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, ascii(
            text[:80]
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec(tokenizer_path(queries.TRAINING_TOKENIZER))
    texts = [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)]
    rows = collect_by_id(
        make_corpus(spark, texts).withColumn(
            "again", codec.decode(codec.encode("text"))
        )
    )
    assert all(row.again == (row.text or "") for row in rows.values())


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, both):
    codec, reference = both
    rng = random.Random(4)
    id_lists = [
        None,
        [],
        [None, 5, -7, 10**9],
        *(rng.choices(range(94, 256), k=5) for _ in range(2_000)),
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    for ids, decoded in df.select("ids", codec.decode("ids")).collect():
        non_negative_ids = [
            token_id for token_id in ids or () if token_id is not None and token_id >= 0
        ]
        assert decoded == reference.decode(
            non_negative_ids, skip_special_tokens=False
        ), ids


def test_empty_input_returns_no_rows(spark, both):
    codec, _ = both
    assert (
        make_corpus(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+\s*"}
        ),
        lambda config: config.update(decoder={"type": "Fuse"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(Path(tokenizer_path(queries.WORD_TOKENIZER)).read_text())
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="the tokenizer"):
        BytePairCodec(tokenizer_path("changed.json", str(tmp_path)))


def test_query_matches_reference_tokenizer(spark, data_dir):
    reference = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))

    def build_expected_row(doc: dict) -> dict:
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }

    assert_same_rows(
        queries.token_round_trips(spark, data_dir),
        map(build_expected_row, read_table_rows(data_dir, "documents")),
    )

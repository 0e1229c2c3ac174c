"""Test encoding and decoding against the SentencePiece library."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm import tokenization
from millrace.llm.piece_merges import MergeTable, merge_words
from millrace.llm.piece_model import DEFAULT_MODEL, read_model
from tests.llm.support import (
    DOCS_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b   c\n\n\td ",
    "▁",
    "▁ ▁a",
    "\0",
    "<s> <0x41> <unk>",
    "é é 😀 𝔘 中文 � ﻿ 2024",
]
LONG_TEXTS = [
    " " * 30_001,
    "a" * 30_001,
    "the" * 9_000,
    "=" * 700 + " " * 33 + "x",
    generate_text(400_000, 1),
]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_encode_matches_sentencepiece_on_random_texts(model, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("  ▁abet\n=-é中😀\r.0", k=rng.randrange(60)))
        for _ in range(3000)
    ]
    assert tokenization.Encoder.of(model).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    euro_byte_ids = [3 + byte for byte in "€".encode()]
    sequences = [
        [
            rng.choice(
                [0, 1, 2, *euro_byte_ids, rng.randrange(300), rng.randrange(32_000)]
            )
            for _ in range(n % 7)
        ]
        for n in range(3000)
    ]
    decoded = tokenization.Decoder.of(model).decode(
        pa.array(sequences, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("longest_round_word", [0, 5, 512])
def test_tied_ranks_merge_leftmost_first(monkeypatch, longest_round_word):
    monkeypatch.setattr(
        "millrace.llm.piece_merges.LONGEST_ROUND_WORD", longest_round_word
    )
    rng = random.Random(3)
    merges = {
        (rng.randrange(6), rng.randrange(6)): (rng.randrange(3), rng.randrange(6))
        for _ in range(16)
    }
    words = [rng.choices(range(6), k=rng.randint(1, 12)) for _ in range(500)]

    def reference_merge(word: list[int]) -> list[int]:
        while candidates := [
            (merges[pair][0], i, pair)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            _, i, pair = min(candidates)
            word = [*word[:i], merges[pair][1], *word[i + 2 :]]
        return word

    table = MergeTable.of(
        [(*pair, *rank_and_id) for pair, rank_and_id in merges.items()]
    )
    symbols, offsets = merge_words(
        np.concatenate(words), np.array([*map(len, words)]), table
    )
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == [
        *map(reference_merge, words)
    ]


def test_merging_long_word_uses_linear_memory():
    table = MergeTable.of([(0, 0, 0, 1), (1, 1, 1, 2)])
    length = 40_001
    tracemalloc.start()
    symbols, _ = merge_words(np.zeros(length, np.int32), np.array([length]), table)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert symbols.tolist() == [2] * 10_000 + [0] and peak < 100 * length


def test_round_trip_matches_sentencepiece_on_edge_case_and_very_long_rows(
    spark, model, library
):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, *LONG_TEXTS]),
        (None, "twice"),
        (None, "twice"),
    ]
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids), "mine")
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA), "ids", "decoded")
    single_pass_df = tokenization.encode_and_decode(docs, model)
    for result in (
        single_pass_df,
        tokenization.decode(tokenization.encode(docs, model), model),
    ):
        assert_same_rows(result.select("doc_id", "ids", "decoded", "row"), expected)
    assert (
        "Exchange" not in get_physical_plan(single_pass_df)
        and get_physical_plan(single_pass_df).count(") ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_rows(spark, model):
    assert tokenization.encode_and_decode(corpus(spark, []), model).collect() == []


def test_rejects_out_of_range_token_id(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenization.Decoder.of(model).decode(pa.array([[32_000]]))


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="is not a BPE model"):
        read_model(str(tmp_path / "defaults.model"))

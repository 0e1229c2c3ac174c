"""Test PPM code lengths against a symbol-by-symbol reference coder, and identification of synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.language_id import (
    LanguageModel,
    fit_language_model,
    count_byte_ngrams,
    identify_languages,
)
from millrace.llm.ppm import ContextTree, pack_byte_ngrams, text_code_lengths
from tests.llm.support import DOCS_SCHEMA, corpus, with_conflicting_columns
from tests.support import make_df, collect_tuples

LABELLED_SCHEMA = "text string, lang string"
# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "to", "ni"],
    "ak": ["ak", "ot", "in"],
    "ру": ["ру", "жа", "ли"],
}


def generate_language_text(language: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_contexts_and_symbols(source: str):
        padded = b"\xff" * order + source.encode()
        return [
            ([padded[pos - n : pos] for n in range(order, -1, -1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    successors, bits = defaultdict(Counter), 0.0
    for contexts, symbol in (
        pair for source in training_texts for pair in get_contexts_and_symbols(source)
    ):
        for context in contexts:
            successors[context][symbol] += 1
    for contexts, symbol in get_contexts_and_symbols(text):
        excluded = set()
        for counts in filter(None, map(successors.get, contexts)):
            total = sum(
                count
                for successor, count in counts.items()
                if successor not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(symbol, len(counts)) / total)
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(257 - len(excluded))
    return bits


def build_context_tree(training_texts: list[str], order: int) -> ContextTree:
    return ContextTree.of(
        *np.unique(
            pack_byte_ngrams(pa.array(training_texts), order)[0], return_counts=True
        ),
        order,
    )


@pytest.mark.parametrize("order", [0, 1, 4, 7])
@pytest.mark.parametrize("window_bytes", [3, 50, 2**22])
def test_code_lengths_match_reference_coder(monkeypatch, order, window_bytes):
    monkeypatch.setattr("millrace.llm.batches.WINDOW_BYTES", window_bytes)
    training_texts = [
        generate_language_text("ka", 40, 1),
        "",
        "x",
        generate_language_text("ру", 9, 2),
    ]
    texts = [
        "",
        "k",
        "\0😀?",
        generate_language_text("ka", 30, 3),
        "",
        generate_language_text("ak", 30, 4),
        generate_language_text("ру", 5, 5),
        "",
    ]
    bits = text_code_lengths(
        [build_context_tree(training_texts, order)], pa.array(texts)
    )[:, 0]
    assert bits.tolist() == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b" ka", b"zka", b"zzz"])
def test_byte_probabilities_plus_one_unseen_symbol_sum_to_one(context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "big") for byte in range(256)],
        np.uint64,
    )
    probabilities = np.exp2(
        -build_context_tree([generate_language_text("ka", 200, 1)], 3).code_lengths(
            ngrams
        )
    )
    assert probabilities.sum() + probabilities[ord("?")] == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [
        (generate_language_text("ka", 500, 99), None),
        (None, "none"),
        ("", "none"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, [*rows, *rows, *invalid_rows], LABELLED_SCHEMA), "label"
        )
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (generate_language_text(language, 6, seed), language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = collect_tuples(
        identify_languages(make_df(spark, rows, LABELLED_SCHEMA), model).select(
            "lang", "lang_pred", "score"
        )
    )
    assert sorted(model.trees) == sorted(SYLLABLES)
    assert all(
        language == predicted and 0.9 < score <= 1
        for language, predicted, score in predictions
    )


def test_handles_edge_cases_and_long_texts(spark, model):
    long_text = f"{generate_language_text('ka', 150_000, 1)} {generate_language_text('ak', 350_000, 2)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! 😀"),
        (3, long_text),
        (None, "ли"),
        (None, "ли"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "score", "lang_pred"
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "ak",
        "ру",
        "ру",
    ]
    assert [round(row.score) for row in predictions] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ] and predictions[4] == predictions[5]


def test_breaks_ties_by_language_name(spark):
    counts = count_byte_ngrams(
        make_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA),
        training_bytes=None,
    )
    predictions = identify_languages(corpus(spark, ["same"]), LanguageModel.of(counts))
    assert collect_tuples(predictions.select("lang_pred", "score")) == [("a", 0.5)]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(corpus(spark, []), model).collect() == []
    predictions = identify_languages(
        corpus(spark, ["text"]), fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    )
    assert collect_tuples(predictions.select("lang_pred", "score")) == [("und", 0.0)]

"""Test the byte CNN against a loop-based reference and finite differences, and on synthetic held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import byte_cnn
from millrace.llm.quality_classifier import fit_quality_classifier, score_quality
from millrace.llm.sampling import sample_training_texts, get_text_sizes
from tests.llm.support import (
    DOCS_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair. Every third text is corrupted with symbols or repeated words."""
    words = generate_text(random.Random(number).randint(20, 80), number).split()
    if number % 3:
        return " ".join(words), 1
    return (
        " ".join(
            f"{word}###" if number % 2 else f"{word} {word} {word}" for word in words
        ),
        0,
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return byte_cnn.ByteCnn(
        *[rng.normal(0, 0.3, param.shape) for param in byte_cnn.init_network()]
    )


@pytest.mark.parametrize("length", [128, 129, 251, 252, 1000])
def test_chunks_cover_every_sliding_window(length):
    text = generate_text(300, length)[:length]
    width = byte_cnn.FILTER_BYTES

    def sliding_windows(data: bytes) -> set[bytes]:
        return {data[start : start + width] for start in range(len(data) - width + 1)}

    chunks, offsets = byte_cnn.chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = (chunks[offsets[1] : offsets[2]] % byte_cnn.REPEAT_OFFSET).tolist()
    assert set().union(
        *map(sliding_windows, map(bytes, text_chunks))
    ) == sliding_windows(text.encode())


@pytest.mark.parametrize("window_bytes", [1, 2, 3, 7, 2**22])
def test_flags_only_bytes_that_repeat_previous_word(monkeypatch, window_bytes):
    monkeypatch.setattr("millrace.llm.batches.WINDOW_BYTES", window_bytes)
    chunks, _ = byte_cnn.chunk_texts(pa.array(["ab ", "ab ab ax"]))
    assert (chunks[:, :8] >= byte_cnn.REPEAT_OFFSET).astype(int).tolist() == [
        [0] * 8,
        [0, 0, 0, 1, 1, 1, 1, 0],
    ]


def test_probabilities_match_loop_reference(network):
    texts = ["", "é", generate_text(90, 1)]
    width = byte_cnn.FILTER_BYTES

    def reference_probability(text: str) -> float:
        activations = []
        for chunk in byte_cnn.chunk_texts(pa.array([text]))[0]:
            embedded = network.embedding[chunk % byte_cnn.REPEAT_OFFSET] + np.outer(
                chunk // byte_cnn.REPEAT_OFFSET, network.echo
            )
            responses = [
                network.filters @ embedded[i : i + width].ravel()
                for i in range(len(chunk) - width + 1)
            ]
            activations.append(
                np.maximum(np.max(responses, axis=0) + network.filter_bias, 0)
            )
        return 1 / (
            1
            + np.exp(
                -network.head
                @ [*np.mean(activations, axis=0), *np.max(activations, axis=0)]
                - network.bias[0]
            )
        )

    assert byte_cnn.probabilities(network, pa.array(texts)).tolist() == pytest.approx(
        [*map(reference_probability, texts)]
    )


def test_gradients_match_finite_differences(network):
    texts, labels = map(np.array, zip(*map(example, range(4))))
    texts, weights, rng = (
        pa.array(texts),
        np.array([1, 2, 0.5, 1]),
        np.random.default_rng(2),
    )

    def compute_loss(**overrides: np.ndarray) -> float:
        scores = byte_cnn.probabilities(network._replace(**overrides), texts)
        return -weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, gradient in (
        byte_cnn.compute_gradients(network, texts, labels, weights)._asdict().items()
    ):
        param = getattr(network, name)
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(**{name: param + step}) - compute_loss(
            **{name: param - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-3)


@pytest.fixture(scope="module")
def fitted(spark):
    texts, labels = zip(*map(example, range(150)))
    labels_df = make_df(
        spark,
        [*enumerate(labels), (1, 1), (2, None), (None, 0), (999, 0), (4, 7)],
        LABELS_SCHEMA,
    )
    return fit_quality_classifier(
        with_conflicting_columns(corpus(spark, [*texts, None]), "label", "quality"),
        labels_df,
    )


def test_classifies_held_out_texts_accurately(spark, fitted):
    texts, labels = zip(*map(example, range(1000, 1200)))
    scores = dict(
        collect_tuples(
            score_quality(corpus(spark, texts), fitted).select("doc_id", "score")
        )
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.97
    )


def test_scores_edge_case_and_very_long_rows(spark, fitted):
    text_with_corrupt_tail = (
        f"{generate_text(20_000, 1)} {generate_text(400_000, 2).replace(' ', '### ')}"
    )
    rows = [
        (0, None),
        (1, ""),
        (None, "twice"),
        (None, "twice"),
        (4, text_with_corrupt_tail),
    ]
    scored = score_quality(
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA), "score"), fitted
    ).collect()
    assert scored[0].score == pytest.approx(scored[1].score) and scored[
        2
    ].score == pytest.approx(scored[3].score)
    assert (
        all(0 <= row.score <= 1 and row.row == "mine" for row in scored)
        and scored[4].score < 0.1
    )
    assert score_quality(corpus(spark, []), fitted).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_without_both_classes(spark, labels, score):
    network = fit_quality_classifier(
        corpus(spark, ["one", "two"]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert byte_cnn.probabilities(
        network, pa.array(["any", ""])
    ).tolist() == pytest.approx([score] * 2)


def test_sample_respects_byte_budget_and_covers_every_label(spark):
    rows = [(generate_text(30, n), "common") for n in range(2000)] + [
        (generate_text(9000, 1), "only long"),
        ("text", None),
    ]
    docs = make_df(spark, rows, "text string, label string")
    sample = collect_tuples(
        sample_training_texts(docs, get_text_sizes(docs, "label"), max_bytes=20_000)
    )
    sizes = Counter()
    for label, text, _ in sample:
        sizes[label] += len(text)
    assert {(label, total) for label, _, total in sample} == {
        ("common", 2000),
        ("only long", 1),
    }
    assert 5000 < sizes["common"] <= 10_000 and sizes["only long"] == len(
        generate_text(9000, 1)
    )

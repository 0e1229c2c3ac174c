"""Detect and redact personally identifiable information (PII) with boosted trees over candidate spans.

Generators extract candidate spans, trees score their format and context, and a calibrated threshold per PII kind
selects the spans to redact. Inference is a single projection of built-in functions: it needs no shuffle and runs
entirely in the JVM.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import let, prefix_scan
from millrace.llm.boosting import BoostedTrees, fit_trees
from millrace.llm.corpus import text_or_empty
from millrace.llm.pii_candidates import PII_KINDS, candidates, features, is_well_formed

# Maximum number of labelled candidates used for training. They are collected to the driver.
MAX_TRAINING_CANDIDATES = 50_000
_THRESHOLDS = sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees with a decision threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties by distance from 0.5."""

    def misclassification_cost(threshold: float) -> float:
        predictions = probabilities >= threshold
        return false_negative_cost * np.sum(labels & ~predictions) + np.sum(
            ~labels & predictions
        )

    return float(min(_THRESHOLDS, key=misclassification_cost))


def fit_detector(
    annotated_docs: DataFrame,
    false_negative_cost: float = 1.0,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_candidates`` candidates are randomly sampled and labelled by exact match with a ground-truth span. The
    trees are trained on two thirds of the texts. The rest are held out to calibrate probabilities and select
    thresholds, with a false negative costing ``false_negative_cost`` times as much as a false positive.
    """

    def matches_candidate(span: Column) -> Column:
        same_kind, same_start, same_end = (
            span[name] == F.col("candidate")[name] for name in ("kind", "start", "end")
        )
        return same_kind & same_start & same_end

    candidates_df = annotated_docs.select(
        "text", "spans", F.explode(candidates(text_or_empty())).alias("candidate")
    )
    labelled_df = candidates_df.select(
        F.xxhash64("text", "candidate").alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias("label"),
        let(F.col("candidate"), features).alias("features"),
    )
    rows = labelled_df.orderBy("draw", "label").limit(max_candidates).collect()
    is_holdout, labels, feature_matrix = (
        np.array([row[name] for row in rows])
        for name in ("held_out", "label", "features")
    )
    if len(set(is_holdout)) < 2:
        raise ValueError("too few annotated texts with candidates to learn from")
    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout]).calibrated(
        feature_matrix[is_holdout], labels[is_holdout]
    )
    probabilities = trees.probabilities(feature_matrix)
    thresholds = {}
    for kind_index, kind in enumerate(PII_KINDS):
        kind_mask = is_holdout & (feature_matrix[:, kind_index] == 1)
        thresholds[kind] = _select_threshold(
            probabilities[kind_mask], labels[kind_mask], false_negative_cost
        )
    return PiiDetector(trees, thresholds)


def _max_preceding_end(spans: Column) -> Column:
    """Return the maximum end offset of the preceding spans at each index, including one past the last span."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(*sort_keys(span), span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def detect_pii_spans(text: Column, detector: PiiDetector) -> Column:
    """Return the PII ``spans`` of a non-null text, as described in ``detect_pii``."""
    thresholds = F.create_map(
        *[F.lit(part) for entry in detector.thresholds.items() for part in entry]
    )

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            *[candidate[name].alias(name) for name in ("kind", "start", "end")],
            (candidate["is_base"] & is_well_formed(candidate)).alias("is_base"),
            let(features(candidate), detector.trees.probability).alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _max_preceding_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            ),
        )

    selected = F.filter(
        F.transform(candidates(text), score_candidate),
        lambda span: span["is_base"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    sorted_spans = _sort_spans(
        selected, lambda span: [span.start, -span.end, ~span.is_base, -span.probability]
    )
    outer_spans = let(sorted_spans, drop_nested_spans)
    return _sort_spans(
        outer_spans,
        lambda span: [span.start, F.array_position(F.lit(list(PII_KINDS)), span.kind)],
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(bindings: Column) -> Column:
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            encoded = F.substring(bindings["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), tag),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    # UTF-32 gives constant-time access to code points, which keeps long texts with many spans cheap to slice.
    bindings = F.struct(
        F.encode(text, "UTF-32").alias("wide"), _max_preceding_end(spans).alias("reach")
    )
    return F.when(F.size(spans) > 0, let(bindings, redact)).otherwise(text)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the PII ``spans`` detected in each full text, and the ``redacted`` text.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``is_base`` and the
    predicted ``probability``. Spans are sorted by start, then kind. Base spans are always kept, even if they overlap;
    other spans are dropped if nested in another span. Redaction replaces each span with a tag such as ``<EMAIL>``, and
    overlapping spans collapse into the first span's tag.

    Null and empty texts have no spans and are unchanged. Rows are scored independently, so duplicates get identical
    results and empty input produces empty output. Existing ``spans`` and ``redacted`` columns are overwritten; all
    others pass through.
    """
    with_spans = docs.withColumn("spans", detect_pii_spans(text_or_empty(), detector))
    return with_spans.withColumn(
        "redacted", _redact_spans(F.col("text").cast("string"), F.col("spans"))
    )

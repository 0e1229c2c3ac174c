"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_in_slices, iter_bounded_slices
from millrace.llm.corpus import text_or_empty, with_struct_fields
from millrace.llm.ppm import MAX_ORDER, ContextTree, pack_byte_ngrams, text_code_lengths
from millrace.llm.sampling import sample_training_texts, get_text_sizes

UNDETERMINED = "und"
ORDER = 4
# Total training sample size across all languages. It bounds the size of the model, which every task holds in memory.
TRAINING_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]

    @classmethod
    def of(cls, counts: DataFrame, order: int = ORDER) -> "LanguageModel":
        """Build the trees from the output of ``count_byte_ngrams``, which is also the model's storage format."""
        table, trees = counts.toArrow(), {}
        for language in sorted(table["lang"].unique().to_pylist()):
            lang_counts = table.filter(pc.field("lang") == language)
            trees[language] = ContextTree.of(
                lang_counts["gram"].to_numpy().view(np.uint64),
                lang_counts["count"].to_numpy(),
                order,
            )
        return cls(trees)


def count_byte_ngrams(
    docs: DataFrame, order: int = ORDER, training_bytes: int | None = TRAINING_BYTES
) -> DataFrame:
    """Count n-grams of ``order + 1`` bytes per language, returning ``lang``, ``gram`` and ``count``.

    Samples about ``training_bytes`` from the rows with a language and non-empty text. Pass ``None`` to use all of them.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for rows in iter_bounded_slices(texts):
                    ngrams, counts = np.unique(
                        pack_byte_ngrams(texts[rows], order)[0].view(np.int64),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    valid_docs = docs.filter(F.col("lang").isNotNull() & (text_or_empty() != ""))
    examples = valid_docs.select(
        F.col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    )
    if training_bytes is not None:
        examples = sample_training_texts(
            examples, get_text_sizes(examples, "label"), training_bytes
        )
    partial_counts = examples.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit_language_model(
    docs: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Train a model on a sample of about ``training_bytes`` of whole texts, using ``lang`` as the label."""
    return LanguageModel.of(count_byte_ngrams(docs, order, training_bytes), order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` under uniform priors, and the full text's code length ``code_bits``.

    Predictions depend only on the text, so duplicate rows get the same result. Ties resolve to the first language by
    name. Null texts, texts without letters, and all texts if the model is empty get ``und`` with a score of 0 and
    0 bits. Other columns pass through unless an output column has the same name, and empty input returns no rows.
    """
    languages = np.array([*model.trees, UNDETERMINED], object)
    trees = list(model.trees.values())

    def predict(texts: pa.Array) -> pa.Array:
        bits = text_code_lengths(trees, texts) if trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        has_prediction = min_bits > 0
        scores = has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        predictions = pa.array(
            languages[np.where(has_prediction, bits.argmin(axis=1), -1)], pa.string()
        )
        return pa.StructArray.from_arrays(
            [predictions, scores, min_bits], ["lang_pred", "score", "code_bits"]
        )

    text_to_score = F.when(text_or_empty().rlike(r"\p{L}"), text_or_empty()).otherwise(
        ""
    )
    result_type = "struct<lang_pred: string, score: double, code_bits: double>"
    return with_struct_fields(
        docs, apply_in_slices(predict, text_to_score, result_type)
    )

"""Score document quality with a byte-level convolutional network trained on labelled examples."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_in_slices
from millrace.llm.byte_cnn import ByteCnn, probabilities, train, init_network
from millrace.llm.corpus import text_or_empty
from millrace.llm.sampling import sample_training_texts, get_text_sizes

# Size of the training sample, split evenly between the two classes. The sample is collected to the driver.
TRAINING_BYTES = 4 * 2**20


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training_bytes: int = TRAINING_BYTES,
    seed: int = 0,
) -> ByteCnn:
    """Train a binary classifier on about ``training_bytes`` of full texts, joined to ``labels`` on ``doc_id``.

    The sample is class-balanced, and the network's bias is then corrected to the true class prior. Rows with a null id
    or a label other than 0 or 1 are ignored, and a text with both labels is an example of each class. With fewer than
    two classes, training is skipped and every text scores the smoothed proportion of label 1.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    sample = sample_training_texts(
        docs,
        get_text_sizes(docs, "doc_id").join(valid_labels.hint("merge"), "doc_id"),
        training_bytes,
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    class_counts = dict(
        zip(sample["label"].to_pylist(), sample["label_texts"].to_pylist())
    )
    if len(class_counts) < 2:
        network = init_network(seed)
    else:
        network = train(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), seed
        )
    return network._replace(
        bias=network.bias
        + math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    )


def score_quality(docs: DataFrame, network: ByteCnn) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text.

    The score depends only on the text, so duplicate rows get identical scores. Null texts are treated as empty. An
    existing ``score`` column is overwritten; all others pass through. Empty input produces empty output.
    """
    score = apply_in_slices(
        lambda texts: pa.array(probabilities(network, texts)), text_or_empty(), "double"
    )
    return docs.withColumn("score", score)

"""Size-bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import text_or_empty
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import lookup_join

# Added to the size of every text so that the byte budget also bounds the sample's row count.
_ROW_OVERHEAD_BYTES = 64


def get_text_sizes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each row's text hash (``text_key``), size including row overhead (``text_bytes``) and ``extra_cols``."""
    text_bytes = F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES
    return docs.select(
        F.xxhash64(text_or_empty()).alias("text_key"),
        text_bytes.alias("text_bytes"),
        *extra_cols
    )


def sample_training_texts(
    docs: DataFrame, labelled: DataFrame, max_bytes: int
) -> DataFrame:
    """Return a stratified sample with ``label``, ``text`` and ``label_texts`` (the label's total text count).

    ``labelled`` is ``get_text_sizes(docs)`` plus a ``label`` column. Unlabelled rows and duplicates are dropped.
    ``max_bytes`` is split evenly across labels, but each label's shortest text is always included. Texts are never
    truncated. Sampling is deterministic in the text content, and only the sampled keys are broadcast for the join, so
    the full corpus is not shuffled.
    """
    texts = checkpoint(
        labelled.filter(F.col("label").isNotNull())
        .select("label", "text_key", "text_bytes")
        .distinct()
    )
    label_stats = checkpoint(
        texts.groupBy("label").agg(
            F.count("*").alias("label_texts"),
            F.sum("text_bytes").alias("label_bytes"),
            F.min(F.struct("text_bytes", "text_key"))["text_key"].alias("shortest"),
        )
    )
    label_budget = max_bytes / max(label_stats.count(), 1)
    is_shortest = F.col("text_key") == F.col("shortest")
    # Pre-sample about twice the budget to bound each window partition below, regardless of the label's size.
    is_sampled = F.col("text_key") / 2.0**64 + 0.5 <= 2 * label_budget / F.col(
        "label_bytes"
    )
    cumulative_bytes = F.sum("text_bytes").over(
        Window.partitionBy("label").orderBy(~is_shortest, "text_key")
    )
    sampled_keys = (
        lookup_join(texts, label_stats, ["label"])
        .filter(is_shortest | is_sampled & (F.col("text_bytes") <= label_budget / 4))
        .withColumn("fits", is_shortest | (cumulative_bytes <= label_budget))
        .filter("fits")
        .select("text_key", "label", "label_texts")
    )
    keyed_docs = docs.select(
        F.xxhash64(text_or_empty()).alias("text_key"), text_or_empty().alias("text")
    )
    return (
        keyed_docs.join(F.broadcast(sampled_keys), "text_key")
        .select("label", "text", "label_texts")
        .distinct()
    )

"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the columns of ``documents``, including extra columns of any name. Every stage processes the full text,
regardless of length, and returns no rows for empty input. Nulls in columns a stage does not mention pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.exact_dedup import drop_copies
from millrace.llm.jaccard_join import jaccard_join
from millrace.llm.mixing import plan_default_mix
from millrace.llm.piece_model import read_model
from millrace.llm.quality_rules import drop_rejected
from millrace.llm.tokenization import encode_and_decode
from millrace.plans.checkpoints import checkpoint_as_table
from millrace.sources.folders import spread
from millrace.sources.tables import table_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule.

    Null and empty texts fail the minimum word count. Duplicate rows are all kept or all dropped, and a metric exactly
    at its threshold passes.
    """
    return drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group.

    Null and empty texts are treated as equal. Null ids sort lowest, and duplicate rows are reduced to one.
    """
    return drop_copies(spread(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8. Null ids sort highest,
    and duplicate rows are reduced to one. Null texts and texts without words never match and are all kept.
    """
    return jaccard_join(spread(docs)).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the default mix, preserving ids. One document per source may be truncated.

    ``n_chars`` is recomputed. Null is treated as a separate source, and duplicate rows count separately. Null texts and
    texts without words are excluded.
    """
    mixed_df = plan_default_mix(spread(docs)).documents()
    updated_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return mixed_df.withColumns(updated_columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag whether they decode back to the original text.

    Returns one row per input row, including duplicates. Null text is treated as empty and produces no ids. Only
    ``doc_id`` and ``source`` are retained from the input.
    """
    return encode_and_decode(spread(docs), read_model()).select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir), name)
    return docs

"""Named queries that run the corpus operators on a folder of Parquet tables. Each returns one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import warc
from millrace.llm.exact_dedup import find_exact_duplicates
from millrace.llm.jaccard_join import jaccard_join
from millrace.llm.language_id import fit_language_model, identify_languages
from millrace.llm.line_dedup import remove_boilerplate
from millrace.llm.mixing import plan_default_mix
from millrace.llm.piece_model import read_model
from millrace.llm.pii import detect_pii, fit_detector
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.quality_classifier import fit_quality_classifier, score_quality
from millrace.llm.quality_rules import apply_rules
from millrace.llm.tokenization import encode_and_decode
from millrace.plans.checkpoints import scratch_path
from millrace.sources.folders import spread
from millrace.sources.tables import table_path

GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spread(spark.read.parquet(table_path(folder, name)))


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document hashes to the given holdout fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans detected by the base rules."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return detect_pii(
        _table(spark, folder), fit_detector(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(_table(spark, folder), read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    allocation = plan_default_mix(_table(spark, folder)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_join(_table(spark, folder), width=4, threshold=0.85).groups()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, normalise the archives and read them back."""
    raw_path = scratch_path(spark, "archives")
    normalised_path = scratch_path(spark, "normalised")
    warc.write_archives(_table(spark, folder, "pages"), raw_path)
    warc.normalise_archives(spark, raw_path, normalised_path)
    pages = warc.records_to_pages(warc.read_records(spark, normalised_path))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and count the lines removed from each document."""
    return remove_boilerplate(_table(spark, folder).select("doc_id", "source", "text"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    docs = _table(spark, folder)
    is_held_out = _is_in_fold(4, 2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the labels of 80% of them and flagging the rest as ``held_out``."""
    docs = _table(spark, folder)
    is_held_out = _is_in_fold(5, 0)
    scored = score_quality(
        docs,
        fit_quality_classifier(
            docs, _table(spark, folder, "labels").filter(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality rules, and which rules it fails."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(_table(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(_table(spark, folder))

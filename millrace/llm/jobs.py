"""File-to-file jobs for the corpus operators. Documents are Parquet with at least doc_id and text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.reports import Report, quarantine_rows, write_parquet
from millrace.llm import exact_dedup, language_id, line_dedup, quality_classifier, warc
from millrace.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD, jaccard_join
from millrace.llm.mixing import named_weights, plan_mix
from millrace.llm.piece_model import read_model
from millrace.llm.pii import detect_pii, fit_detector
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.quality_rules import drop_rejected
from millrace.llm.tokenization import encode
from millrace.plans.checkpoints import attach_observation
from millrace.sources.folders import spread


def _read_corpus(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))


def _write(df: DataFrame, output: str, **metrics: str) -> Report:
    """Write ``df`` as Parquet, and report its row count and the sum of each SQL expression in ``metrics``."""
    sums = {
        name: F.coalesce(F.sum(F.expr(expression)), F.lit(0))
        for name, expression in metrics.items()
    }
    observed_df, observation = attach_observation(df, documents=F.count("*"), **sums)
    observed_df.write.parquet(output)
    return observation.get


def apply_quality_rules(spark: SparkSession, documents: str, output: str) -> Report:
    """Keep the documents that pass all quality rules."""
    return _write(drop_rejected(_read_corpus(spark, documents)), output)


def score_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> Report:
    """Train a quality classifier on the labelled documents and score every document."""
    docs = _read_corpus(spark, documents)
    classifier = quality_classifier.fit_quality_classifier(
        docs, spark.read.parquet(labels)
    )
    return _write(quality_classifier.score_quality(docs, classifier), output)


def identify_languages(
    spark: SparkSession, documents: str, examples: str, output: str
) -> Report:
    """Train a language identifier on the examples and add the predicted language to every document."""
    model = language_id.fit_language_model(_read_corpus(spark, examples))
    return _write(
        language_id.identify_languages(_read_corpus(spark, documents), model), output
    )


def redact(
    spark: SparkSession, documents: str, output: str, annotations: str | None = None
) -> Report:
    """Replace PII in every text with tags and add the detected spans."""
    detector = fit_detector(
        _read_corpus(spark, annotations)
        if annotations
        else generate_synthetic_examples(spark)
    )
    detections = detect_pii(_read_corpus(spark, documents), detector)
    return _write(
        detections.withColumn("text", F.col("redacted")).drop("redacted"),
        output,
        spans="size(spans)",
    )


def drop_copies(spark: SparkSession, documents: str, output: str) -> Report:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    return _write(exact_dedup.drop_copies(_read_corpus(spark, documents)), output)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> Report:
    """Keep one document per near-duplicate cluster, based on the Jaccard similarity of shingle sets."""
    return _write(
        jaccard_join(
            _read_corpus(spark, documents), width, threshold
        ).representatives(),
        output,
    )


def remove_boilerplate(
    spark: SparkSession,
    documents: str,
    output: str,
    site: str = "source",
    min_sites: int = line_dedup.MIN_SITES,
) -> Report:
    """Remove lines shared by many sites from every text."""
    cleaned = line_dedup.remove_boilerplate(
        _read_corpus(spark, documents), site, min_sites
    )
    return _write(cleaned, output, removed_lines="n_removed_lines")


def mix_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: list[str],
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Report:
    """Mix the sources to target weights, writing each document once per epoch in which it is sampled."""
    weighting = named_weights(
        {
            source: float(weight)
            for source, _, weight in (w.rpartition("=") for w in weights)
        }
    )
    return _write(
        plan_mix(
            _read_corpus(spark, documents), weighting, share, max_epochs, seed
        ).documents("epoch"),
        output,
    )


def tokenise(
    spark: SparkSession, documents: str, output: str, model: str | None = None
) -> Report:
    """Replace every text with its SentencePiece token IDs."""
    return _write(
        encode(_read_corpus(spark, documents), read_model(model)).drop("text"),
        output,
        tokens="size(ids)",
    )


def write_archives(spark: SparkSession, pages: str, output: str) -> Report:
    """Write pages as WARC archives, with revisit records for duplicate payloads."""
    warc.write_archives(_read_corpus(spark, pages), output)
    return {"output": output}


def normalise_archives(
    spark: SparkSession, archives: str, output: str, salvage: bool = False
) -> Report:
    """Make gzipped WARC archives seekable, with one gzip member per record and a sidecar index per archive."""
    report = warc.normalise_archives(spark, archives, output, salvage)
    totals = (
        report.agg(F.count("*").alias("archives"), F.sum("n_records").alias("records"))
        .fillna(0)
        .first()
    )
    return {
        **totals.asDict(),
        "damaged": quarantine_rows(report.filter(F.col("damage").isNotNull()), output),
    }


def read_archives(spark: SparkSession, archives: str, output: str) -> Report:
    """Write the response and revisit records in normalised archives as a table of pages with their HTML."""
    return {
        "pages": write_parquet(
            warc.resolve_revisits(
                warc.records_to_pages(warc.read_records(spark, archives))
            ),
            output,
        )
    }

"""Build an inverted index of articles: documents, postings and their statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import transform_runs
from millrace.functions.fields import strip_end
from millrace.functions.text import search_terms
from millrace.functions.times import epoch_millis
from millrace.plans.checkpoints import checkpoint, attach_observation
from millrace.plans.joins import lookup_join

INDEXED_FIELDS = ("title", "abstract")


def build_documents(articles: DataFrame, modified_ms: int | None = None) -> DataFrame:
    """Build documents from articles with a URL and a title, timestamped with ``modified_ms`` (default: now).

    Abstracts are right-trimmed and set to null if empty. Duplicate URLs are kept.
    """
    timestamp = (
        epoch_millis(F.current_timestamp())
        if modified_ms is None
        else F.lit(modified_ms).cast("long")
    )
    return articles.filter(
        F.col("url").isNotNull() & F.col("title").isNotNull()
    ).select(
        "article_id",
        "url",
        "title",
        F.nullif(strip_end("abstract"), F.lit("")).alias("abstract"),
        timestamp.alias("modified"),
    )


def document_json() -> Column:
    """Serialize a document as a JSON object with upper-case keys, omitting a null abstract."""
    columns = ("url", "title", "abstract", "modified")
    return F.to_json(
        F.struct(*[F.col(name).alias(name.upper()) for name in columns]),
        {"ignoreNullFields": "true"},
    )


def term_positions(df: DataFrame, column: str) -> DataFrame:
    """Explode text into one row per distinct ``term``, with zero-based ``positions`` and document length ``dl``.

    Terms are grouped within each row, which avoids both a shuffle and skew from frequent terms.
    """
    other_columns = df.drop(column).columns
    terms = F.col("terms")
    dl = F.col("dl")
    positions = F.slice(F.sequence(F.lit(0), dl), 1, dl).alias("places")

    def build_term_entry(start: Column, length: Column) -> Column:
        return F.struct(
            terms[start].alias("term"),
            F.slice("places", start + 1, length).alias("positions"),
        )

    return (
        df.withColumn("terms", search_terms(column))
        .withColumn("dl", F.size(terms))
        .withColumn("in_order", F.sort_array(F.arrays_zip(terms, positions)))
        .select(*other_columns, dl, "in_order.terms", "in_order.places")
        .select(
            *other_columns,
            dl.cast("long"),
            F.inline(transform_runs(terms, build_term_entry))
        )
    )


def build_postings(
    documents: DataFrame, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Return one row per field, term and document with term frequency ``tf``, field length ``dl`` and ``positions``."""
    field_texts = [
        F.struct(F.lit(name).alias("field_name"), F.col(name).alias("text"))
        for name in fields
    ]
    postings = term_positions(
        documents.select("article_id", F.inline(F.array(*field_texts))), "text"
    )
    tf = F.size("positions").cast("long").alias("tf")
    return postings.select("field_name", "term", "article_id", tf, "dl", "positions")


def term_statistics(postings: DataFrame) -> DataFrame:
    """Compute document frequency (``df``) and total term frequency (``total_tf``) per field and term."""
    return postings.groupBy("field_name", "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def field_statistics(postings: DataFrame) -> DataFrame:
    """Compute the count (``n_docs``) and total length (``total_dl``) of documents with terms in each field.

    For each length, the document count is the total term count divided by that length, so no IDs are shuffled.
    """
    counts_by_length = postings.groupBy("field_name", "dl").agg(
        F.sum("tf").alias("terms")
    )
    return counts_by_length.groupBy("field_name").agg(
        F.sum(F.expr("terms div dl")).alias("n_docs"), F.sum("terms").alias("total_dl")
    )


def attach_ranks(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Set ``page_rank`` by a left join on URL, and ``ranked_pages`` to the row count of ``ranks``."""
    documents = documents.drop("page_rank", "ranked_pages")
    observed_ranks, observation = attach_observation(
        ranks.select("url", "page_rank"), pages=F.count("*")
    )
    ranked = lookup_join(documents, observed_ranks, ["url"], "left").select(
        *documents.columns, "page_rank"
    )
    return ranked.withColumn(
        "ranked_pages", F.lit(observation.get["pages"]).cast("long")
    )


@dataclass(frozen=True)
class SearchIndex:
    """The four tables used to answer search queries."""

    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    fields: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, fields: Sequence[str] = INDEXED_FIELDS
    ) -> "SearchIndex":
        """Build an index for the current job. Use ``StoredIndex`` to persist it across jobs."""
        postings = checkpoint(build_postings(documents, fields))
        return cls(
            documents, postings, term_statistics(postings), field_statistics(postings)
        )

    def with_ranks(self, ranks: DataFrame) -> "SearchIndex":
        """Return a copy of the index with ``ranks`` replacing any existing ranks."""
        return replace(self, documents=attach_ranks(self.documents, ranks))

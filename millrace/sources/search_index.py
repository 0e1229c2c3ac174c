"""A search index persisted in a folder, and readers for its input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.fields import strip
from millrace.operators.indexing import (
    SearchIndex,
    attach_ranks,
    build_documents,
    build_postings,
    field_statistics,
    term_statistics,
)
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.sources.delimited import parse_records
from millrace.sources.folders import Paths, list_files, escape_glob_path, spread
from millrace.sources.lines import read_sequenced_lines
from millrace.sources.stored import TableSpec, merge_sum_by

DELIVERIES = TableSpec("source string, version string")
# Limit input per task: each task sorts its documents' postings, which are about 20x the documents' stored size.
DOCUMENTS = TableSpec(
    "article_id bigint, url string, title string, abstract string, modified bigint, "
    "page_rank double, ranked_pages bigint",
    task_bytes=8 << 20,
)
POSTINGS = TableSpec(
    "field_name string, term string, article_id bigint, tf bigint, dl bigint, positions array<int>",
    sorted_by="term",
)
TERMS = TableSpec(
    "field_name string, term string, df bigint, total_tf bigint",
    merge_sum_by("field_name", "term"),
    "term",
)
FIELDS = TableSpec(
    "field_name string, n_docs bigint, total_dl bigint", merge_sum_by("field_name")
)


def read_articles(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse trimmed TSV lines of URL, title and optional abstract. ``article_id`` is the global line number."""
    lines = read_sequenced_lines(spark, paths).select(
        F.col("position").alias("article_id"), strip("line_text").alias("line_text")
    )
    return parse_records(
        lines, "url string, title string, abstract string", markers=False
    ).drop("line_text")


def read_queries(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``query_text`` per line. ``query_id`` is the global line number."""
    return read_sequenced_lines(spark, paths).toDF("query_id", "query_text")


class StoredIndex:
    """A search index backed by stored tables and built incrementally in batches. Supports one writer at a time.

    Each task writes the postings of its own documents, sorted by term. Parquet statistics let searches
    skip most of each file, and a frequent term is never shuffled into a single partition.

    Each batch is written in a fixed order: delivery records (source and version), documents, postings,
    then statistics. It is ingested once its documents are committed, and searchable once its statistics
    are. Any step can therefore be retried after an interruption, and readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._deliveries = DELIVERIES.at(spark, f"{path}/deliveries")
        self._documents = DOCUMENTS.at(spark, f"{path}/documents")
        self._postings = POSTINGS.at(spark, f"{path}/postings")
        self._terms = TERMS.at(spark, f"{path}/terms")
        self._fields = FIELDS.at(spark, f"{path}/fields")

    def last_batch(self) -> int | None:
        """Return the id of the latest searchable batch, or None if there is none."""
        return self._fields.last_batch()

    def store_export(self, paths: Paths) -> None:
        """Store documents from export files not yet ingested, assigning ids above the current maximum.

        A file modified since ingestion raises ``ValueError``, because its earlier documents are still in the index.
        """
        ingested_files = self._delivered()
        files = list_files(self._spark, paths).toDF("source", "version")
        new_files = checkpoint(files.subtract(ingested_files))
        if changed_file := new_files.join(
            ingested_files, "source", "left_semi"
        ).first():
            raise ValueError(
                f"{changed_file.source} has changed since it was indexed; give a new export a new name"
            )
        if new_paths := [escape_glob_path(file.source) for file in new_files.collect()]:
            documents = build_documents(read_articles(self._spark, new_paths))
            self._store(
                documents.withColumn(
                    "article_id", F.col("article_id") + self.highest_id()
                ),
                new_files,
            )

    def store_documents(
        self, documents: DataFrame, delivery: tuple[str, str] | None = None
    ) -> None:
        """Store documents with preassigned ids. A null, duplicate or already stored id raises ``ValueError``.

        ``delivery`` is a (source, version) idempotency key: the call is a no-op if it was already ingested.
        """
        delivery_df = (
            self._spark.range(1, numPartitions=1)
            .select(*map(F.lit, delivery or ("", "")))
            .toDF("source", "version")
        )
        if delivery and delivery_df.subtract(self._delivered()).isEmpty():
            return
        self._refuse_taken_ids(documents.select("article_id"))
        self._store(documents, delivery_df if delivery else None)

    def make_searchable(self) -> None:
        """Index all stored documents that are not yet searchable, skipping completed steps."""
        for batch_id in self._documents.batches(after=self.last_batch()):
            self._postings.add(
                batch_id, build_postings(spread(self._documents.read_batch(batch_id)))
            )
            postings = self._postings.read_batch(batch_id)
            self._terms.add(batch_id, term_statistics(postings))
            self._fields.add(batch_id, field_statistics(postings))

    def index_documents(
        self, documents: DataFrame, delivery: tuple[str, str] | None = None
    ) -> None:
        """Run ``store_documents``, then ``make_searchable``."""
        self.store_documents(documents, delivery)
        self.make_searchable()

    def index_export(self, paths: Paths) -> None:
        """Run ``store_export``, then ``make_searchable``."""
        self.store_export(paths)
        self.make_searchable()

    def documents(self) -> DataFrame:
        """Return all stored documents. ``page_rank`` is null for unranked documents."""
        return self._documents.read()

    def document_batches(self) -> dict[int, DataFrame]:
        """Return the documents as originally stored, keyed by batch id."""
        return {
            batch_id: self._documents.read_batch(batch_id)
            for batch_id in self._documents.batches()
        }

    def highest_id(self) -> int:
        """Return the maximum stored ``article_id``, with a lower bound of 0."""
        return (
            self.documents().agg(F.greatest(F.max("article_id"), F.lit(0))).first()[0]
        )

    def set_ranks(self, ranks: DataFrame) -> int:
        """Update each stored document's rank by URL and return the number of changed documents.

        The write is skipped if nothing changed.
        """
        rank = F.when(
            F.col("page_rank").isNotNull(), F.struct("page_rank", "ranked_pages")
        )
        ranked_documents, metrics = checkpoint_with_metrics(
            attach_ranks(self.documents().withColumn("old_rank", rank), ranks),
            changed=F.count_if(~rank.eqNullSafe(F.col("old_rank"))),
        )
        if metrics["changed"]:
            self._documents.replace(self._documents.last_batch(), ranked_documents)
        return metrics["changed"]

    def open(self) -> SearchIndex:
        """Return a snapshot of the index as of the latest searchable batch."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            raise FileNotFoundError(
                f"no finished index has its statistics in {self._fields.path}"
            )
        tables = (self._documents, self._postings, self._terms, self._fields)
        return SearchIndex(*[table.read(through=last_batch_id) for table in tables])

    def _delivered(self) -> DataFrame:
        last_batch_id = self._documents.last_batch()
        return self._deliveries.read(
            through=-1 if last_batch_id is None else last_batch_id
        )

    def _store(self, documents: DataFrame, sources: DataFrame | None) -> None:
        next_delivery_batch, next_document_batch = (
            table.next_batch() for table in (self._deliveries, self._documents)
        )
        if next_delivery_batch > next_document_batch:
            # A previous run recorded a delivery but stopped before storing its documents, so roll that record back.
            self._deliveries.replace(next_delivery_batch - 1, self._delivered())
        batch_id = max(next_delivery_batch, next_document_batch)
        if sources is not None:
            self._deliveries.add(batch_id, sources)
        self._documents.add(
            batch_id,
            documents.withColumns(
                dict.fromkeys(("page_rank", "ranked_pages"), F.lit(None))
            ),
        )

    def _refuse_taken_ids(self, ids: DataFrame) -> None:
        article_id = F.col("article_id")
        if self._documents.last_batch() is not None:
            # New ids usually exceed the stored ones, in which case Parquet statistics prune every row group.
            in_range = article_id.between(
                *ids.agg(F.min(article_id), F.max(article_id)).first()
            )
            ids = ids.union(self.documents().filter(in_range).select(article_id))
        if (
            invalid_row := ids.groupBy(article_id)
            .count()
            .filter((F.col("count") > 1) | article_id.isNull())
            .first()
        ):
            raise ValueError(
                f"every document needs an id of its own, but {invalid_row.article_id} is not one"
            )

"""Incrementally update a stored search index from a stream of articles."""

from pyspark.sql import DataFrame

from millrace.operators.indexing import build_documents
from millrace.sources.search_index import StoredIndex
from millrace.streaming.sinks import for_each_batch, get_stream_id


def extend_index(
    articles: DataFrame, index_path: str, every: str | None = None
) -> StoredIndex:
    """Index any pending stored documents, then each micro-batch of articles. A duplicate id fails the stream."""
    spark = articles.sparkSession
    index = StoredIndex(spark, index_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.index_documents(
            build_documents(batch_df),
            delivery=(f"stream {get_stream_id(spark)}", str(batch_id)),
        )

    index.make_searchable()
    for_each_batch(articles, process_batch, index_path, every)
    return index

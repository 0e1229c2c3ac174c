"""Link graph operators on a ``src`` to ``dst`` edge list. Duplicate edges and self-loops are all counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.checkpoints import checkpoint
from millrace.plans.ids import build_id_encoder
from millrace.plans.joins import lookup_join


def _is_valid_edge() -> Column:
    return F.coalesce((F.col("src") != "") & (F.col("dst") != ""), F.lit(False))


def edges(links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are both non-null and non-empty."""
    return links.filter((F.col("src") != "") & (F.col("dst") != "")).select(
        "src", "dst"
    )


def find_invalid_links(links: DataFrame) -> DataFrame:
    """Return the links with a null or empty endpoint."""
    return links.filter(~_is_valid_edge())


def _explode_endpoints() -> Column:
    return F.inline(
        F.array(
            F.struct(F.col("src").alias("url"), F.lit(True).alias("leaves")),
            F.struct(F.col("dst").alias("url"), F.lit(False).alias("leaves")),
        )
    )


def degrees(links: DataFrame) -> DataFrame:
    """Compute degrees for all pages, including target-only pages. Pages without out-links are ``dangling``."""
    return (
        edges(links)
        .select(_explode_endpoints())
        .groupBy("url")
        .agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if(~F.col("leaves")).alias("in_degree"),
        )
        .withColumn("dangling", F.col("out_degree") == 0)
    )


def vertices(links: DataFrame) -> DataFrame:
    """Return the ``url`` of every page."""
    return degrees(links).select("url")


def encode_graph(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each page's ``url`` with a unique pseudorandom ``id``, and the edges encoded with those IDs."""
    pages = checkpoint(vertices(links))
    encode_url = build_id_encoder(pages, "url")
    encoded_edges = edges(links).select(
        encode_url(F.col("src")).alias("src"), encode_url(F.col("dst")).alias("dst")
    )
    return pages.withColumn("id", encode_url(F.col("url"))), encoded_edges


def graph_summary(links: DataFrame) -> DataFrame:
    """Compute one row of exact validation counts for an edge list in a single pass."""
    # Invalid rows are grouped into a single null-to-null edge, which yields one page with a null URL.
    edge_counts = links.groupBy(
        *[F.when(_is_valid_edge(), F.col(name)).alias(name) for name in ("src", "dst")]
    ).count()
    outgoing_count = F.when(F.col("leaves"), F.col("count"))
    page_stats = (
        edge_counts.select(
            _explode_endpoints(),
            "count",
            (F.col("src") == F.col("dst")).alias("is_loop"),
        )
        .groupBy("url")
        .agg(
            F.sum(outgoing_count).alias("links"),
            F.count(outgoing_count).alias("targets"),
            F.sum(F.when(F.col("is_loop"), outgoing_count)).alias("loops"),
        )
    )
    is_page = F.col("url").isNotNull()

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return page_stats.agg(
        sum_if("links", F.lit(True)).alias("input_rows"),
        sum_if("links", ~is_page).alias("bad_rows"),
        sum_if("links", is_page).alias("edges"),
        sum_if("targets", is_page).alias("distinct_edges"),
        sum_if("loops", is_page).alias("self_links"),
        F.count("url").alias("vertices"),
        F.count_if(F.col("targets") == 0).alias("dangling"),
    )


def find_missing_targets(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Return link targets that match no document ``url``, with their ``links`` and ``linking_pages`` counts.

    Targets are aggregated before the join, so a heavily linked page contributes only one row.
    """
    target_counts = (
        edges(links)
        .groupBy(F.col("dst").alias("url"))
        .agg(
            F.count("*").alias("links"), F.count_distinct("src").alias("linking_pages")
        )
    )
    return target_counts.join(documents.select("url").distinct(), "url", "left_anti")


def find_orphan_documents(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Return documents with no inbound links from other pages, which get no PageRank boost in search."""
    targets = (
        edges(links)
        .filter(F.col("src") != F.col("dst"))
        .select(F.col("dst").alias("url"))
        .distinct()
    )
    return lookup_join(documents, targets, ["url"], "left_anti").select(
        *documents.columns
    )

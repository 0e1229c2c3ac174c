"""Find co-cited pages: pairs of link targets with several sources in common.

Most co-cited pairs share only one source, so the main optimisation is to prune them before counting.

* A qualifying pair has at least one source outside the top ``min_count - 1`` by out-degree, so those top
  sources are excluded from pair generation. Each target stores one bit flag per excluded source, and a
  pair's shared flags are added to its count.
* For each target with a low in-degree, co-cited targets are collected and sorted. Only those that occur
  often enough are counted.
* The remaining pairs have two high in-degree targets. There are few distinct pairs and they repeat often,
  so map-side aggregation reduces them before the shuffle.

Each target is encoded as an integer ``code``, negative for low in-degree targets, with the flags in its low bits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.links import degrees, edges
from millrace.plans.checkpoints import checkpoint
from millrace.plans.ids import build_id_encoder
from millrace.plans.joins import Lookup, lookup_join
from millrace.plans.pairs import partner_lists

# Maximum number of co-cited targets collected for a single target, including duplicates.
MAX_COLLECTED_PARTNERS = 1_000_000

_FLAG_BITS = 8


def _encode_targets(
    links: DataFrame, targets: DataFrame, hub_urls: Sequence[str], max_low_degree: int
) -> DataFrame:
    flag = sum(
        (
            F.when(F.col("src") == url, 1 << bit).otherwise(0)
            for bit, url in enumerate(hub_urls)
        ),
        F.lit(0),
    )
    hub_links = links.filter(F.col("src").isin(hub_urls))
    flags = hub_links.groupBy(F.col("dst").alias("url")).agg(
        F.bit_or(flag).alias("flags")
    )
    signed_id = F.when(F.col("in_degree") <= max_low_degree, -1).otherwise(1) * (
        F.monotonically_increasing_id() + 1
    )
    code = signed_id * (1 << _FLAG_BITS) + F.coalesce("flags", F.lit(0))
    return targets.join(flags.hint("merge"), "url", "left").select(
        code.alias("code"), "url"
    )


def _count_shared_flags() -> Column:
    return F.bit_count(
        F.col("code1").bitwiseAND(F.col("code2")).bitwiseAND((1 << _FLAG_BITS) - 1)
    )


def _count_low_degree_pairs(adjacency: DataFrame, min_count: int) -> DataFrame:
    """Count the pairs that have a low in-degree target and reach ``min_count``.

    In a sorted array, a value occurs at least n times if it equals the element n - 1 positions ahead.
    """
    lookahead = F.get(
        "partners", F.col("place") + (min_count - 1) - _count_shared_flags()
    )
    return (
        adjacency.filter(F.col("code1") < 0)
        .groupBy("code1")
        .agg(F.collect_list("partners").alias("lists"))
        .select("code1", F.sort_array(F.flatten("lists")).alias("partners"))
        .select("*", F.posexplode_outer("partners").alias("place", "code2"))
        .filter(F.col("code2") == lookahead)
        .groupBy("code1", "code2")
        .agg((F.count("*") + (min_count - 1)).alias("cnt"))
    )


def _count_high_degree_pairs(adjacency: DataFrame, min_count: int) -> DataFrame:
    return (
        adjacency.filter(F.col("code1") > 0)
        .select("code1", F.explode("partners").alias("code2"))
        .groupBy("code1", "code2")
        .agg((F.count("*") + _count_shared_flags()).alias("cnt"))
        .filter(F.col("cnt") >= min_count)
    )


def compute_co_citations(
    links: DataFrame,
    min_count: int = 3,
    gathered_partners: int = MAX_COLLECTED_PARTNERS,
) -> DataFrame:
    """Return ``url1``, ``url2`` and ``cnt`` for page pairs co-cited by at least ``min_count`` distinct pages."""
    if min_count < 1:
        raise ValueError(
            f"a pair needs at least one common source, but min_count is {min_count}"
        )
    links = edges(links)
    pages = checkpoint(degrees(links))
    top_sources = pages.orderBy(F.desc("out_degree"), "url").take(
        min(min_count - 1, _FLAG_BITS) + 1
    )
    hub_urls = [page.url for page in top_sources[:-1]]
    max_list_size = max(top_sources[-1].out_degree, 1) if top_sources else 1
    targets = pages.filter(F.col("in_degree") >= min_count)
    url_lookup = Lookup.of(
        _encode_targets(links, targets, hub_urls, gathered_partners // max_list_size)
    )

    encode_url = build_id_encoder(pages, "url")
    encoded = links.filter(~F.col("src").isin(hub_urls)).select(
        encode_url(F.col("src")), encode_url(F.col("dst"))
    )
    codes = url_lookup.rows.select(
        encode_url(F.col("url")).alias("target"), F.col("code").alias("code1")
    )
    citations = (
        lookup_join(encoded.toDF("source", "target"), codes, ["target"])
        .drop("target")
        .distinct()
    )
    adjacency = partner_lists(citations, "source", "code1")

    pairs = checkpoint(
        _count_low_degree_pairs(adjacency, min_count).unionByName(
            _count_high_degree_pairs(adjacency, min_count)
        )
    )
    for side in "12":
        pairs = url_lookup.renamed(f"code{side}", f"url{side}").join_to(
            pairs, [f"code{side}"]
        )
    return pairs.select(
        F.least("url1", "url2").alias("url1"),
        F.greatest("url1", "url2").alias("url2"),
        "cnt",
    )

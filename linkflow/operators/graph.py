"""Link-graph operators over the two graph shapes.

* pages: ``(page_id BIGINT, destinations ARRAY<BIGINT>)``, one row per page, links in page order.
* edges: ``(src BIGINT, dst BIGINT, ...)``, one row per link, a bag.

Repeated links and self-links always count; nothing here turns a list into a set.
Per-key counts are computed in two levels (first per (dst, src), then per dst) so that a page
that receives a large share of all links is pre-aggregated on the map side instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.crawl import empty_links


def out_degree(pages: DataFrame) -> DataFrame:
    """(page_id, out_degree): list length with repeats and self-links; 0 for an empty or null list."""
    return pages.select("page_id", F.coalesce(F.size("destinations"), F.lit(0)).alias("out_degree"))


def edge_list(pages: DataFrame) -> DataFrame:
    """(src, position, dst): one row per list element, position 0-based as stored."""
    return pages.select(F.col("page_id").alias("src"),
                        F.posexplode("destinations").alias("position", "dst"))


def build_adjacency(edges: DataFrame) -> DataFrame:
    """(page_id, destinations) for every id occurring as src or dst of ``edges``.

    ``destinations`` holds the dst of every link from the page, sorted ascending, a target repeated
    once per link, and is empty for a page without links.
    """
    lists = edges.groupBy(F.col("src").alias("page_id")).agg(
        F.sort_array(F.collect_list("dst")).alias("destinations"))
    ids = edges.select(F.col("src").alias("page_id")).unionByName(
        edges.select(F.col("dst").alias("page_id"))).distinct()
    return ids.join(lists, "page_id", "left").select(
        "page_id", F.coalesce("destinations", empty_links()).alias("destinations"))


def join_ranks(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner equi-join of pages and rank rows on page_id; repeated rank rows multiply."""
    return pages.join(ranks, "page_id", "inner").select("page_id", "destinations", "rank")


def rank_contributions(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """(src, position, dst, contribution): rank / out-degree sent along every link.

    The division happens after the explode, so a page without links sends nothing and nothing is
    divided by zero.
    """
    joined = pages.join(ranks, "page_id", "inner")
    exploded = joined.select(
        F.col("page_id").alias("src"),
        F.posexplode("destinations").alias("position", "dst"),
        F.size("destinations").alias("_d"),
        "rank",
    )
    return exploded.select("src", "position", "dst",
                           (F.col("rank") / F.col("_d")).alias("contribution"))


def contribution_sums(contributions: DataFrame) -> DataFrame:
    """(page_id, total): sum of contributions per receiving page (partial, then final aggregate)."""
    return contributions.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("contribution").alias("total"))


def damp_ranks(df: DataFrame, value: str = "rank", damping: float = 0.85, base: float = 0.15) -> DataFrame:
    """(page_id, rank = base + damping * value) for rows with a non-null value.

    ``base`` and ``damping`` stay separate arguments: 1 - 0.85 is not 0.15 in doubles.
    """
    return df.where(F.col(value).isNotNull()).select(
        "page_id", (F.lit(base) + F.lit(damping) * F.col(value)).alias("rank"))


def in_degree(links: DataFrame) -> DataFrame:
    """(page_id, in_links, sources): links into each dst and distinct pages linking to it."""
    pairs = links.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("_n").alias("in_links"), F.count(F.lit(1)).alias("sources"))


def degree_distribution(pages: DataFrame) -> DataFrame:
    """(out_degree, pages): number of pages with each out-degree."""
    return out_degree(pages).groupBy("out_degree").agg(F.count(F.lit(1)).alias("pages"))


def dangling_pages(latest_raw: DataFrame) -> DataFrame:
    """Pages whose chosen crawl row has a null or empty list; has_list tells empty (true) from null."""
    return latest_raw.where(
        F.col("destinations").isNull() | (F.size("destinations") == 0)
    ).select("page_id", "status", F.col("destinations").isNotNull().alias("has_list"))


def unknown_targets(pages: DataFrame, known_ids: DataFrame) -> DataFrame:
    """(page_id, links, sources) for list targets that are not in ``known_ids`` (column page_id).

    Links are first counted per target in two aggregation levels, so the membership test joins
    one row per target: a target that receives a large share of all links never meets the id
    table as one huge key.
    """
    per_target = in_degree(edge_list(pages)).withColumnRenamed("in_links", "links")
    known = known_ids.select("page_id").distinct()
    return per_target.join(known, "page_id", "left_anti").select("page_id", "links", "sources")


def link_quality(pages: DataFrame) -> DataFrame:
    """Per page with links: out_degree, distinct_targets, self_links, repeats (= out - distinct)."""
    d = F.col("destinations")
    return pages.where(F.size(d) > 0).select(
        "page_id",
        F.size(d).alias("out_degree"),
        F.size(F.array_distinct(d)).alias("distinct_targets"),
        F.size(F.filter(d, lambda x: x == F.col("page_id"))).alias("self_links"),
    ).select("page_id", "out_degree", "distinct_targets", "self_links",
             (F.col("out_degree") - F.col("distinct_targets")).alias("repeats"))


def broken_links(pages: DataFrame) -> DataFrame:
    """(src, dst, links, dst_status, dst_url): links of ``pages`` to pages with a status of 400 or more.

    Links meet the few broken pages first; only what is left is counted per (src, dst)."""
    broken = pages.where(F.col("status") >= 400).select(
        F.col("page_id").alias("dst"), F.col("status").alias("dst_status"), F.col("url").alias("dst_url"))
    links = pages.select(F.col("page_id").alias("src"), F.explode("destinations").alias("dst")).join(broken, "dst")
    return links.groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("int").alias("links"), F.any_value("dst_status").alias("dst_status"),
        F.any_value("dst_url").alias("dst_url"))

"""Reports per web host: host ranking, rank shares and crawl outcomes.

A crawl belongs to the host in its URL. Every report aggregates before it shuffles, so a host that
holds most pages costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions.urls import url_host
from linkflow.operators import crawl, pagerank
from linkflow.plans.graph_reports import HOST_OF_URL_SQL, links_between_hosts
from linkflow.plans.ranking import CURRENT_PAGES_CTE, SPARSE_FIVE_STEPS_CTE, STEPS, crawl_graph, crawl_pagerank, sparse_steps_sql
from linkflow.runtime import checkpoint, fresh_dir
from linkflow.sources.tables import read_web_pages


def rank_counted_links(links: DataFrame, ranks: DataFrame, steps: int = STEPS) -> DataFrame:
    """(page_id, rank) after ``steps`` sparse steps over counted links (page_id, dst, links) from the
    start ranks (page_id, rank). Ids may be numbers or names."""
    weights = checkpoint(pagerank.link_weights(links))
    return pagerank.iterate(links.sparkSession, lambda r: pagerank.weighted_step(weights, r), ranks, steps,
                            fresh_dir(links.sparkSession, "counted-links"))


def host_pagerank_job(spark: SparkSession, data_dir: str, steps: int = STEPS) -> DataFrame:
    """(host, rank): sparse PageRank from rank 1.0 on the links between the hosts of crawled pages.

    Repeated links and links within a host count; links to pages that were never crawled do not."""
    current = crawl_graph(spark, data_dir)
    links = links_between_hosts(current).where(F.col("dst_host").isNotNull()).select(
        F.col("src_host").alias("page_id"), F.col("dst_host").alias("dst"), "links")
    start = current.select(url_host("url").alias("page_id")).distinct().select("page_id", F.lit(1.0).alias("rank"))
    return rank_counted_links(links, start, steps).withColumnRenamed("page_id", "host")


def host_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, crawled_pages, ranked_pages, rank_share) after five sparse steps over the latest crawl.

    Ranked ids that were never crawled have no host, but count in the total that shares refer to."""
    ranks = crawl_pagerank(spark, data_dir, STEPS)
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    pages = crawl_graph(spark, data_dir).select("page_id", url_host("url").alias("host")).join(ranks, "page_id", "left")
    return pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("crawled_pages"), F.count("rank").alias("ranked_pages"),
        (F.coalesce(F.sum("rank"), F.lit(0.0)) / F.lit(total)).alias("rank_share"))


def crawl_status_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, status, crawls, missing_list_share): each host's crawls by HTTP status, recrawls included.

    The share tells how many of the host's successful fetches have no link list; an empty list is one."""
    crawls = crawl.distinct_crawls(read_web_pages(spark, data_dir).select(
        "page_id", "crawled_at", "status", url_host("url").alias("host"), F.col("destinations").isNull().alias("_missing")))
    counts = crawls.groupBy("host", "status").agg(F.count(F.lit(1)).alias("crawls"), F.count_if("_missing").alias("_missing"))
    host = Window.partitionBy("host")  # one row per status by now
    fetched = lambda column: F.sum(F.when(F.col("status") == 200, F.col(column))).over(host)
    return counts.select("host", "status", "crawls", (fetched("_missing") / fetched("crawls")).alias("missing_list_share"))


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the reports return.

HOST_PAGERANK_SQL = f"""WITH {CURRENT_PAGES_CTE},
h AS (SELECT page_id, {HOST_OF_URL_SQL.format(u="url")} AS host FROM g),
p AS (SELECT page_id, unnest(destinations) AS dst FROM g),
l AS (SELECT a.host AS src, b.host AS dst FROM p JOIN h a ON a.page_id = p.page_id JOIN h b ON b.page_id = p.dst),
e AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS d FROM l),
r0 AS (SELECT DISTINCT host AS page_id, 1.0::DOUBLE AS rank FROM h){sparse_steps_sql(1, 5)}
SELECT page_id AS host, rank FROM r5"""

HOST_RANK_SHARE_SQL = SPARSE_FIVE_STEPS_CTE + f"""
SELECT {HOST_OF_URL_SQL.format(u="g.url")} AS host, count(*) AS crawled_pages, count(r5.rank) AS ranked_pages,
       coalesce(sum(r5.rank) / (SELECT sum(rank) FROM r5), 0) AS rank_share
FROM g LEFT JOIN r5 ON r5.page_id = g.page_id GROUP BY 1"""

CRAWL_STATUS_BY_HOST_SQL = f"""WITH c AS (
  SELECT DISTINCT ON (page_id, crawled_at) {HOST_OF_URL_SQL.format(u="url")} AS host, status, destinations FROM web_pages),
m AS (SELECT host, avg(CAST(destinations IS NULL AS INTEGER)) AS share FROM c WHERE status = 200 GROUP BY host)
SELECT c.host, c.status, count(*) AS crawls, any_value(m.share) AS missing_list_share
FROM c LEFT JOIN m ON m.host IS NOT DISTINCT FROM c.host GROUP BY c.host, c.status"""

"""Reports over the current crawl graph and the link log, and the single ranking building blocks.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.urls import url_host
from linkflow.operators import crawl, graph, sketches
from linkflow.plans.ranking import (CURRENT_PAGES_CTE, DISTINCT_LINKS_CTE, START_RANKS_CTE, STEPS,
                                    crawl_graph, crawl_pagerank, start_ranks)
from linkflow.sources.tables import read_page_links, read_page_ranks, read_web_pages


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-links of each current page, repeats and self-links included."""
    return graph.out_degree(crawl_graph(spark, data_dir))


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link of the current pages: src, position, dst."""
    return graph.edge_list(crawl_graph(spark, data_dir))


def join_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages paired with every start-rank row of the same page (inner join)."""
    return graph.join_ranks(crawl.link_graph(crawl_graph(spark, data_dir)), read_page_ranks(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its validated start rank that each current page sends along each link."""
    return graph.rank_contributions(crawl.link_graph(crawl_graph(spark, data_dir)), start_ranks(spark, data_dir))


def contribution_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the shares each receiving page gets in the first step, before damping."""
    return graph.contribution_sums(rank_contributions(spark, data_dir))


def damp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.15 + 0.85 * rank for every start-rank row with a rank."""
    return graph.damp_ranks(read_page_ranks(spark, data_dir))


def build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted link list per id of the distinct link rows."""
    return graph.build_adjacency(crawl.distinct_links(read_page_links(spark, data_dir)))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links into each page and distinct pages linking to it, over the distinct link rows."""
    return graph.in_degree(crawl.distinct_links(read_page_links(spark, data_dir)))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current pages with each out-degree."""
    return graph.degree_distribution(crawl_graph(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages without out-links, telling a null list from an empty one."""
    web = read_web_pages(spark, data_dir)
    latest = crawl.latest_per_key(web, ["page_id"], [F.col("crawled_at").desc()])
    return graph.dangling_pages(latest)


def unknown_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets of the current pages that were never crawled."""
    web = read_web_pages(spark, data_dir)
    return graph.unknown_targets(crawl.current_pages(web), web.select("page_id"))


def link_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current page with links: self-links and repeated targets a set-based tool would drop."""
    return graph.link_quality(crawl_graph(spark, data_dir))


def approx_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct targets of each linking page."""
    links = read_page_links(spark, data_dir)
    return sketches.distinct_per_key(links.withColumnRenamed("src", "page_id"), "page_id", "dst", "targets_est")


def approx_distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct targets and sources of the whole link log."""
    return sketches.distinct_estimates(read_page_links(spark, data_dir),
                                       {"targets_est": "dst", "sources_est": "src"})


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of in-links per linked page."""
    links = crawl.distinct_links(read_page_links(spark, data_dir))
    degrees = links.groupBy("dst").agg(F.count(F.lit(1)).alias("in_links"))
    return sketches.quantiles(degrees, "in_links", [0.5, 0.9, 0.99, 0.999]).select(
        "q", F.col("value").cast("bigint").alias("value"))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that receive at least 0.5% of all distinct link rows."""
    return sketches.heavy_targets(read_page_links(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.01, 0.25, 0.5, 0.75 and 0.99 of the ranks after five sparse steps."""
    return sketches.quantiles(crawl_pagerank(spark, data_dir, STEPS), "rank", [0.01, 0.25, 0.5, 0.75, 0.99])


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on current pages whose target failed in its latest crawl, to be mended."""
    return graph.broken_links(crawl_graph(spark, data_dir))


def crawl_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that each recrawl of a page gained or lost since the crawl before."""
    return crawl.link_changes(read_web_pages(spark, data_dir))


def links_between_hosts(current: DataFrame) -> DataFrame:
    """(src_host, dst_host, links): links between web hosts of the current crawl.

    The linking page's host is attached before its list is exploded, so no join is needed on the
    source side. Links are pre-aggregated to (src_host, dst) before the one join that maps targets
    to hosts, so a page that receives a large share of all links brings at most one row per
    linking host to that join. Targets that are not current pages have a null dst_host.
    """
    per_target = current.select(url_host("url").alias("src_host"), F.explode("destinations").alias("dst")) \
        .groupBy("src_host", "dst").agg(F.count(F.lit(1)).alias("_n"))
    hosts = current.select(F.col("page_id").alias("dst"), url_host("url").alias("dst_host"))
    return per_target.join(hosts, "dst", "left").groupBy("src_host", "dst_host").agg(
        F.sum("_n").alias("links"))


def host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_host, dst_host, links) of the latest crawl."""
    return links_between_hosts(crawl_graph(spark, data_dir))


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the reports
# return; tests compare the reports with it.

OUT_DEGREE_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT page_id, CAST(len(destinations) AS INTEGER) AS out_degree FROM g"""

EDGE_LIST_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT src, CAST(pos - 1 AS INTEGER) AS position, dst FROM (
  SELECT page_id AS src, unnest(destinations) AS dst, unnest(range(1, len(destinations) + 1)) AS pos FROM g)"""

JOIN_RANKS_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT g.page_id, g.destinations, r.rank FROM g JOIN page_ranks r ON r.page_id = g.page_id"""

RANK_CONTRIBUTIONS_SQL = f"""WITH {CURRENT_PAGES_CTE},
{START_RANKS_CTE}
SELECT src, CAST(pos - 1 AS INTEGER) AS position, dst, rank / d AS contribution FROM (
  SELECT g.page_id AS src, unnest(g.destinations) AS dst, unnest(range(1, len(g.destinations) + 1)) AS pos,
         len(g.destinations) AS d, r0.rank
  FROM g JOIN r0 ON r0.page_id = g.page_id)"""

CONTRIBUTION_SUMS_SQL = f"""SELECT dst AS page_id, sum(contribution) AS total
FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst"""

DAMPED_START_RANKS_SQL = """SELECT page_id, 0.15::DOUBLE + 0.85::DOUBLE * rank AS rank
FROM page_ranks WHERE rank IS NOT NULL"""

ADJACENCY_OF_LINK_LOG_SQL = f"""WITH {DISTINCT_LINKS_CTE},
v AS (SELECT src AS page_id FROM l UNION SELECT dst FROM l),
a AS (SELECT src AS page_id, list_sort(list(dst)) AS destinations FROM l GROUP BY src)
SELECT v.page_id, coalesce(a.destinations, []::BIGINT[]) AS destinations
FROM v LEFT JOIN a ON a.page_id = v.page_id"""

IN_DEGREE_SQL = f"""WITH {DISTINCT_LINKS_CTE}
SELECT dst AS page_id, count(*) AS in_links, count(DISTINCT src) AS sources FROM l GROUP BY dst"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT CAST(len(destinations) AS INTEGER) AS out_degree, count(*) AS pages FROM g GROUP BY 1"""

DANGLING_PAGES_SQL = """SELECT page_id, status, destinations IS NOT NULL AS has_list
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY crawled_at DESC) AS rn FROM web_pages)
WHERE rn = 1 AND (destinations IS NULL OR len(destinations) = 0)"""

UNKNOWN_TARGETS_SQL = f"""WITH {CURRENT_PAGES_CTE},
e AS (SELECT page_id AS src, unnest(destinations) AS dst FROM g)
SELECT dst AS page_id, count(*) AS links, count(DISTINCT src) AS sources FROM e
WHERE NOT EXISTS (SELECT 1 FROM web_pages w WHERE w.page_id = e.dst) GROUP BY dst"""

LINK_QUALITY_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT page_id, CAST(len(destinations) AS INTEGER) AS out_degree,
       CAST(len(list_distinct(destinations)) AS INTEGER) AS distinct_targets,
       CAST(len(list_filter(destinations, lambda x: x = page_id)) AS INTEGER) AS self_links,
       CAST(len(destinations) - len(list_distinct(destinations)) AS INTEGER) AS repeats
FROM g WHERE len(destinations) > 0"""

BROKEN_LINKS_SQL = f"""WITH {CURRENT_PAGES_CTE},
e AS (SELECT page_id AS src, unnest(destinations) AS dst FROM g)
SELECT e.src, e.dst, CAST(count(*) AS INTEGER) AS links, g.status AS dst_status, g.url AS dst_url
FROM e JOIN g ON g.page_id = e.dst WHERE g.status >= 400 GROUP BY ALL"""

CRAWL_LINK_CHANGES_SQL = """WITH c AS (
  SELECT *, lag(crawled_at) OVER (PARTITION BY page_id ORDER BY crawled_at) AS before_at
  FROM (SELECT DISTINCT ON (page_id, crawled_at) page_id, crawled_at, destinations FROM web_pages)),
e AS (SELECT page_id, crawled_at, before_at, unnest(destinations) AS dst FROM c),
n AS (SELECT page_id, crawled_at, dst, count(*) AS n FROM e GROUP BY ALL),
d AS (SELECT c.page_id, c.crawled_at, n.dst, 0 AS old, n.n AS new FROM c JOIN n USING (page_id, crawled_at) WHERE before_at IS NOT NULL
      UNION ALL
      SELECT c.page_id, c.crawled_at, n.dst, n.n, 0 FROM c JOIN n ON n.page_id = c.page_id AND n.crawled_at = c.before_at)
SELECT page_id, crawled_at, dst, CAST(sum(old) AS INTEGER) AS links_before, CAST(sum(new) AS INTEGER) AS links_after
FROM d GROUP BY ALL HAVING sum(old) <> sum(new)"""

HOST_OF_URL_SQL = r"""lower(regexp_replace(split_part(
         CASE WHEN strpos({u}, '://') > 0 THEN substr({u}, strpos({u}, '://') + 3) ELSE {u} END,
         '/', 1), '^\s+|\s+$', '', 'g'))"""

LINKS_BETWEEN_HOSTS_SQL = f"""WITH {CURRENT_PAGES_CTE},
e AS (SELECT {HOST_OF_URL_SQL.format(u="g.url")} AS src_host, unnest(g.destinations) AS dst FROM g),
h AS (SELECT page_id, {HOST_OF_URL_SQL.format(u="url")} AS dst_host FROM g)
SELECT e.src_host, h.dst_host, count(*) AS links FROM e LEFT JOIN h ON h.page_id = e.dst GROUP BY 1, 2"""

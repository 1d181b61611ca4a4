"""Jobs that put the link graph and its ranks to use: a search index over anchor texts, the crawler's next
fetch queue, related pages, click depth within a site and groups of pages that exchange links.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole tables. Jobs that write a
table write it to ``output_path``, by default a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.urls import is_front_page, url_host
from linkflow.operators import crawl
from linkflow.operators.click_depth import click_depths
from linkflow.operators.components import component_roots
from linkflow.operators.positions import top_per_key, with_position
from linkflow.operators.similar_pages import related_pages
from linkflow.plans.graph_reports import HOST_OF_URL_SQL
from linkflow.plans.ranking import (CURRENT_PAGES_CTE, LINK_LOG_SPARSE_PAGERANK_SQL, SPARSE_FIVE_STEPS_CTE, crawl_graph,
                                    crawl_pagerank, link_log_pagerank)
from linkflow.plans.tables import written_table
from linkflow.runtime import checkpoint, fresh_dir
from linkflow.sources.tables import read_page_links, read_web_pages

#: Runs of characters with the Unicode property White_Space.
WHITE_SPACE = r"\p{IsWhite_Space}+"


def anchor_index(links: DataFrame, ranks: DataFrame, pages_per_word: int = 10) -> DataFrame:
    """(word, position, page_id, rank, links): for every anchor word, the best-ranked pages that links with
    this word lead to, and how many such links each has.

    ``links`` (dst, anchor) holds a row per link. Words are lower-cased and count once per link. Links are
    summed per word and page before they meet the ranks."""
    words = F.array_distinct(F.split(F.lower("anchor"), WHITE_SPACE))
    uses = links.select(F.col("dst").alias("page_id"), F.explode(words).alias("word")).where("word != ''")
    counts = uses.groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("links"))
    top = top_per_key(counts.join(ranks, "page_id"), "word", [F.col("rank").desc(), F.col("page_id")], pages_per_word)
    return top.select("word", "position", "page_id", "rank", "links")


def anchor_search_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the search index of the link log's anchor words, ten pages a word, ranked by the link log itself."""
    links = crawl.distinct_links(read_page_links(spark, data_dir).where("anchor IS NOT NULL"))
    return written_table(anchor_index(links, link_log_pagerank(spark, data_dir)), output_path or fresh_dir(spark, "anchor-index"))


def fetch_queue(web_pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """(position, page_id, url, reason, rank): what to fetch next, the highest rank first.

    ``new`` ids are linked from a current page but were never crawled; ``failed`` pages last answered with
    an error (400 or higher); ``missing_links`` pages last answered 200 but have no link list. Ids without a
    rank come last."""
    latest = crawl.latest_per_key(web_pages, ["page_id"], [F.col("crawled_at").desc()])
    reason = F.when(F.col("status") >= 400, "failed").when((F.col("status") == 200) & F.col("destinations").isNull(), "missing_links")
    again = latest.select("page_id", "url", reason.alias("reason")).where("reason IS NOT NULL")
    linked = latest.select(F.explode("destinations").alias("page_id")).where("page_id IS NOT NULL").distinct()
    new = linked.join(web_pages.select("page_id"), "page_id", "left_anti").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit("new").alias("reason"))
    queue = again.unionByName(new).join(ranks, "page_id", "left")
    placed = with_position(queue, [F.col("rank").desc_nulls_last(), F.col("page_id").asc()])
    return placed.select((F.col("position") + 1).alias("position"), "page_id", "url", "reason", "rank")


def crawl_queue_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the crawler's next fetch queue, ordered by the ranks of the latest crawl."""
    queue = fetch_queue(read_web_pages(spark, data_dir), crawl_pagerank(spark, data_dir))
    return written_table(queue, output_path or fresh_dir(spark, "crawl-queue"))


def related_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current page the five pages most like it, judged by which pages link to both."""
    return related_pages(crawl.link_graph(crawl_graph(spark, data_dir)))


def site_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, host, depth): clicks from the front page of its own host to every current page."""
    return click_depths(crawl_graph(spark, data_dir).select(
        "page_id", url_host("url").alias("host"), is_front_page("url").alias("is_front"), "destinations"))


def exchange_groups(pages: DataFrame) -> DataFrame:
    """(page_id, group_id, partners, group_pages) for every page that links to another page and is linked back.

    A group holds all pages that a chain of such partners connects; its id is its smallest page_id. A pair of
    partners shows by its two directions, so no list is searched and no link meets the page table."""
    a, b = F.col("page_id"), F.col("dst")
    links = pages.select("page_id", F.explode(F.array_distinct("destinations")).alias("dst")).where("page_id != dst")
    pairs = checkpoint(links.groupBy(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).agg(
        F.count(F.lit(1)).alias("directions")).where("directions = 2").select("low", "high"))
    partners = pairs.select(F.explode(F.array("low", "high")).alias("page_id")).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("partners"))
    roots = component_roots(pairs, "low", "high")
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("group_pages"))
    return partners.join(roots.withColumnRenamed("node", "page_id"), "page_id").join(sizes, "root").select(
        "page_id", F.col("root").alias("group_id"), "partners", "group_pages")


def link_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of current pages that link to each other both ways."""
    return exchange_groups(crawl.link_graph(crawl_graph(spark, data_dir)))


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the jobs return.

ANCHOR_INDEX_SQL = rf"""WITH ranks AS ({LINK_LOG_SPARSE_PAGERANK_SQL}),
u AS (SELECT dst, unnest(list_distinct(regexp_split_to_array(lower(anchor), '[\s\x0B\x{{85}}\p{{Z}}]+'))) AS word
      FROM (SELECT DISTINCT src, dst, found_at, anchor FROM page_links)),
c AS (SELECT word, dst AS page_id, count(*) AS links FROM u WHERE word <> '' GROUP BY 1, 2)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY rank DESC, page_id) AS INTEGER) AS position, page_id, rank, links
FROM c JOIN ranks USING (page_id) QUALIFY position <= 10"""

FETCH_QUEUE_SQL = SPARSE_FIVE_STEPS_CTE + """,
raw AS (SELECT DISTINCT ON (page_id) page_id, url, status, destinations FROM web_pages ORDER BY page_id, crawled_at DESC),
q AS (SELECT page_id, url, CASE WHEN status >= 400 THEN 'failed' ELSE 'missing_links' END AS reason
      FROM raw WHERE status >= 400 OR (status = 200 AND destinations IS NULL)
      UNION ALL
      SELECT DISTINCT dst, NULL, 'new' FROM e WHERE dst IS NOT NULL AND dst NOT IN (SELECT page_id FROM web_pages))
SELECT row_number() OVER (ORDER BY r5.rank DESC NULLS LAST, q.page_id) AS position, q.page_id, q.url, q.reason, r5.rank
FROM q LEFT JOIN r5 ON r5.page_id = q.page_id"""

RELATED_PAGES_SQL = f"""WITH {CURRENT_PAGES_CTE},
e AS (SELECT DISTINCT page_id AS src, dst FROM (SELECT page_id, unnest(destinations) AS dst FROM g)
      WHERE dst IN (SELECT page_id FROM g)),
n AS (SELECT dst, count(*) AS n FROM e GROUP BY dst),
p AS (SELECT a.dst AS x, b.dst AS y, count(*) AS shared FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
s AS (SELECT x, y, shared, shared / (nx.n + ny.n - shared) AS similarity FROM p JOIN n nx ON nx.dst = x JOIN n ny ON ny.dst = y)
SELECT x AS page_id, CAST(row_number() OVER (PARTITION BY x ORDER BY similarity DESC, y) AS INTEGER) AS position,
       y AS related_id, shared AS shared_sources, similarity FROM s QUALIFY position <= 5"""

CLICK_DEPTH_SQL = rf"""WITH RECURSIVE {CURRENT_PAGES_CTE},
h AS (SELECT page_id, {HOST_OF_URL_SQL.format(u="url")} AS host,
             regexp_matches(regexp_replace(url, '^\s+|\s+$', '', 'g'), '^([^/]*://)?[^/]*/?$') AS front FROM g),
e AS (SELECT DISTINCT l.page_id AS src, l.dst FROM (SELECT page_id, unnest(destinations) AS dst FROM g) l
      JOIN h a ON a.page_id = l.page_id JOIN h b ON b.page_id = l.dst WHERE a.host = b.host),
d(page_id, depth) USING KEY (page_id) AS (
  SELECT page_id, 0 FROM h WHERE front
  UNION
  SELECT e.dst, min(d.depth) + 1 FROM d JOIN e ON e.src = d.page_id
  WHERE e.dst NOT IN (SELECT page_id FROM recurring.d) GROUP BY e.dst)
SELECT h.page_id, h.host, d.depth FROM h LEFT JOIN d ON d.page_id = h.page_id"""

EXCHANGE_GROUPS_SQL = f"""WITH RECURSIVE {CURRENT_PAGES_CTE},
e AS (SELECT DISTINCT page_id AS src, dst FROM (SELECT page_id, unnest(destinations) AS dst FROM g) WHERE page_id <> dst),
p AS (SELECT a.src, a.dst FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src),
r(page_id, member) AS (SELECT src, src FROM p UNION SELECT r.page_id, p.dst FROM r JOIN p ON p.src = r.member),
c AS (SELECT page_id, min(member) AS group_id, count(*) AS group_pages FROM r GROUP BY page_id)
SELECT c.page_id, c.group_id, (SELECT count(*) FROM p WHERE p.src = c.page_id) AS partners, c.group_pages FROM c"""

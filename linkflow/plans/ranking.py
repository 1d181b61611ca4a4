"""Ranking jobs over the crawl tables.

Each job function takes ``(spark, data_dir)`` where ``data_dir`` holds one ``{table}.parquet``
per table, runs on the whole tables, writes its steps under the shared checkpoint folder and
returns the result as a DataFrame read back from the written table. Pass ``output_path`` to also
write the result table to a location of your own.

The crawl graph G is the latest crawl of each page (null link lists read as empty); the start
ranks R0 are the page_ranks rows whose page_id occurs exactly once and whose rank is not null.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.urls import url_host
from linkflow.operators import crawl, pagerank, rank_blocks, reconcile
from linkflow.runtime import fresh_dir, input_fingerprint, job_dir, shuffle_partitions, write_table
from linkflow.sources.tables import (read_page_links, read_page_ranks, read_rank_snapshots,
                                     read_web_pages)

STEPS = 5
#: A page's change is sent once it exceeds this part of the tolerance.
HELD_BACK = 0.1


def crawl_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages (latest crawl per page) of the crawl table."""
    return crawl.current_pages(read_web_pages(spark, data_dir))


def persisted_graph(current: DataFrame) -> DataFrame:
    """(page_id, destinations) hash-partitioned on page_id and persisted for repeated steps.

    With the partition count equal to ``spark.sql.shuffle.partitions`` the ranks produced by each
    step are already partitioned the same way, so steps add no shuffle of the graph.
    """
    spark = current.sparkSession
    pages = crawl.link_graph(current).repartition(shuffle_partitions(spark), "page_id")
    return pages.persist(StorageLevel.MEMORY_AND_DISK)


def start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated start ranks R0."""
    return crawl.validated_ranks(read_page_ranks(spark, data_dir))


def _finish(result: DataFrame, output_path: str | None) -> DataFrame:
    if output_path:
        write_table(result, output_path)
    return result


def _run_dir(spark: SparkSession, job: str, params: str, *inputs: DataFrame) -> str:
    return job_dir(spark, job, f"{params}-{input_fingerprint(spark, *inputs)}")


def rank_pages(pages: DataFrame, ranks: DataFrame, steps: int = STEPS, dense: bool = False,
               run_dir: str | None = None) -> DataFrame:
    """(page_id, rank) after ``steps`` sparse or dense steps over any link lists (page_id, destinations)
    from any start ranks (page_id, rank). A run in the same ``run_dir`` resumes after its last step."""
    spark = pages.sparkSession
    graph = persisted_graph(pages)
    step = pagerank.dense_step if dense else pagerank.sparse_step
    try:
        return pagerank.iterate(spark, lambda r: step(graph, r), ranks, steps, run_dir or fresh_dir(spark, "pagerank"))
    finally:
        graph.unpersist()


def crawl_pagerank(spark: SparkSession, data_dir: str, steps: int = STEPS, dense: bool = False,
                   job: str = "crawl-pagerank") -> DataFrame:
    """Sparse (default) or dense PageRank over G from R0; resumes a stopped run of the same inputs."""
    web, raw_ranks = read_web_pages(spark, data_dir), read_page_ranks(spark, data_dir)
    run_dir = _run_dir(spark, job, f"{'dense' if dense else 'sparse'}{steps}", web, raw_ranks)
    return rank_pages(crawl.current_pages(web), crawl.validated_ranks(raw_ranks), steps, dense, run_dir)


def _set_aside_ranks(spark: SparkSession, data_dir: str, quarantine_path: str | None) -> None:
    """Write the start ranks that a run must not use, with their reason."""
    write_table(crawl.quarantined_ranks(read_page_ranks(spark, data_dir)),
                quarantine_path or fresh_dir(spark, "start-ranks-quarantine"))


def crawl_pagerank_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Five sparse PageRank steps over the latest crawl from the validated start ranks."""
    _set_aside_ranks(spark, data_dir, quarantine_path)
    return _finish(crawl_pagerank(spark, data_dir, STEPS, dense=False), output_path)


def crawl_pagerank_dense_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Five dense steps over the latest crawl; every crawled page keeps a row."""
    _set_aside_ranks(spark, data_dir, quarantine_path)
    return _finish(crawl_pagerank(spark, data_dir, STEPS, dense=True), output_path)


def top_pages(ranks: DataFrame, n: int = 10) -> DataFrame:
    """(position, page_id, rank): the ``n`` highest ranks, ties to the smaller page_id.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of n rows per
    partition, so no task sees more than its share of the ranks.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("page_id").asc()).limit(n)
    return reconcile.number_rows(top, [F.col("rank").desc(), F.col("page_id").asc()], "position"
                                 ).select("position", "page_id", "rank")


def top_pages_after_five_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages ranking highest after five sparse steps on the latest crawl."""
    return top_pages(crawl_pagerank(spark, data_dir, STEPS), 10)


def rank_mass_per_step(spark: SparkSession, data_dir: str, steps: int = STEPS) -> DataFrame:
    """(step, pages, rank_total) for steps 0..5 of the sparse run: how rank mass leaks away."""
    crawl_pagerank(spark, data_dir, steps)
    web, raw_ranks = read_web_pages(spark, data_dir), read_page_ranks(spark, data_dir)
    run_dir = _run_dir(spark, "crawl-pagerank", f"sparse{steps}", web, raw_ranks)
    tables = [crawl.validated_ranks(raw_ranks)] + [
        pagerank.read_ranks(spark, pagerank.step_path(run_dir, s)) for s in range(1, steps + 1)]
    rows = [t.agg(F.lit(s).alias("step"), F.count(F.lit(1)).alias("pages"),
                  F.sum("rank").alias("rank_total")) for s, t in enumerate(tables)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(F.col("step").cast("int"), "pages", "rank_total")


def sparse_dense_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranks (expected) against sparse ranks (actual) after five steps, page by page."""
    dense = crawl_pagerank(spark, data_dir, STEPS, dense=True)
    sparse = crawl_pagerank(spark, data_dir, STEPS, dense=False)
    return reconcile.compare_ranks(dense, sparse)


def pagerank_until_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-9,
                             max_steps: int = 200) -> DataFrame:
    """Dense steps until the largest rank change is below ``tolerance`` (at most ``max_steps``). Pages whose rank
    has settled send nothing, so late steps cost less than early ones."""
    web, raw_ranks = read_web_pages(spark, data_dir), read_page_ranks(spark, data_dir)
    run_dir = _run_dir(spark, "crawl-pagerank-converge", f"{tolerance}-{max_steps}", web, raw_ranks)
    pages = persisted_graph(crawl.current_pages(web))
    blocks = rank_blocks.block_count(pages)
    links = rank_blocks.block_links(pages, blocks)

    def step(state: DataFrame) -> DataFrame:
        if "unsent" in state.columns:
            return rank_blocks.block_step(links, state, tolerance * HELD_BACK)
        return rank_blocks.block_state(pagerank.dense_step_with_change(pages, state), blocks)

    try:
        ranks, steps = pagerank.iterate_until_stable(
            spark, step, crawl.validated_ranks(raw_ranks), tolerance, max_steps, run_dir)
    finally:
        links.unpersist()
        pages.unpersist()
    return rank_blocks.page_ranks(ranks).select("page_id", "rank", F.lit(steps).cast("int").alias("steps"))


def rank_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, pages, rank_total): ranks after five sparse steps rolled up to the URL host.

    Ranked ids that are not pages of G are left out. The host roll-up is a partial aggregate, so
    a host holding most pages is pre-summed on the map side.
    """
    ranks = crawl_pagerank(spark, data_dir, STEPS)
    hosts = crawl_graph(spark, data_dir).select("page_id", url_host("url").alias("host"))
    return ranks.join(hosts, "page_id").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total"))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse step over the current pages from the validated start ranks."""
    return pagerank.sparse_step(crawl.link_graph(crawl_graph(spark, data_dir)), start_ranks(spark, data_dir))


def pagerank_resume_from_snapshot(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Finish a stopped run: start from the newest run's ranks (no NaN) and run ``steps`` sparse steps."""
    web, snaps = read_web_pages(spark, data_dir), read_rank_snapshots(spark, data_dir)
    start = reconcile.last_run_ranks(snaps)
    run_dir = _run_dir(spark, "resume-from-snapshot", f"sparse{steps}", web, snaps)
    return rank_pages(crawl.current_pages(web), start, steps, run_dir=run_dir)


def link_log_pagerank(spark: SparkSession, data_dir: str, steps: int = STEPS) -> DataFrame:
    """Sparse PageRank straight from the link log (distinct rows, one link each), from rank 1.0.

    Only pages with links send rank, so the first step needs no start rank for the others."""
    raw = read_page_links(spark, data_dir)
    run_dir = _run_dir(spark, "link-log-pagerank", f"sparse{steps}", raw)
    links = crawl.distinct_links(raw)
    prepared = pagerank.prepare_edges(links, salt_cols=["src", "dst", "found_at", "anchor"])
    ids = prepared.blocks.select(F.col("src").alias("page_id"))
    if not steps:
        ids = ids.unionByName(prepared.blocks.select(F.explode("targets").alias("page_id")))
    start = ids.distinct().select("page_id", F.lit(1.0).alias("rank"))
    try:
        return pagerank.iterate(spark, lambda r: pagerank.edge_step(prepared, r), start, steps, run_dir)
    finally:
        prepared.unpersist()


def link_log_pagerank_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Five sparse steps from the link log without building link lists."""
    return _finish(link_log_pagerank(spark, data_dir, STEPS), output_path)


def pagerank_step_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse step from the distinct link rows and the validated start ranks."""
    links = crawl.distinct_links(read_page_links(spark, data_dir))
    prepared = pagerank.prepare_edges(links, salt_cols=["src", "dst", "found_at", "anchor"], persist=False)
    return pagerank.edge_step(prepared, start_ranks(spark, data_dir))


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the ranking
# queries return; tests compare the jobs with it.

CURRENT_PAGES_CTE = """g AS (
  SELECT page_id, url, crawled_at, status, coalesce(destinations, []::BIGINT[]) AS destinations
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY crawled_at DESC) AS rn FROM web_pages)
  WHERE rn = 1)"""

START_RANKS_CTE = """r0 AS (
  SELECT page_id, max(rank) AS rank FROM page_ranks
  GROUP BY page_id HAVING count(*) = 1 AND max(rank) IS NOT NULL)"""

LINKS_OF_CURRENT_PAGES_CTE = """e AS (SELECT page_id AS src, unnest(destinations) AS dst, len(destinations) AS d FROM g)"""


def sparse_steps_sql(first: int, last: int, name: str = "r", start: str = "r0") -> str:
    """CTEs {name}{first}..{name}{last}, each one sparse step from the one before ({start} first)."""
    def prev(s: int) -> str:
        return start if s == 1 else f"{name}{s - 1}"
    return "".join(
        f""",
{name}{s} AS (SELECT e.dst AS page_id, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / e.d) AS rank
  FROM e JOIN {prev(s)} r ON r.page_id = e.src GROUP BY e.dst)""" for s in range(first, last + 1))


def dense_steps_sql(first: int, last: int, name: str = "r", start: str = "r0") -> str:
    """CTEs {name}{first}..{name}{last}, each one dense step over g from the one before."""
    def prev(s: int) -> str:
        return start if s == 1 else f"{name}{s - 1}"
    return "".join(
        f""",
{name}{s} AS (SELECT g.page_id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0::DOUBLE) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS page_id, sum(r.rank / e.d) AS s
                    FROM e JOIN {prev(s)} r ON r.page_id = e.src GROUP BY e.dst) c
  ON c.page_id = g.page_id)""" for s in range(first, last + 1))


# DuckDB drops NaN rows when an isnan() predicate is pushed into its Parquet scan, so row filters
# on NaN test the text form of the value instead.
NOT_NAN_SQL = "CAST({} AS VARCHAR) NOT IN ('nan', '-nan')"

COMPARE_SQL_TEMPLATE = """SELECT coalesce(x.page_id, y.page_id) AS page_id, x.rank AS expected_rank, y.rank AS actual_rank,
  CASE WHEN x.page_id IS NOT NULL AND y.page_id IS NOT NULL THEN
         CASE WHEN NOT isnan(x.rank) AND NOT isnan(y.rank) AND abs(x.rank - y.rank) < 1e-9::DOUBLE
              THEN 'match' ELSE 'mismatch' END
       WHEN x.page_id IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS status
FROM {expected} x FULL OUTER JOIN {actual} y ON x.page_id = y.page_id"""

SPARSE_FIVE_STEPS_CTE = f"WITH {CURRENT_PAGES_CTE},\n{START_RANKS_CTE},\n{LINKS_OF_CURRENT_PAGES_CTE}{sparse_steps_sql(1, 5)}"

CRAWL_SPARSE_PAGERANK_SQL = SPARSE_FIVE_STEPS_CTE + "\nSELECT page_id, rank FROM r5"

CRAWL_DENSE_PAGERANK_SQL = (f"WITH {CURRENT_PAGES_CTE},\n{START_RANKS_CTE},\n{LINKS_OF_CURRENT_PAGES_CTE}"
                            f"{dense_steps_sql(1, 5)}\nSELECT page_id, rank FROM r5")

TOP_TEN_AFTER_FIVE_SPARSE_STEPS_SQL = SPARSE_FIVE_STEPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page_id) AS INTEGER) AS position, page_id, rank
FROM r5 ORDER BY rank DESC, page_id LIMIT 10"""

RANK_MASS_PER_SPARSE_STEP_SQL = SPARSE_FIVE_STEPS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({s} AS INTEGER) AS step, count(*) AS pages, sum(rank) AS rank_total FROM r{s}"
    for s in range(6))

SPARSE_AGAINST_DENSE_SQL = (
    f"WITH {CURRENT_PAGES_CTE},\n{START_RANKS_CTE},\n{LINKS_OF_CURRENT_PAGES_CTE}"
    + sparse_steps_sql(1, 5, "s") + dense_steps_sql(1, 5, "d")
    + "\n" + COMPARE_SQL_TEMPLATE.format(expected="d5", actual="s5"))

RANK_BY_HOST_SQL = SPARSE_FIVE_STEPS_CTE + r"""
SELECT lower(regexp_replace(split_part(
         CASE WHEN strpos(g.url, '://') > 0 THEN substr(g.url, strpos(g.url, '://') + 3) ELSE g.url END,
         '/', 1), '^\s+|\s+$', '', 'g')) AS host,
       count(*) AS pages, sum(r5.rank) AS rank_total
FROM r5 JOIN g ON g.page_id = r5.page_id GROUP BY 1"""

ONE_SPARSE_STEP_SQL = (f"WITH {CURRENT_PAGES_CTE},\n{START_RANKS_CTE},\n{LINKS_OF_CURRENT_PAGES_CTE}"
                       f"{sparse_steps_sql(1, 1)}\nSELECT page_id, rank FROM r1")

RESUME_FROM_LAST_RUN_SQL = (
    f"WITH {CURRENT_PAGES_CTE},\n"
    "r0 AS (SELECT DISTINCT ON (page_id) page_id, rank FROM rank_snapshots\n"
    "  WHERE run_id = (SELECT max(run_id) FROM rank_snapshots) AND CAST(rank AS VARCHAR) NOT IN ('nan', '-nan')),\n"
    f"{LINKS_OF_CURRENT_PAGES_CTE}{sparse_steps_sql(1, 3)}\nSELECT page_id, rank FROM r3")

DISTINCT_LINKS_CTE = "l AS (SELECT DISTINCT src, dst, found_at, anchor FROM page_links)"

LINK_LOG_EDGES_CTE = "e AS (SELECT l.src, l.dst, count(*) OVER (PARTITION BY l.src) AS d FROM l)"

LINK_LOG_SPARSE_PAGERANK_SQL = (
    f"WITH {DISTINCT_LINKS_CTE},\n{LINK_LOG_EDGES_CTE},\n"
    "r0 AS (SELECT src AS page_id, 1.0::DOUBLE AS rank FROM l UNION SELECT dst, 1.0::DOUBLE FROM l)"
    f"{sparse_steps_sql(1, 5)}\nSELECT page_id, rank FROM r5")

ONE_LINK_LOG_STEP_SQL = (
    f"WITH {DISTINCT_LINKS_CTE},\n{LINK_LOG_EDGES_CTE},\n{START_RANKS_CTE}"
    f"{sparse_steps_sql(1, 1)}\nSELECT page_id, rank FROM r1")

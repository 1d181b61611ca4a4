"""Loading, validating and upserting the crawl tables, and auditing ranking runs.

Load jobs read with declared schemas, drop re-delivered copies and write their table to
``output_path``, by default a new folder under the session's checkpoint folder; the returned DataFrame
reads that table. Upserts are expressed as
"newest row per key over the current table plus the new rows", which is idempotent: merging the
same rows twice, or older rows, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators import crawl, reconcile
from linkflow.plans.ranking import COMPARE_SQL_TEMPLATE, CURRENT_PAGES_CTE, NOT_NAN_SQL, START_RANKS_CTE
from linkflow.runtime import fresh_dir, table_dir, write_table
from linkflow.sources.tables import (PAGE_LINKS, read_page_links, read_page_ranks, read_rank_snapshots,
                                     read_web_pages)
from linkflow.streaming.snapshots import committed_versions, merge_rows, next_version, read_latest, version_name, write_version


def written_table(df: DataFrame, output_path: str | None) -> DataFrame:
    """``df`` read back from ``output_path`` once written there; ``df`` itself without a path."""
    if output_path:
        write_table(df, output_path)
        return df.sparkSession.read.schema(df.schema).parquet(output_path)
    return df


def load_web_pages(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Crawl records without re-delivered copies; recrawls and raw values kept."""
    return written_table(crawl.distinct_crawls(read_web_pages(spark, data_dir)), output_path or fresh_dir(spark, "web-pages"))


def web_pages_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Crawl rows a ranking run should not trust, one row per failed check with its reason."""
    failing = crawl.web_pages_quarantine(read_web_pages(spark, data_dir))
    return written_table(failing, output_path or fresh_dir(spark, "web-pages-quarantine"))


def latest_page_snapshot(spark: SparkSession, data_dir: str, current_path: str | None = None,
                         output_path: str | None = None) -> DataFrame:
    """Merge the crawl records into the current-pages table, the newest crawl of each page winning.

    The table is kept for ``data_dir`` under the session's checkpoint folder, so every call goes on from the
    last one. Name ``current_path`` to merge into a table of your own, and ``output_path`` for the result."""
    web = read_web_pages(spark, data_dir)
    if current_path:
        return written_table(crawl.merge_latest_pages(spark.read.parquet(current_path), web), output_path)
    if output_path:
        return written_table(crawl.current_pages(web), output_path)
    return merge_rows(web, table_dir(spark, "current-pages", data_dir), crawl.current_pages(web).schema, crawl.merge_latest_pages,
                      ["page_id"])


def load_page_links(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The link table: every distinct link row, repeated discoveries kept, anchors untouched."""
    return written_table(crawl.distinct_links(read_page_links(spark, data_dir)), output_path or fresh_dir(spark, "page-links"))


def merge_link_log(links: DataFrame, base: str) -> DataFrame:
    """Merge link rows into the link history kept under ``base`` and return the history.

    Each version of ``history`` has a folder of the same name in ``rows`` with the link rows that it was
    first to count. Rows count as known only once their version of the history is committed, so a merge that
    was stopped anywhere is done anew by the next call."""
    spark = links.sparkSession
    schema, history = crawl.link_first_seen(links).schema, f"{base}/history"
    counted = [f"{base}/rows/{path.rsplit('/', 1)[1]}" for _, path in committed_versions(spark, history)]
    known = spark.read.schema(PAGE_LINKS).parquet(*counted) if counted else spark.createDataFrame([], PAGE_LINKS)
    number = next_version(spark, history)
    name = version_name(number)
    new = written_table(crawl.unseen_links(known, links), f"{base}/rows/{name}")
    if not new.isEmpty():
        write_version(new, history, name, number, schema, crawl.add_link_history, ["src", "dst"])
    return read_latest(spark, history, schema)


def link_first_seen(spark: SparkSession, data_dir: str, current_path: str | None = None,
                    known_links_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Merge the link log into the link table: first and last discovery of each (src, dst) and how often.

    The table is kept as in ``latest_page_snapshot``; rows merged before are not counted again. To merge into
    a history table of your own, name it as ``current_path`` and the link table that it was made from as
    ``known_links_path``."""
    if (current_path is None) != (known_links_path is None):
        raise ValueError("a history table needs the link table that it was made from")
    log = read_page_links(spark, data_dir)
    if current_path:
        return written_table(crawl.merge_link_history(
            spark.read.parquet(current_path), spark.read.parquet(known_links_path), log), output_path)
    if output_path:
        return written_table(crawl.link_first_seen(crawl.distinct_links(log)), output_path)
    return merge_link_log(log, table_dir(spark, "link-history", data_dir))


def load_page_ranks_validated(spark: SparkSession, data_dir: str, output_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Start ranks with exactly one usable rank per page; the rest is written to ``quarantine_path``."""
    ranks = read_page_ranks(spark, data_dir)
    write_table(crawl.quarantined_ranks(ranks), quarantine_path or fresh_dir(spark, "start-ranks-quarantine"))
    return written_table(crawl.validated_ranks(ranks), output_path or fresh_dir(spark, "start-ranks"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids occurring more than once in the start ranks, with their row count."""
    return reconcile.duplicate_keys(read_page_ranks(spark, data_dir), "page_id")


def latest_rank_per_page(spark: SparkSession, data_dir: str, current_path: str | None = None,
                         output_path: str | None = None) -> DataFrame:
    """Merge the runs' ranks into the table of current ranks: newest write wins, ties to the greater run.
    The table is kept as in ``latest_page_snapshot``."""
    snaps = read_rank_snapshots(spark, data_dir)
    if current_path:
        return written_table(crawl.merge_latest_ranks(spark.read.parquet(current_path), snaps), output_path)
    if output_path:
        return written_table(crawl.latest_ranks(snaps), output_path)
    return merge_rows(snaps, table_dir(spark, "current-ranks", data_dir), crawl.latest_ranks(snaps).schema, crawl.merge_latest_ranks,
                      ["page_id"])


def compare_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two earliest ranking runs reconciled page by page within 1e-9."""
    return reconcile.compare_runs(read_rank_snapshots(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred largest rank moves between the two earliest ranking runs."""
    return reconcile.rank_movers(read_rank_snapshots(spark, data_dir), 100)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ranking run: pages written, NaN ranks, rank total, first and last write."""
    return reconcile.run_summary(read_rank_snapshots(spark, data_dir))


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the table jobs
# return; tests compare the jobs with it.

DISTINCT_CRAWLS_SQL = "SELECT DISTINCT ON (page_id, crawled_at) page_id, url, crawled_at, status, destinations FROM web_pages"

CRAWL_QUARANTINE_SQL = f"""WITH w AS ({DISTINCT_CRAWLS_SQL})
SELECT page_id, crawled_at, 'missing_links' AS reason FROM w WHERE status = 200 AND destinations IS NULL
UNION ALL
SELECT page_id, crawled_at, 'url_whitespace' AS reason FROM w
WHERE url <> regexp_replace(url, '^\\s+|\\s+$', '', 'g')"""

CURRENT_PAGES_SQL = f"WITH {CURRENT_PAGES_CTE}\nSELECT page_id, url, crawled_at, status, destinations FROM g"

DISTINCT_LINK_ROWS_SQL = "SELECT DISTINCT src, dst, found_at, anchor FROM page_links"

LINK_HISTORY_SQL = f"""SELECT src, dst, min(found_at) AS first_found_at, max(found_at) AS last_found_at,
       count(*) AS times_found
FROM ({DISTINCT_LINK_ROWS_SQL}) GROUP BY src, dst"""

VALIDATED_START_RANKS_SQL = f"WITH {START_RANKS_CTE}\nSELECT page_id, rank FROM r0"

REPEATED_RANK_IDS_SQL = "SELECT page_id, count(*) AS n FROM page_ranks GROUP BY page_id HAVING count(*) > 1"

LATEST_RANK_PER_PAGE_SQL = """SELECT page_id, run_id, rank, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY computed_at DESC, run_id DESC) AS rn
  FROM rank_snapshots) WHERE rn = 1"""

FIRST_TWO_RUNS_CTE = """runs AS (SELECT DISTINCT run_id FROM rank_snapshots ORDER BY run_id LIMIT 2),
x AS (SELECT DISTINCT ON (page_id) page_id, rank FROM rank_snapshots WHERE run_id = (SELECT min(run_id) FROM runs)),
y AS (SELECT DISTINCT ON (page_id) page_id, rank FROM rank_snapshots WHERE run_id = (SELECT max(run_id) FROM runs))"""

COMPARE_FIRST_TWO_RUNS_SQL = f"WITH {FIRST_TWO_RUNS_CTE}\n" + COMPARE_SQL_TEMPLATE.format(expected="x", actual="y")

TOP_RANK_MOVERS_SQL = f"""WITH {FIRST_TWO_RUNS_CTE},
m AS (SELECT x.page_id, x.rank AS expected_rank, y.rank AS actual_rank, abs(y.rank - x.rank) AS abs_change
      FROM x JOIN y ON x.page_id = y.page_id
      WHERE {NOT_NAN_SQL.format("x.rank")} AND {NOT_NAN_SQL.format("y.rank")})
SELECT CAST(row_number() OVER (ORDER BY abs_change DESC, page_id) AS INTEGER) AS position,
       page_id, expected_rank, actual_rank, abs_change
FROM m ORDER BY abs_change DESC, page_id LIMIT 100"""

RUN_SUMMARY_SQL = f"""WITH d AS (SELECT DISTINCT ON (run_id, page_id) * FROM rank_snapshots)
SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE NOT {NOT_NAN_SQL.format("rank")}) AS nan_ranks,
       sum(rank) FILTER (WHERE {NOT_NAN_SQL.format("rank")}) AS rank_total,
       min(computed_at) AS first_at, max(computed_at) AS last_at
FROM d GROUP BY run_id"""

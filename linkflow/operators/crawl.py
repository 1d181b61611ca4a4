"""Cleaning and upserting the crawl tables: copies, latest crawl per page, validated start ranks.

All operators are declarative DataFrame code. "Latest row per key" uses ``row_number() = 1`` over
a window, which Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each map task
keeps one row per key, so a page crawled millions of times does not send all its rows to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.urls import strip_spaces
from linkflow.operators import skew
from linkflow.operators.positions import with_neighbours

def empty_links() -> Column:
    """An empty ARRAY<BIGINT> literal."""
    return F.array().cast("array<bigint>")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (give descending columns for newest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_crawls(web_pages: DataFrame) -> DataFrame:
    """Crawl records without re-delivered copies. Rows equal in (page_id, crawled_at) are copies,
    so deduplicating on that pair avoids hashing the link lists."""
    return web_pages.dropDuplicates(["page_id", "crawled_at"])


def current_pages(web_pages: DataFrame) -> DataFrame:
    """Latest crawl of each page, with a null link list read as empty.

    Columns: page_id, url, crawled_at, status, destinations. A newer crawl wins even when it is a
    404 without links; list order and repeated targets are kept.
    """
    latest = latest_per_key(web_pages, ["page_id"], [F.col("crawled_at").desc()])
    return latest.select(
        "page_id", "url", "crawled_at", "status",
        F.coalesce("destinations", empty_links()).alias("destinations"),
    )


def link_changes(web_pages: DataFrame) -> DataFrame:
    """(page_id, crawled_at, dst, links_before, links_after) for every target whose number of links
    changed since the page's previous crawl. A null list is an empty one; first crawls give no rows.

    Only crawl times are put in order, in blocks of bounded length. Every link list then counts as the state
    after its own crawl and before the next one, so lists of a page crawled very often never meet in one task.
    """
    keys = ["page_id", "crawled_at"]
    times = with_neighbours(web_pages, *keys).select(
        *keys, F.col("previous").isNotNull().alias("_again"), F.col("next").alias("_next"))
    lists = distinct_crawls(web_pages.select(*keys, "destinations")).join(times, keys)
    after = F.when(F.col("_again"), F.struct(F.col("crawled_at").alias("at"), F.lit(0).alias("old"), F.lit(1).alias("new")))
    before = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("at"), F.lit(1).alias("old"), F.lit(0).alias("new")))
    states = lists.select("page_id", "destinations", F.explode(F.array_compact(F.array(after, before))).alias("s"))
    links = states.select("page_id", F.col("s.at").alias("crawled_at"), F.explode("destinations").alias("dst"), "s.old", "s.new")
    counts = links.groupBy(*keys, "dst").agg(F.sum("old").cast("int").alias("links_before"), F.sum("new").cast("int").alias("links_after"))
    return counts.where("links_before != links_after")


def merge_latest_pages(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert crawl records into a current-pages table: the newer crawl of a page wins.

    Idempotent: merging the same updates twice, or an older crawl, changes nothing.
    """
    cols = ["page_id", "url", "crawled_at", "status", "destinations"]
    return current_pages(current.select(*cols).unionByName(updates.select(*cols)))


def link_graph(pages: DataFrame) -> DataFrame:
    """The (page_id, destinations) part of the current pages, the input of a ranking step."""
    return pages.select("page_id", F.coalesce("destinations", empty_links()).alias("destinations"))


def rank_key_counts(page_ranks: DataFrame) -> DataFrame:
    """Per page_id of the start ranks: rows, and the largest rank (the only rank when rows = 1)."""
    return page_ranks.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("rank"))


def validated_ranks(page_ranks: DataFrame) -> DataFrame:
    """Start ranks usable by a ranking run: page_ids occurring exactly once, with a non-null rank."""
    counts = rank_key_counts(page_ranks)
    return counts.where((F.col("n") == 1) & F.col("rank").isNotNull()).select("page_id", "rank")


def quarantined_ranks(page_ranks: DataFrame) -> DataFrame:
    """Start-rank rows a ranking run must not use, with the reason: a repeated page_id or a null rank.

    Every row meets its page_id's row count through a salted join: an id repeated in a large
    share of all rows is spread over several tasks instead of one.
    """
    counts = page_ranks.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.plan_hot_keys(counts, "page_id", "n")
    rows = skew.salt_big_side(page_ranks.withColumn("_row", F.monotonically_increasing_id()),
                              "page_id", hot, ["_row"])
    tagged = rows.join(skew.salt_small_side(counts, "page_id", hot), ["page_id", "_salt"])
    reason = (F.when(F.col("n") > 1, F.lit("repeated_page_id"))
              .when(F.col("rank").isNull(), F.lit("null_rank")))
    return tagged.select("page_id", "rank", reason.alias("reason")).where(F.col("reason").isNotNull())


def distinct_links(page_links: DataFrame) -> DataFrame:
    """Link rows without re-delivered copies: rows equal in all four columns (null anchors equal) once.
    Repeated discoveries of a link at other times or with other anchors are kept."""
    return page_links.dropDuplicates(["src", "dst", "found_at", "anchor"])


def link_first_seen(links: DataFrame) -> DataFrame:
    """One row per (src, dst): first and last discovery time and the number of distinct rows."""
    return links.groupBy("src", "dst").agg(
        F.min("found_at").alias("first_found_at"),
        F.max("found_at").alias("last_found_at"),
        F.count(F.lit(1)).alias("times_found"),
    )


def unseen_links(known_links: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct rows of ``links`` that ``known_links`` does not hold; null anchors are equal."""
    columns = ["src", "dst", "found_at", "anchor"]
    known = known_links.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return distinct_links(links).join(known, same, "left_anti")


def add_link_history(current: DataFrame, new_links: DataFrame) -> DataFrame:
    """Upsert per-link history rows (from ``link_first_seen``) with distinct link rows not counted in them yet."""
    return current.unionByName(link_first_seen(new_links)).groupBy("src", "dst").agg(
        F.min("first_found_at").alias("first_found_at"),
        F.max("last_found_at").alias("last_found_at"),
        F.sum("times_found").alias("times_found"),
    )


def merge_link_history(current: DataFrame, known_links: DataFrame, links: DataFrame) -> DataFrame:
    """Upsert per-link history rows with the link rows ``links``.

    ``known_links`` holds the link rows that ``current`` already counts; they are not counted again,
    so merging the same rows twice changes nothing."""
    return add_link_history(current, unseen_links(known_links, links))


def web_pages_quarantine(web_pages: DataFrame) -> DataFrame:
    """Distinct crawl rows that fail a check, one row per failed check.

    ``missing_links``: a 200 fetch with a null link list (an empty list passes).
    ``url_whitespace``: the URL has leading or trailing white space.
    """
    missing = F.when((F.col("status") == 200) & F.col("destinations").isNull(), "missing_links")
    spaced = F.when(F.col("url") != strip_spaces(F.col("url")), "url_whitespace")
    # Only the few failing rows are shuffled to drop their copies.
    return web_pages.select("page_id", "crawled_at", F.explode(F.array_compact(F.array(missing, spaced))).alias("reason")
                            ).distinct()


def latest_ranks(rank_snapshots: DataFrame) -> DataFrame:
    """One current rank per page: the newest computed_at wins, ties to the greater run_id. NaN kept."""
    latest = latest_per_key(rank_snapshots, ["page_id"],
                            [F.col("computed_at").desc(), F.col("run_id").desc()])
    return latest.select("page_id", "run_id", "rank", "computed_at")


def merge_latest_ranks(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rank rows into a current-rank table; the newer write wins, idempotently."""
    cols = ["page_id", "run_id", "rank", "computed_at"]
    return latest_ranks(current.select(*cols).unionByName(updates.select(*cols)))

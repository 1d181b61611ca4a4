"""Generators, crawl-table cleaning and URL hosts on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from linkflow.functions.urls import url_host
from linkflow.operators import crawl, graph
from linkflow.sources.tables import WEB_PAGES


def t(hour):
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)


CRAWLS = [
    (1, "https://A.example/x", t(1), 200, [2, 2, 3]),
    (1, "https://A.example/x", t(1), 200, [2, 2, 3]),     # re-delivered copy
    (1, "https://a.example/x ", t(5), 404, None),          # newer crawl wins, even a 404
    (2, "  http://b.example", t(2), 200, None),            # 200 without a list, URL with spaces
    (3, "https://c.example/p?q=https://d.example/", t(3), 200, []),
]


@pytest.fixture()
def web(spark):
    return spark.createDataFrame(CRAWLS, WEB_PAGES)


def test_current_pages_pick_the_newest_crawl(web):
    rows = {r.page_id: r for r in crawl.current_pages(web).collect()}
    assert rows[1].status == 404 and list(rows[1].destinations) == []
    assert list(rows[2].destinations) == [] and list(rows[3].destinations) == []
    older = web.where("page_id = 1 AND status = 200")
    again = {r.page_id: r.status for r in crawl.merge_latest_pages(crawl.current_pages(web), older).collect()}
    assert again[1] == 404


def test_distinct_crawls_and_quarantine(web):
    assert crawl.distinct_crawls(web).count() == 4
    reasons = sorted((r.page_id, r.reason) for r in crawl.web_pages_quarantine(web).collect())
    assert reasons == [(1, "url_whitespace"), (2, "missing_links"), (2, "url_whitespace")]


def test_dangling_pages_tell_null_from_empty(web):
    latest = crawl.latest_per_key(web, ["page_id"], [F.col("crawled_at").desc()])
    got = {r.page_id: r.has_list for r in graph.dangling_pages(latest).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_url_host(spark):
    urls = ["https://A.example/x", "  http://b.example", "https://c.example/p?q=https://d.example/",
            "www.e.example/z", "HTTP://F.Example "]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.h for r in df.select(url_host("url").alias("h")).collect()] == [
        "a.example", "b.example", "c.example", "www.e.example", "f.example"]


def test_validated_and_quarantined_ranks(spark):
    ranks = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (3, 4.0), (4, 4.0), (4, 4.0)],
                                  "page_id long, rank double")
    assert sorted(tuple(r) for r in crawl.validated_ranks(ranks).collect()) == [(1, 1.0)]
    reasons = sorted((r.page_id, r.reason) for r in crawl.quarantined_ranks(ranks).collect())
    assert reasons == [(2, "null_rank"), (3, "repeated_page_id"), (3, "repeated_page_id"),
                       (4, "repeated_page_id"), (4, "repeated_page_id")]


def test_latest_ranks_ties_go_to_the_greater_run(spark):
    snaps = spark.createDataFrame(
        [(1, 10, 1.0, t(1)), (2, 10, float("nan"), t(1)), (2, 11, 3.0, t(0)), (1, 11, 2.0, t(0))],
        "run_id long, page_id long, rank double, computed_at timestamp")
    got = {r.page_id: (r.run_id, r.rank) for r in crawl.latest_ranks(snaps).collect()}
    assert got[10][0] == 2 and got[10][1] != got[10][1]
    assert got[11] == (2, 3.0)

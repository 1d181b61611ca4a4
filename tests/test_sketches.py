"""Approximate statistics checked against exact brute-force answers within their stated error bounds."""

from __future__ import annotations

import pytest

from linkflow.operators import sketches
from linkflow.sources.tables import PAGE_LINKS
from linkflow.plans import graph_reports, ranking

from conftest import duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_link_targets_within_two_percent(spark, folder):
    got = graph_reports.approx_distinct_link_targets(spark, folder).first()
    t, s = duck_for(folder).execute(
        "SELECT count(DISTINCT dst), count(DISTINCT src) FROM page_links").fetchone()
    assert abs(got.targets_est - t) <= 0.02 * t
    assert abs(got.sources_est - s) <= 0.02 * s


def test_distinct_targets_per_source(spark, folder):
    got = {r.page_id: r.targets_est for r in graph_reports.approx_distinct_targets(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(
        "SELECT src, count(DISTINCT dst) FROM page_links GROUP BY src").fetchall())
    assert set(got) == set(exact)
    good = sum(1 for k, v in exact.items() if abs(got[k] - v) <= max(0.05 * v, 1))
    assert good >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_heavy_targets(spark, folder):
    got = {r.page_id: r.links_est for r in graph_reports.approx_heavy_targets(spark, folder).collect()}
    con = duck_for(folder)
    total = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM page_links)").fetchone()[0]
    exact = dict(con.execute(
        "SELECT dst, count(*) FROM (SELECT DISTINCT * FROM page_links) GROUP BY dst").fetchall())
    must = {k for k, v in exact.items() if v >= 0.005 * total}
    assert must <= set(got)
    assert all(exact[k] >= 0.004 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_copies_do_not_hide_a_heavy_target(spark):
    rows = [(i, 1 if i % 100 == 0 else i + 10, None, None) for i in range(1000)] + [(5, 7, None, None)] * 5000
    links = spark.createDataFrame(rows, PAGE_LINKS)
    assert [(r.page_id, r.links_est) for r in sketches.heavy_targets(links).collect()] == [(1, 10)]


def test_heavy_targets_among_more_pages_than_a_sketch_holds(spark):
    links = spark.range(400_000).selectExpr(
        "id AS src", "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 300 = 1 THEN 2 ELSE id + 10 END AS dst",
        "CAST(NULL AS timestamp) AS found_at", "CAST(NULL AS string) AS anchor")
    (row,) = sketches.heavy_targets(links).collect()
    assert row.page_id == 1 and abs(row.links_est - 4000) <= 400
    assert sketches.heavy_targets(links.limit(0)).count() == 0


def _rank_ok(values, q, v, tol=0.001):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo <= (q + tol) * n and hi >= (q - tol) * n


def test_in_degree_quantiles(spark, folder):
    values = sorted(r[0] for r in duck_for(folder).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM page_links) GROUP BY dst").fetchall())
    rows = graph_reports.approx_in_degree_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    assert all(_rank_ok(values, r.q, r.value) for r in rows)


def test_rank_quantiles(spark, folder):
    values = sorted(r.rank for r in ranking.crawl_pagerank(spark, folder).collect())
    rows = graph_reports.approx_rank_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.99]
    assert all(r.value in values and _rank_ok(values, r.q, r.value) for r in rows)

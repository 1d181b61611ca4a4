"""Ranking of tables that a caller hands over, against an independent computation, and small host and crawl cases."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from linkflow.operators import crawl, graph
from linkflow.operators.cuts import values_at
from linkflow.operators.positions import with_neighbours
from linkflow.plans import hosts


def test_named_ids_rank_by_counted_links(spark):
    links = spark.createDataFrame([("a", "b", 3), ("a", "a", 1), ("b", "a", 2)], "page_id string, dst string, links long")
    start = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "page_id string, rank double")
    got = {r.page_id: r["rank"] for r in hosts.rank_counted_links(links, start, 1).collect()}
    assert got == pytest.approx({"a": 0.15 + 0.85 * 1.25, "b": 0.15 + 0.85 * 0.75})


def test_link_changes_compare_neighbouring_crawls(spark):
    day = lambda d: datetime(2026, 3, d)
    rows = [(1, day(1), [5, 5, 6]), (1, day(1), [5, 5, 6]), (1, day(2), [5, 7]), (1, day(3), None), (2, day(1), [9])]
    pages = spark.createDataFrame(rows, "page_id long, crawled_at timestamp, destinations array<long>")
    got = {(r.crawled_at.day, r.dst, r.links_before, r.links_after) for r in crawl.link_changes(pages).collect()}
    assert got == {(2, 5, 2, 1), (2, 6, 1, 0), (2, 7, 0, 1), (3, 5, 1, 0), (3, 7, 1, 0)}


@pytest.mark.parametrize("block", [1, 3, 100])
def test_neighbours_do_not_depend_on_the_block_length(spark, block):
    rows = [(k, v) for k, n in [(1, 1), (2, 9), (3, 2)] for v in range(0, 10 * n, 10)]
    df = spark.createDataFrame(rows + rows[:4], "k long, v long")
    got = sorted(tuple(r) for r in with_neighbours(df, "k", "v", block).fillna(-1).collect())
    assert got == [(k, v, v - 10 if v else -1, v + 10 if (k, v + 10) in rows else -1) for k, v in rows]
    assert with_neighbours(df.limit(0), "k", "v", block).count() == 0


def test_broken_links_count_repeats_and_self_links(spark):
    pages = spark.createDataFrame([(1, "u1", 200, [2, 2, 3, 4]), (2, "u2", 404, [2]), (3, "u3", 301, [])],
                                  "page_id long, url string, status int, destinations array<long>")
    got = {tuple(r) for r in graph.broken_links(pages).collect()}
    assert got == {(1, 2, 2, 404, "u2"), (2, 2, 1, 404, "u2")}


def test_values_at_positions_with_gaps_and_extremes(spark):
    values = sorted([-(1 << 63), -5, 0, 1, 2, 1 << 40, (1 << 40) + 1, (1 << 63) - 1])
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v long")
    assert values_at(df, "v", [7, 0, 3, 5, 6, 8, -1]) == [values[7], values[0], values[3], values[5], values[6], None, None]
    assert values_at(df.limit(0), "v", [0]) == [None]

"""The search index, fetch queue, related pages, click depths and exchange groups on small built tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkflow.operators.click_depth import click_depths
from linkflow.operators.components import component_roots
from linkflow.operators.similar_pages import page_links, related_pages, same_source_groups, shared_sources
from linkflow.plans import discovery


def link_lists(spark, lists):
    return spark.createDataFrame(list(lists.items()), "page_id bigint, destinations array<bigint>")


def brute_force_related(lists, n=5):
    sources = {page: {s for s, targets in lists.items() if page in (targets or [])} for page in lists}
    rows = set()
    for x in lists:
        scored = [(-len(sources[x] & sources[y]) / len(sources[x] | sources[y]), y)
                  for y in lists if y != x and sources[x] & sources[y]]
        rows |= {(x, at, y, len(sources[x] & sources[y]), -s) for at, (s, y) in enumerate(sorted(scored)[:n], 1)}
    return rows


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_related_pages_equal_a_full_comparison_for_any_block_length(spark, block):
    draw = random.Random(7)
    lists = {i: [draw.choice([1, 2, draw.randrange(50)]) for _ in range(draw.randrange(12))] for i in range(40)}
    lists[3] = list(range(60))  # links to every page, and to 20 ids that are no page
    lists[4] = lists[5] = None
    lists[6] = [None, 6, 7, 7]
    got = {tuple(r) for r in related_pages(link_lists(spark, lists), block=block).collect()}
    assert got == brute_force_related(lists)


def test_pages_with_the_same_sources_are_compared_once(spark):
    lists = {0: list(range(10, 200)), 1: [10, 11], 2: [11, 10, 12]} | {i: None for i in range(10, 200)}
    pages = link_lists(spark, lists)
    assert {tuple(r) for r in related_pages(pages, block=7).collect()} == brute_force_related(lists)
    links = page_links(pages)
    groups = same_source_groups(pages, links)
    assert {r.group_id for r in groups.collect()} == {10, 12, 13}
    assert shared_sources(links, groups).count() == 3
    assert related_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("popular", [0, 2, 5])
def test_popular_pages_are_compared_like_all_others(spark, popular):
    draw = random.Random(3)
    lists = {i: [draw.choice([1, 2, 3, draw.randrange(60)]) for _ in range(draw.randrange(12))] for i in range(60)}
    got = {tuple(r) for r in related_pages(link_lists(spark, lists), n=3, block=4, popular=popular).collect()}
    assert got == brute_force_related(lists, 3)


def test_only_pairs_that_may_be_among_the_best_leave_the_count(spark):
    # Page 0 links to 200 pages that all have other sources too: 19,900 pairs with one shared source.
    lists = {0: list(range(1000, 1200))} | {i: [1000 + i] for i in range(1, 200)} | {i: None for i in range(1000, 1200)}
    pages = link_lists(spark, lists)
    links = page_links(pages)
    assert shared_sources(links, same_source_groups(pages, links)).count() <= 200 * 5
    assert {tuple(r) for r in related_pages(pages).collect()} == brute_force_related(lists)


def test_click_depth_has_no_limit_and_stays_on_its_host(spark):
    chain = [(i, "a", i == 0, [i + 1, 0, 100]) for i in range(12)]
    others = [(100, "b", False, [0]), (101, "c", True, None), (102, "c", False, [101]), (103, "c", True, [102, 999])]
    pages = spark.createDataFrame(chain + others, "page_id bigint, host string, is_front boolean, destinations array<bigint>")
    depths = {r.page_id: r.depth for r in click_depths(pages).collect()}
    assert depths == {i: i for i in range(12)} | {100: None, 101: 0, 102: 1, 103: 0}
    assert click_depths(pages.limit(0)).count() == 0


def test_partners_of_partners_share_a_group(spark):
    lists = {1: [2, 2, 1], 2: [1, 3], 3: [2], 4: [1], 5: [6, None], 6: [5], 7: None, 8: [99]}
    rows = {tuple(r) for r in discovery.exchange_groups(link_lists(spark, lists)).collect()}
    assert rows == {(1, 1, 1, 3), (2, 1, 2, 3), (3, 1, 1, 3), (5, 5, 1, 2), (6, 5, 1, 2)}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in component_roots(links, "a", "b").collect()} == {0}


def test_anchor_words_split_at_any_white_space_and_count_once_a_link(spark):
    anchors = [(1, "Foo foo BAR"), (1, "　foo\n"), (2, "Été, foo"), (3, "foo"), (2, ""), (2, " \t"), (2, None)]
    links = spark.createDataFrame(anchors, "dst bigint, anchor string")
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.5)], "page_id bigint, rank double")
    rows = {tuple(r) for r in discovery.anchor_index(links, ranks).collect()}
    assert rows == {("foo", 1, 1, 0.5, 2), ("foo", 2, 2, 0.5, 1), ("bar", 1, 1, 0.5, 1), ("été,", 1, 2, 0.5, 1)}
    words = discovery.anchor_index(links, ranks, pages_per_word=1).collect()
    assert Counter(r.word for r in words) == {"foo": 1, "bar": 1, "été,": 1}


def test_fetch_queue_goes_by_the_latest_crawl_and_the_rank(spark):
    rows = [(1, "u1", 1, 500, None), (1, "u1", 2, 200, [7, 8, 7, None]),  # mended since
            (2, "u2", 1, 200, [9]), (2, "u2 ", 2, 404, None),
            (3, "u3", 1, 200, None), (4, "u4", 1, 200, []), (5, "u5", 1, 301, None), (6, "u6", 1, 503, [7])]
    web = spark.createDataFrame(rows, "page_id bigint, url string, t int, status int, destinations array<bigint>").selectExpr(
        "page_id", "url", "timestamp_seconds(t) AS crawled_at", "status", "destinations")
    ranks = spark.createDataFrame([(8, 2.0), (3, 2.0), (2, float("nan")), (1, 9.0)], "page_id bigint, rank double")
    queue = sorted(tuple(r)[:4] for r in discovery.fetch_queue(web, ranks).collect())
    assert queue == [(1, 2, "u2 ", "failed"), (2, 3, "u3", "missing_links"), (3, 8, None, "new"), (4, 6, "u6", "failed"),
                     (5, 7, None, "new")]

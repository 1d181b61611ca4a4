"""PageRank operators on small graphs built here, including pages without links and unknown targets."""

from __future__ import annotations

import pytest

from linkflow.operators import graph, pagerank
from linkflow.runtime import fresh_dir

PAGES = [
    (0, [1, 1, 2]),  # repeated link, no in-link
    (1, [1, 2]),     # self-link
    (2, [3]),
    (3, []),         # no out-link
    (4, []),         # isolated
]
START = [(0, 3.0), (1, 2.0), (2, 1.0), (3, 4.0), (4, 5.0)]


@pytest.fixture()
def five(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, destinations array<long>")
    ranks = spark.createDataFrame(START, "page_id long, rank double")
    return pages, ranks


def as_dict(df):
    return {r["page_id"]: r["rank"] for r in df.collect()}


def test_sparse_steps_drop_pages_without_in_links(spark, five):
    pages, ranks = five
    one = pagerank.sparse_step(pages, ranks)
    assert as_dict(one) == pytest.approx({1: 2.7, 2: 1.85, 3: 1.0})
    two = pagerank.sparse_step(pages, one)
    assert as_dict(two) == pytest.approx({1: 1.2975, 2: 1.2975, 3: 1.7225})


def test_dense_steps_keep_every_page(spark, five):
    pages, ranks = five
    one = pagerank.dense_step(pages, ranks)
    assert as_dict(one) == pytest.approx({0: 0.15, 1: 2.7, 2: 1.85, 3: 1.0, 4: 0.15})
    two = pagerank.dense_step(pages, one)
    assert as_dict(two) == pytest.approx({0: 0.15, 1: 1.3825, 2: 1.34, 3: 1.7225, 4: 0.15})


def test_unknown_target_sparse_and_dense(spark):
    pages = spark.createDataFrame([(0, [9])], "page_id long, destinations array<long>")
    ranks = spark.createDataFrame([(0, 1.0)], "page_id long, rank double")
    assert as_dict(pagerank.sparse_step(pages, ranks)) == pytest.approx({9: 1.0})
    assert as_dict(pagerank.dense_step(pages, ranks)) == pytest.approx({0: 0.15})


def test_edge_step_equals_list_step(spark, five):
    pages, ranks = five
    edges = graph.edge_list(pages)
    prepared = pagerank.prepare_edges(edges, salt_cols=["src", "position"], persist=False)
    assert as_dict(pagerank.edge_step(prepared, ranks)) == pytest.approx(as_dict(pagerank.sparse_step(pages, ranks)))
    dense = pagerank.edge_dense_step(prepared, pages.select("page_id"), ranks)
    assert as_dict(dense) == pytest.approx(as_dict(pagerank.dense_step(pages, ranks)))


def test_division_happens_after_explode(spark):
    pages = spark.createDataFrame([(1, []), (2, [1])], "page_id long, destinations array<long>")
    ranks = spark.createDataFrame([(1, 5.0), (2, 2.0)], "page_id long, rank double")
    rows = graph.rank_contributions(pages, ranks).collect()
    assert [(r.src, r.position, r.dst, r.contribution) for r in rows] == [(2, 0, 1, 2.0)]


def test_iterate_resumes_and_zero_steps(spark, five):
    pages, ranks = five
    run = fresh_dir(spark, "test-iterate")
    calls = []

    def step(r):
        calls.append(1)
        return pagerank.sparse_step(pages, r)

    first = as_dict(pagerank.iterate(spark, step, ranks, 2, run))
    again = as_dict(pagerank.iterate(spark, step, ranks, 2, run))
    assert first == again and len(calls) == 2
    assert pagerank.iterate(spark, step, ranks, 0, run) is ranks


def test_until_stable_reaches_the_fixed_point(spark):
    # A two-page cycle: the fixed point of r = 0.15 + 0.85 r is 1.
    pages = spark.createDataFrame([(0, [1]), (1, [0])], "page_id long, destinations array<long>")
    ranks = spark.createDataFrame([(0, 5.0)], "page_id long, rank double")
    final, steps = pagerank.iterate_until_stable(
        spark, lambda r: pagerank.dense_step_with_change(pages, r), ranks, 1e-6, 400, fresh_dir(spark, "test-stable"))
    assert as_dict(final) == pytest.approx({0: 1.0, 1: 1.0}, rel=1e-5)
    assert 50 < steps < 400


def test_build_adjacency_round_trip(spark):
    edges = spark.createDataFrame([(1, 3), (1, 2), (1, 3), (2, 2), (4, 1)], "src long, dst long")
    adj = {r.page_id: list(r.destinations) for r in graph.build_adjacency(edges).collect()}
    assert adj == {1: [2, 3, 3], 2: [2], 3: [], 4: [1]}
    back = graph.edge_list(graph.build_adjacency(edges).withColumnRenamed("page_id", "page_id"))
    assert sorted((r.src, r.dst) for r in back.collect()) == sorted([(1, 3), (1, 2), (1, 3), (2, 2), (4, 1)])


def test_late_steps_send_fewer_changes(spark):
    # Two pages link to each other; a chain behind them settles after as many steps as it is long.
    links = [(0, [1]), (1, [0, 2])] + [(i, [i + 1]) for i in range(2, 20)] + [(20, []), (21, [2, 2, 99])]
    pages = spark.createDataFrame(links, "page_id long, destinations array<long>")
    ranks = spark.createDataFrame([(i, 3.0 * i) for i in range(15)], "page_id long, rank double")
    state, want, moving = pagerank.dense_step_with_change(pages, ranks), {i: 3.0 * i for i in range(15)}, []
    for _ in range(25):
        rows = state.collect()
        moving.append(sum(abs(r.unsent) > 1e-3 for r in rows))
        want = {page: 0.15 + 0.85 * sum(want.get(p, 0.0) * t.count(page) / len(t) for p, t in links if t) for page, _ in links}
        assert {r.page_id: r.rank for r in rows} == pytest.approx(want, abs=2e-2)
        state = pagerank.change_step(pages, spark.createDataFrame(rows, state.schema), 1e-3)
    assert moving[0] > 15 and moving[-1] < moving[0] / 2

"""Ranking steps over blocks of pages against the plain dense step."""

from __future__ import annotations

import random

import pytest

from linkflow.operators import pagerank, rank_blocks


@pytest.mark.parametrize("held_back", [0.0, 1e-3])
def test_block_steps_equal_dense_steps(spark, held_back):
    draw = random.Random(5)
    lists = {i * 7: [draw.randrange(45) * 7 for _ in range(draw.randrange(6))] for i in range(40)}  # ids from 280 are no page
    lists[0], lists[7] = [None, 7, 7, 0], []
    pages = spark.createDataFrame(list(lists.items()), "page_id bigint, destinations array<bigint>")
    want = {p: float(p) for p in lists if p != 14}  # one page has no start rank
    start = spark.createDataFrame(list(want.items()), "page_id bigint, rank double")
    blocks = rank_blocks.block_count(pages, 40)
    assert blocks > 2
    links = rank_blocks.block_links(pages, blocks)
    state = rank_blocks.block_state(pagerank.dense_step_with_change(pages, start), blocks)
    for step in range(4):
        if step:
            state = rank_blocks.block_step(links, spark.createDataFrame(state.collect(), rank_blocks.STATE), held_back)
        before, sums = want, dict.fromkeys(lists, 0.0)
        for page, targets in lists.items():
            for t in targets:
                if t in sums:
                    sums[t] += before.get(page, 0.0) / len(targets)
        want = {p: 0.15 + 0.85 * v for p, v in sums.items()}
        got = {r.page_id: r.rank for r in rank_blocks.page_ranks(state).collect()}
        assert got == pytest.approx(want, abs=10 * held_back + 1e-9)
    largest = max(r.delta for r in state.collect())
    assert largest == pytest.approx(max(abs(want[p] - before[p]) for p in want), abs=10 * held_back + 1e-9)
    links.unpersist()

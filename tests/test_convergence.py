"""Dense PageRank run to convergence against the exact fixed point solved with NumPy."""

from __future__ import annotations

import numpy as np

from linkflow.plans import ranking


def test_converged_ranks_match_the_fixed_point(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.page_id: (r.rank, r.steps) for r in ranking.pagerank_until_converged(spark, folder).collect()}
    pages = ranking.crawl_graph(spark, folder).select("page_id", "destinations").collect()
    ids = sorted(p.page_id for p in pages)
    pos = {pid: i for i, pid in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for p in pages:
        d = len(p.destinations)
        for t in p.destinations:
            if t in pos:
                m[pos[t], pos[p.page_id]] += 1.0 / d
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    assert set(got) == set(ids)
    assert len({s for _, s in got.values()}) == 1
    for pid in ids:
        assert abs(got[pid][0] - exact[pos[pid]]) <= 1e-6 * abs(exact[pos[pid]])

"""Ranked search against a plain scorer. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linkflow.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    found = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in found)
    n_terms = sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms_of(text))
    out = []
    for item_id, terms in asked.items():
        scores = []
        for doc_id, counts in found:
            score = 0
            for t in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                length = 50 + 50 * counts.total() * n_docs // n_terms
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, k + 1, row[3], -row[0]) for k, row in enumerate(sorted(scores)[:top])]
    return out


def compare(spark, docs, items, top, **options):
    # Further columns that bear the names of the result's.
    docs_table = spark.createDataFrame([(d, t, "x", 1.5) for d, t in docs], "doc_id long, text string, score string, term double")
    items_table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    got = ranked_search.best_documents(docs_table, items_table, top, **options)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:2])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_ranking(docs, items, top), key=key)


@pytest.mark.parametrize("block_terms", [50_000, 40])
def test_matches_plain_scores(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "_DOCS", 64)
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "漢字", "KK"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(900, docs[3][1]), (901, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]), (902, None), (903, ""), (904, " -- "),
             (905, " ".join(words * 20)), (906, "A" * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 120])))) for i in range(25)]
    items += [(7, docs[3][1]), (None, "w1 w2"), (30, None), (31, "..."), (32, "unheard")]
    compare(spark, docs, items, 10, block_terms=block_terms)


def test_empty_tables(spark):
    some, none = [(1, "a b"), (2, "b")], []
    for docs, items in ((some, none), (none, some), (none, none), ([(1, None)], some), (some, [(1, None)])):
        compare(spark, docs, items, 3)


def test_whole_tables(spark, sf01):
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{sf01}/{name}.parquet").collect()]
    got = ranked_search.benchmark_search_report(spark, sf01).collect()
    assert set(map(tuple, got)) == set(plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"), 50))

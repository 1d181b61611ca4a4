"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from linkflow.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_draw(docs, target, longest=1, buckets=10_000, percent=10, least=20):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s = Counter(b for _, _, own in found for b in own)
    t = Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, n_words, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    rank = [(r[:4], k + 1) for k, r in enumerate(able[:len(able) * percent // 100])]
    left = Counter(r[:4] for r in rows) - Counter(r for r, _ in rank)
    return Counter((*r, k) for r, k in rank) + Counter({(*r, None): n for r, n in left.items()})


def compare(spark, docs, target, **options):
    docs_table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, score int, order string")
    got = resampling.resample(docs_table, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == plain_draw(docs, target, options.get("longest", 1))


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_draw(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "_BLOCK", 500)
    rng = random.Random(4)
    words = "River stone quiet lamp été 漢字 winter GARDEN w1 w2 w3 w4 w5 w6 w7".split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(5, docs[5][1]), (5, docs[6][1]), (None, " ".join(words * 3)), (500, None), (501, ""), (502, "-- !"),
             (503, " ".join(words * 300)), (504, "x" * 100_000)]
    compare(spark, docs, [" ".join(words[:6] * 9), None, ""], longest=longest)


def test_empty_tables(spark):
    for docs, target in (([], ["a b"]), ([(1, "a b " * 20)], []), ([], []), ([(1, None)], [None])):
        compare(spark, docs, target)


@pytest.mark.parametrize("key", [resampling.xxhash.xxh64_intdigest, lambda gram: 7, len])
def test_slots_tell_all_grams_apart(key):
    rng = random.Random(9)
    grams = [rng.choice(["a", "b", "ab", "stone"]).encode() * rng.randrange(1, 30) for _ in range(2000)]
    table = resampling.GramTable(grams, 97, key)
    assert len(set(zip(table.slot, grams))) == len(set(table.slot)) == len(set(grams))
    assert [table.bucket[s] for s in table.slot] == [crc32(g) % 97 for g in grams]
    assert [table.count[s] for s in table.slot] == [Counter(grams)[g] for g in grams]
    assert len(resampling.GramTable([], 97).slot) == 0


def test_whole_tables(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    assert Counter(map(tuple, resampling.benchmark_like_report(spark, sf01).collect())) == plain_draw(docs, target)

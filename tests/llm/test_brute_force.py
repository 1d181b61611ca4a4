"""Corpus operators against plain versions, and on empty tables. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkflow.llm import (archives, contamination, exact_copies, language, licences, pieces, quality, record_files, shards,
                          simhash, token_records)
from linkflow.runtime import fresh_dir, qualified_path

DOCS = "doc_id long, text string, lang string, quality int, item_id long"
WORDS = "river stone quiet lamp winter garden copper violet harbor meadow candle engine".split()


def prose(rng, n):
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def plain_similarity(a, b, size=5):
    """Summed minimum over summed maximum of the shingle counts."""
    size = max(1, min(size, len(a), len(b)))
    x, y = (Counter(" ".join(w[i:i + size]) for i in range(len(w) - size + 1)) for w in (a, b))
    keys = x | y
    return sum(min(x[k], y[k]) for k in keys) / max(1, sum(keys.values()))


def test_altered_passages_are_found_as_by_comparing_all_windows(spark):
    rng = random.Random(7)
    items = [prose(rng, rng.randrange(20, 70)) for _ in range(30)]
    docs = []
    for number in range(300):
        passage = list(items[number % 30])
        for _ in range(rng.randrange(5)):
            passage[rng.randrange(len(passage))] = "altered"
        docs.append(prose(rng, rng.randrange(30)) + passage + prose(rng, rng.randrange(30)))
    want = {(d, i) for (d, doc), (i, item) in product(enumerate(docs), enumerate(items))
            if any(plain_similarity(doc[s:s + len(item)], item) >= 0.8 for s in range(len(doc) - len(item) + 1))}
    table = spark.createDataFrame([(d, " ".join(words), None, 1, 5) for d, words in enumerate(docs)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(table, benchmark).collect()}
    assert len(want) > 50 and found <= want and len(found) >= 0.95 * len(want)
    clean = {r.doc_id for r in contamination.drop_contaminated(table, benchmark).collect()}
    assert clean == set(range(300)) - {d for d, _ in found}


def test_benchmark_blocks_do_not_change_the_result(spark):
    rng = random.Random(8)
    texts = [" ".join(prose(rng, 30)) for _ in range(12)]
    items = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (3, None), (4, "")]
    docs = [(0, f"{texts[0]} {texts[1]}"), (1, texts[2]), (1, texts[3]), (None, f"{texts[3]} x {texts[4]}"), (5, texts[9]), (5, texts[2]),
            (None, texts[10])]
    table = spark.createDataFrame([(i, t, "en", 1, 5) for i, t in docs], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000, 2, 1):
        rows = Counter((r.doc_id, r.item_id) for r in contamination.contaminated(table, benchmark, item_block=block).collect())
        assert rows == Counter([(0, 1), (1, 2), (1, None), (None, None), (None, None), (5, 2)])
        stay = contamination.drop_contaminated(table, benchmark, item_block=block)
        assert sorted(r.text for r in stay.collect()) == sorted([texts[9], texts[10]]) and stay.columns == table.columns


def test_quality_learns_from_one_text_of_each_id(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    once = quality.fit_quality(docs, labels)
    again = quality.fit_quality(docs.unionByName(docs).unionByName(docs), labels)
    assert np.allclose(once.weights, again.weights) and once.cut == pytest.approx(again.cut)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, once).collect()}
    for r in docs.limit(50).collect():  # the logistic value of the weighted features, shifted to the cut
        x = np.array(quality.features(r.text)) @ once.weights - once.cut
        assert scores[r.doc_id] == pytest.approx(1 / (1 + np.exp(-np.clip(x + np.log(0.7 / 0.3), -30, 30))))


def test_quality_learns_from_every_pair_of_labelled_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):  # made-up texts; poor ones tend to have more digits and capitals
        poor = rng.random() < 0.4
        words = [w.upper() if rng.random() < (0.3 if poor else 0.2) else w for w in prose(rng, rng.randrange(5, 60))]
        rows.append((i, " ".join(words) + " 7" * rng.randrange(9 if poor else 6), None, int(not poor), i))
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.fit_quality(docs, docs)
    learnt = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 != 2]
    x, good = np.array([quality.features(r[1]) for r in learnt]), np.array([r[3] == 1 for r in learnt])
    diff = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        won = 1 / (1 + np.exp(-diff @ weights))
        bend = (diff * (won * (1 - won))[:, None]).T @ diff / len(diff) + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, diff.T @ (won - 1) / len(diff) + 1e-3 * weights)
    assert np.allclose(model.weights, weights, atol=0.01)
    assert model.cut == pytest.approx(np.quantile(x @ model.weights, 1 - good.mean()))


def test_quality_learns_from_a_single_poor_text_among_many(spark):
    ids = spark.range(30_000).where(F.crc32(F.col("id").cast("string").cast("binary")) % 4 != 2)
    last = ids.orderBy(F.xxhash64("id").desc()).first()[0]
    poor = F.col("id") == last
    docs = ids.select(F.col("id").alias("doc_id"), F.when(poor, "7 7 7 7").otherwise("quiet river").alias("text"),
                      F.when(poor, 0).otherwise(1).alias("quality"))
    scores = quality.score_quality(docs, quality.fit_quality(docs, docs))
    assert [r.doc_id for r in scores.where(F.col("score") < quality.ACCEPT).collect()] == [last]


def test_languages_by_plain_profiles(spark):
    def plain_profile(text):
        total = np.zeros(language.DIMENSIONS)
        letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        for i in range(len(letters) - 2):
            bound = np.ones(language.DIMENSIONS)
            for place, letter in enumerate(letters[i:i + 3]):
                signs = np.random.default_rng(ord(letter)).integers(0, 2, language.DIMENSIONS, dtype=np.int8) * 2 - 1
                bound *= np.roll(signs, 2 - place)
            total += bound
        return total

    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdé ", k=60)).strip() for _ in range(20)]
    prototypes = np.stack([plain_profile(t) / np.linalg.norm(plain_profile(t)) for t in texts[:4]])
    table = spark.createDataFrame([(i, t, None, 1, 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(table, list("abcd"), prototypes).collect()}
    for i, text in enumerate(texts):
        cosines = prototypes @ plain_profile(text) / np.linalg.norm(plain_profile(text))
        assert got[i] == ("abcd"[cosines.argmax()], pytest.approx(max(0, cosines.max()), abs=1e-5))


def test_shards_by_plain_counts(spark):
    rng = random.Random(3)
    texts = [rng.choice([None, "", "é", "same text", " ".join(prose(rng, 5))]) for _ in range(500)]
    ids = [rng.choice([None, 3, i]) for i in range(500)]
    rows = shards.shard_documents(spark.createDataFrame([(i, t, None, 1, 1) for i, t in zip(ids, texts)], DOCS)).collect()
    raw = [(t or "").encode() for t in texts]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(b) + 1, zlib.crc32(b)) for i, b in zip(ids, raw))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and set(sizes.values()) == {31, 32}
    assert {(r.shard, r.slot) for r in rows} == {(k, s) for k, n in sizes.items() for s in range(n)}


def test_archives_by_plain_grouping(spark):
    rng = random.Random(4)
    payloads = {key: rng.choice([b"", b"one", b"two\r\n\r\n", b"%d" % key]) for key in range(200)}
    names = b"1 0 x\nURL IP Date Type Length\n"
    files = []
    for low in range(0, 200, 50):
        content = b"filedesc://f 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(names), names)
        for key in range(low, low + 50):
            body = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n%s" % (key, payloads[key])
            content += b"http://a/%d - 20200102030405 text/html %d\n%s\n" % (key, len(body), body)
        files.append((f"f{low}", content))
    index = archives.convert(spark.createDataFrame(files, "name string, content binary"), fresh_dir(spark, "warc"),
                             archives.http_header("X-Id").cast("long"), least_bytes=1)
    rows = {int(r.id): r for r in archives.read_warcs(index).withColumn("id", archives.http_header("X-Id")).collect()}
    first = {}
    for key, payload in payloads.items():
        own = first.setdefault(payload or key, key)
        assert rows[key].record_type == ("response" if own == key else "revisit")
        assert rows[key].refers_to == (None if own == key else rows[own].record_id)
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(payload), archives.digest(payload))


def test_record_files_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(record_files, "SPAN_BYTES", 1_000)
    folder = fresh_dir(spark, "records")
    rows = spark.range(0, 4_000, 1, 4)

    def frame(batch):
        return ((b"%025d" % i.as_py(), 1) for i in batch.column(0))

    index = record_files.write_records(rows, folder, frame, ".records")
    assert index.first().file.startswith(record_files.arrow_uri(qualified_path(spark, folder)))
    schema = record_files.pa.schema([("id", record_files.pa.int64()), ("before", record_files.pa.int64())])

    def parse(data, before):
        return ((int(data[at:at + 25]), before + at // 25) for at in range(0, len(data), 25))

    got = record_files.read_records(index, parse, "id long, before long", schema)
    assert got.select(F.spark_partition_id()).distinct().count() > 10
    assert got.where("id = before").count() == 4_000
    assert record_files.arrow_uri("s3a://bucket/a") == "s3://bucket/a" and record_files.arrow_uri("file:/a") == "file:///a"


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    path = token_records.os.path.join(token_records.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert licences.licence_scan(docs).count() == exact_copies.exact_groups(docs).count() == 0
    assert exact_copies.drop_exact_copies(docs).count() == pieces.encode(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
    assert quality.drop_poor_documents(docs, docs).count() == quality.score_quality(docs, quality.fit_quality(docs, docs)).count() == 0
    assert contamination.contaminated(docs, items).count() == contamination.drop_contaminated(docs, items).count() == 0
    some = items.withColumnRenamed("item_id", "doc_id")
    assert contamination.contaminated(some, items.limit(0)).count() == 0 and contamination.drop_contaminated(some, items.limit(0)).count() == 1
    assert language.identify_languages(docs, *language.fit_languages(docs)).count() == 0
    index = token_records.write_token_records(docs, fresh_dir(spark, "records"), path)
    assert token_records.read_token_records(index).count() == 0
    none = spark.createDataFrame([], "name string, content binary")
    assert archives.read_warcs(archives.convert(none, fresh_dir(spark, "warc"), F.col("uri"))).count() == 0

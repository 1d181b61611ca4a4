"""Corpus operators on small tables built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from conftest import duck_for
from linkflow.llm import contamination, exact_copies, language, licences, pieces, quality, shards, simhash, token_records
from linkflow.llm.archives import convert, digest, http_header, parse_arc, read_warcs
from linkflow.operators.components import component_roots
from linkflow.runtime import fresh_dir

SCHEMA = "doc_id long, text string, keep_id string, kept int, lang string"
WORDS = "river stone quiet lamp winter garden copper violet harbor meadow candle engine".split()


def table(spark, texts, ids=None):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 7, "en") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


ODD = [None, "", "  ", "a", "a", "a  a", "a\t\na", "é " * 3, prose(1, 30_000), prose(2), prose(2)]
ODD_IDS = [0, 1, 2, 3, 3, 5, 6, None, 8, 9, 10]


def test_exact_groups_and_hash_collisions(spark):
    docs = table(spark, ODD, ODD_IDS)
    for content_hash in (exact_copies.md5_bytes, lambda text: F.substring(text, 1, 1)):
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_groups(docs, content_hash).collect()}
        assert got == {(0, 0, 2, True), (1, 0, 2, False), (2, 2, 1, True), (3, 3, 2, True), (5, 5, 2, True),
                       (6, 5, 2, False), (None, None, 1, True), (8, 8, 1, True), (9, 9, 2, True), (10, 9, 2, False)}
    first = exact_copies.exact_groups(table(spark, ["a \n b"])).first()
    assert first.text_sha256 == hashlib.sha256(b"a b").hexdigest()
    stay = exact_copies.drop_exact_copies(docs)
    assert stay.columns == docs.columns
    assert Counter(r.doc_id for r in stay.collect()) == Counter([0, 2, 3, 5, None, 8, 9])


def test_exact_groups_match_sql(spark, sf01):
    want = set(duck_for(sf01, ).execute(exact_copies.EXACT_COPIES_SQL.replace(
        "FROM documents", f"FROM read_parquet('{sf01}/documents.parquet')")).fetchall())
    assert set(map(tuple, exact_copies.exact_copy_report(spark, sf01).collect())) == want


def test_fingerprint_definition():
    words = "One two  THREE four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(2)]
    assert simhash.fingerprint("One two  THREE four") == hashes[0] & hashes[1]
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("crowded", [64, 1])
@pytest.mark.parametrize("distance", [0, 2, 4])
def test_links_connect_all_close_fingerprints(spark, crowded, distance):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = {int(b) for b in base} | {0, 1, 3}
    for b in base[:20]:
        for _ in range(6):
            values.add(int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 6), replace=False)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = simhash.fingerprint_links(prints, distance, crowded).collect()
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(apart(r.a, r.b) <= distance for r in links)
    find = {v: v for v in signed}

    def merge(pairs):
        label = dict(find)
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != label[b]
                label[a] = label[b] = low
        return label
    close = [(a, b) for a in signed for b in signed if a < b and apart(a, b) <= distance]
    assert merge([(r.a, r.b) for r in links]) == merge(close)


def test_near_duplicates_of_odd_rows(spark):
    docs = table(spark, ODD, ODD_IDS)
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == len(ODD)
    assert {r.component_id for r in groups if r.fingerprint == "0" * 16} == {0}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = component_roots(edges.union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long")), "a", "b")
    assert {(r.node, r.root) for r in roots.collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_contamination_finds_passages_and_near_copies(spark):
    items = [prose(k, 60) for k in range(5)] + ["tiny item here", None, ""]
    changed = items[1].split()
    changed[30] = "other"
    texts = [f"{prose(50)} {items[0].upper()}, {prose(51)}", f"{prose(52)} {' '.join(changed)}", prose(53), None, "",
             f"x tiny; item here y {items[2]}", " ".join(items[3].split()[:30])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (2_000, 2):
        found = contamination.contaminated(table(spark, texts), benchmark, item_block=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 5), (5, 2)}
    assert {r.doc_id: r.similarity for r in found}[1] == pytest.approx(51 / 61)
    assert sorted(r.doc_id for r in contamination.drop_contaminated(table(spark, texts), benchmark).collect()) == [2, 3, 4, 6]


def test_contamination_of_documents_shorter_than_an_item():
    items = [prose(k, 64).split() for k in range(200)]
    index = contamination.ItemIndex([(k, " ".join(words)) for k, words in enumerate(items)])
    for k, words in enumerate(items):
        assert index.matches(" ".join(words[:-2])) == {k: (58 / 60, 0, 62)}
        assert index.matches(" ".join(words[12:])) == {k: (48 / 60, 0, 52)}
        assert index.matches(" ".join(words[13:])) == {}


def test_quality_on_held_out_rows(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality.quality_report(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    docs = table(spark, ODD, ODD_IDS)
    assert quality.drop_poor_documents(docs, labels.limit(0)).count() == len(ODD)


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark, sf01):
    clean, item = prose(60), prose(61, 60)
    docs = table(spark, [clean, item, clean, item, clean], [None, None, 1, 1, 2])
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    stay = contamination.drop_contaminated(docs, benchmark)
    assert stay.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in stay.collect()) == Counter([(None, clean), (1, clean), (2, clean)])
    given, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    one_id = given.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))).unionByName(given)
    model = quality.fit_quality(one_id, labels)
    want = quality.score_quality(one_id, model).where(F.col("score") >= quality.ACCEPT).count()
    assert 0 < want < one_id.count() and quality.drop_poor_documents(one_id, labels).count() == want


def test_near_duplicates_are_judged_by_row(spark):
    a, b, c = prose(20), prose(21), prose(22)
    rows = [(5, a), (5, a), (3, b), (5, b), (None, c), (None, prose(23)), (None, b)]
    docs = table(spark, [t for _, t in rows], [i for i, _ in rows]).withColumnRenamed("lang", "hash")
    stay = simhash.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in stay.collect()) == Counter([(5, a), (3, b), (None, c), (None, prose(23))])


def test_pieces_do_not_depend_on_chunks(spark):
    rng = random.Random(5)
    texts = ["", None, "hello world", "  two  spaces\n", "▁ itself", "漢字 😀", "nospaces" * 40, "=" * 77, " " * 70, "a" * 200]
    texts += ["".join(rng.choice(letters) for _ in range(300)) for letters in ("ab ▁é\n", "abcdefgh", "thein", "aab") for _ in range(6)]
    docs = table(spark, texts).withColumnRenamed("lang", "_row")
    cuts = [pieces.encode(docs, chunk=n) for n in (1 << 20, 64, 37, 5)]
    assert cuts[0].columns == cuts[1].columns == [*docs.columns, "pieces", "exact"]
    whole, *split = ({r.doc_id: tuple(r.pieces) for r in cut.collect()} for cut in cuts)
    assert all(ids == whole for ids in split)
    assert all(r.exact for cut in cuts for r in cut.collect())
    back = {r.doc_id: r.t for r in cuts[1].select("doc_id", pieces.decoded(F.col("pieces")).alias("t")).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.encode_and_verify(docs.limit(0)).count() == 0


def test_best_cut_against_all_cuts():
    words = pieces.vocabulary(pieces.default_model())

    def best(text):
        return max((words.scores[text[:n]][0] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in words.scores),
                   default=0.0 if not text else float("-inf"))
    for text in (" token", " thereof", "   x", " banana"):
        assert words.best(text)[0][-1] == best(text)


def test_licence_places_match_sql(spark, sf01):
    want = duck_for(sf01).execute(licences.NAMED_LICENCES_SQL.replace(
        "FROM documents", f"FROM read_parquet('{sf01}/documents.parquet')")).fetchall()
    got = licences.licence_report(spark, sf01).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert set(map(tuple, got.collect())) == set(want)


def test_licences_of_odd_rows(spark):
    texts = [None, "", "MIT License, mit-license", "gnu general public", "cc by-nc", "x " * 50_000 + "Apache License"]
    rows = {r.doc_id: r for r in licences.licence_scan(table(spark, texts)).collect()}
    assert [rows[i].n_base for i in range(6)] == [0, 0, 2, 0, 1, 1]
    assert (rows[2].first_word, rows[2].last_word, rows[4].labels, rows[5].first_word) == (0, 2, "cc-by,cc-by-nc", 50_000)
    assert rows[0].score == 0 and all(0 <= r.score <= 1 for r in rows.values())


def test_language_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.language_report(spark, sf01).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = language.identify_languages(table(spark, [None, "", "12 !"]), ["en"], np.ones((1, language.DIMENSIONS)))
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_token_records_read_back(spark, tmp_path):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Hello, World's end. <|endoftext|>", "<|ENDOFTEXT|>", "a\x1cb\x85c\xa0d é", "don't DON'T.", "a...b,,c! ?"]
    start, want = 0, set()
    for i, text in enumerate(texts):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    index = token_records.write_token_records(table(spark, texts), fresh_dir(spark, "records"), path)
    assert set(map(tuple, token_records.read_token_records(index).collect())) == want
    damaged = bytearray(token_records.framed(b"payload"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        list(token_records.unframed(bytes(damaged)))


def test_arc_versions_and_revisits(spark):
    def archive(version, records):
        names = b"1 0 x\nURL IP Date Type Length\n" if version == 1 else b"2 0 x\nURL IP Date Type Code Sum Loc Off File Length\n"
        more = b"" if version == 1 else b" 200 - - 0 f"
        out = b"filedesc://f 0.0.0.0 20200102030405 text/plain%s %d\n%s\n" % (more, len(names), names)
        for key, payload in records:
            body = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n%s" % (key, payload)
            address = b"-" if key == 4 else b"1.2.3.%d" % key
            out += b"http://a/%d %s 20200102030405 text/html%s %d\n%s\n" % (key, address, more, len(body), body)
        return out
    files = [("a", archive(1, [(3, b"same"), (1, b"line\n\r\n\r\nline")])), ("b", archive(2, [(2, b"same"), (4, b"")]))]
    index = convert(spark.createDataFrame(files, "name string, content binary"), fresh_dir(spark, "warc"),
                    http_header("X-Id").cast("long"))
    rows = {int(r.id): r for r in read_warcs(index).withColumn("id", http_header("X-Id")).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert {k: r.ip_address for k, r in rows.items()} == {1: "1.2.3.1", 2: "1.2.3.2", 3: "1.2.3.3", 4: None}
    assert rows[3].refers_to == rows[2].record_id and rows[3].payload_digest == digest(b"same") and rows[3].payload_bytes == 4
    with pytest.raises(ValueError):
        list(parse_arc(files[0][1][:-5]))


def test_arc_heads_end_at_the_first_empty_line(spark):
    names = b"1 0 x\nURL IP Date Type Length\n"
    content = b"filedesc://f 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(names), names)
    ends = [b"\r\n", b"\n"]
    for key, end in enumerate(ends):
        body = end.join([b"HTTP/1.1 200 OK", b"X-Id: %d" % key, b"", b"page %d\n\nmore\r\n\r\nend" % key])
        content += b"http://a/%d 1.2.3.4 20200102030405 text/html %d\n%s\n" % (key, len(body), body)
    index = convert(spark.createDataFrame([("a", content)], "name string, content binary"), fresh_dir(spark, "warc"),
                    http_header("X-Id").cast("long"))
    rows = {r.uri: r for r in read_warcs(index).collect()}
    for key, end in enumerate(ends):
        row = rows[f"http://a/{key}"]
        assert row.record_type == "response" and row.payload_digest == digest(b"page %d\n\nmore\r\n\r\nend" % key)
        assert row.http_head == f"HTTP/1.1 200 OK{end.decode()}X-Id: {key}"


def test_linked_groups_that_fit_end_in_one_shard(spark):
    links = spark.range(6_000).where("id % 4 > 0").select((F.col("id") - F.col("id") % 4).alias("a"), F.col("id").alias("b"))
    placed = shards.propagate(links, limit=5_000).groupBy(F.floor(F.col("node") / 4)).agg(F.countDistinct("shard").alias("n"))
    assert {r.n: r["count"] for r in placed.groupBy("n").count().collect()} == {1: 1_500}


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = [None, ""] + [f"text {i % 40}" for i in range(200)] + ["hot"] * 100
    rows = shards.shard_documents(table(spark, texts), shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    kept = Counter(len({r.shard for r in rows if r.text_crc32 == c}) for c in {r.text_crc32 for r in rows})
    assert kept[1] >= 0.7 * sum(kept.values())
    assert shards.shard_documents(table(spark, texts).limit(0)).count() == 0

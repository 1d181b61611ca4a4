"""Token counts against the tokenizers' own. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from linkflow.llm import token_counts
from linkflow.runtime import fresh_dir

PARTS = ["Don't", "stop", "...", " ", "  ", "\t", "\n\n", " ", "\x0b", "été", "é", "́", "漢字", "😀", "12345", "<|endoftext|>",
         "<|ENDOFTEXT|>", "I'LL", "x'", "'s", " ", "ſt", "K", "İ", "--", "\x1c", "\x85"]


def library_counts(path, texts):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return [len(ids) for ids in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    from tokenizers import Tokenizer
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def docs_of(spark, texts, ids=None):
    rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(600)]
    texts += [None, "", " ", "word " * 40_000, "a b", "a  b", "a\nb", "a b"]
    ids = [*range(len(texts) - 3), None, 7, 7]
    got = token_counts.count_tokens(docs_of(spark, texts, ids), path, fresh_dir(spark, "counts"))
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    want = Counter(zip(ids, (len((t or "").encode()) for t in texts), library_counts(path, texts)))
    assert Counter(map(tuple, got.collect())) == want


def test_only_distinct_misses_are_encoded(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = fresh_dir(spark, "counts")
    version = token_counts.tokenizer_version(path)
    encoded, plain = [], token_counts._encoded

    def noted(texts, tokenizer_file):
        encoded.append(sorted(r.text for r in texts.collect()))
        return plain(texts, tokenizer_file)

    monkeypatch.setattr(token_counts, "_encoded", noted)
    first = [f"text {i}" for i in range(40)]
    count = lambda texts: {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs_of(spark, texts), path, cache).collect()}
    assert count([*first, "text  3", "text\n4"]) == dict(enumerate([3 if i > 9 else 2 for i in range(40)] + [2, 2]))
    assert count(first) == count(first) and count([]) == {}
    assert count([*first, "new text", "new\ttext"])[41] == 2
    assert encoded == [sorted(first), ["new text"]]
    # What an unfinished run wrote does not count, and a digest that two runs counted is one row.
    spark.createDataFrame([(b"x", 5)], "digest binary, n_tokens long").write.parquet(f"{cache}/{version}/run.2")
    spark.createDataFrame([(b"x", 5)], "digest binary, n_tokens long").write.parquet(f"{cache}/{version}/run.3")
    spark.createDataFrame([(b"y", 5)], "digest binary, n_tokens long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{cache}/{version}/run.4")
    assert token_counts.cached_counts(spark, cache, version).count() == 42

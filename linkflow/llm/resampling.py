"""Importance resampling: draw documents so that their words come to resemble those of a target corpus.

Features are runs of consecutive words, each hashed into one of ``buckets`` buckets. A bucket's gain says how
much more often the target has it than the documents do, and a document weighs the mean gain of its
features. Adding Gumbel noise to the weights and keeping the highest sums draws without replacement, with
chances in proportion to the exponential of the weight. The noise depends on the seed and the doc_id alone.

Texts are read twice, once to count buckets and once to weigh, and never shuffled. Either pass interns the
features of about ``_BLOCK`` occurrences at a time in an open-addressed table (``GramTable``). Scores are
ranked by ranges, so no task sees more than its share of them.

Words are runs of ASCII letters and digits and of any characters beyond ASCII, in lower case. Defined
results: null and wordless texts have no features, weight 0 and are never drawn; rows that repeat a doc_id
get the same noise and are drawn each; a null doc_id draws its noise as an empty id and comes last among
equal scores; without documents or without a target all counts are zero, which the smoothing allows for.
Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.contamination import words_of
from linkflow.llm.tables import read_text_table
from linkflow.operators.positions import with_position
from linkflow.runtime import checkpoint

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
_BLOCK = 1 << 18


class GramTable:
    """The n-grams of some occurrences, each in one slot of an open-addressed table.

    Keys are XXH64 hashes; an n-gram tries the slot that its hash names and then the next ones. It shares a
    slot only with n-grams of the same bytes, so hashes that clash do no harm. ``slot`` has the slot of every
    occurrence; ``bucket`` and ``count`` have a value for every slot."""

    def __init__(self, grams: list[bytes], buckets: int, key=xxhash.xxh64_intdigest):
        keys = np.fromiter(map(key, grams), dtype=np.uint64, count=len(grams))
        size = 1 << (2 * len(grams)).bit_length()  # at most half full
        texts = np.empty(len(grams), dtype=object)
        texts[:] = grams
        holder = np.full(size, -1, dtype=np.int64)  # the occurrence that took the slot
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(grams))
        while len(left):
            at = self.slot[left]
            free = holder[at] < 0
            holder[at[free]] = left[free]  # where several want a slot, one gets it
            own = holder[at]
            same = keys[own] == keys[left]
            same[same] = texts[own[same]] == texts[left[same]]
            left = left[~same]
            self.slot[left] = (self.slot[left] + 1) & (size - 1)
        taken = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, dtype=np.int64)
        self.bucket[taken] = np.fromiter(map(crc32, texts[holder[taken]]), dtype=np.int64, count=len(taken)) % buckets
        self.count = np.bincount(self.slot, minlength=size)


def _grams(texts: pa.Array, longest: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The n-grams of a batch in blocks, with the number of each one's text; and all texts' word counts."""
    grams: list[bytes] = []
    owners: list[tuple[int, int]] = []
    n_words = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = words_of(text.as_py())
        n_words[i] = len(words)
        for low in range(0, len(words), _BLOCK):
            for n in range(1, longest + 1):
                runs = zip(*(words[low + k:low + _BLOCK + k] for k in range(n)))
                before = len(grams)
                grams.extend(map(b" ".join, runs) if n > 1 else words[low:low + _BLOCK])
                owners.append((i, len(grams) - before))
            if len(grams) >= _BLOCK:
                yield grams, np.repeat(*np.array(owners).T), n_words
                grams, owners = [], []
    yield grams, np.repeat(*np.array(owners, dtype=np.int64).reshape(-1, 2).T), n_words


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for grams, _, _ in _grams(batch.column(0), longest):
                table = GramTable(grams, buckets)
                np.add.at(counts, table.bucket, table.count)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in sums.collect():  # a row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in ``target`` over that in ``docs``."""
    own, wanted = (list(map(int, bucket_counts(d, buckets, longest))) for d in (docs, target))
    own_total, wanted_total = sum(own) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * own_total / ((s + 1) * wanted_total)))
                     for s, t in zip(own, wanted)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean gain of every document's features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch), dtype=np.int64)
            features = np.zeros(len(batch), dtype=np.int64)
            for grams, owner, n_words in _grams(batch.column(1), longest):
                table = GramTable(grams, len(gains))
                np.add.at(total, owner, gains[table.bucket][table.slot])
                features += np.bincount(owner, minlength=len(batch))
            columns = [n_words, features, total // np.maximum(features, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` counts those drawn from 1.

    ``percent`` of the documents with at least ``least_words`` words are drawn."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpoint(weigh(docs, bucket_gains(docs, target, buckets, longest), longest).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = F.struct(~able, -F.col("score"), F.col("doc_id").isNull(), "doc_id", "n_features", "weight")
    placed = with_position(scored.withColumn("order", order), "order")
    rank = F.when(able & (F.col("position") < drawn), F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the corpus that resembles the benchmark texts; the decision for every document."""
    return resample(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))

"""Benchmark decontamination: passages of benchmark items inside documents, found by SimHash windows.

For every item length L the windows of L words of a document are candidates for the items of that
length. A window's SimHash comes from running sums of the words' hash bits, so each costs the same
whatever L is. ``RADIUS`` differing bits over four 16-bit blocks leave at least one block with at most
a quarter of them, so an index that lists every block value within that many flips of an item's
block finds every item within the radius by four look-ups. Candidates are verified by the exact
weighted similarity of their five-word shingles: summed minimum over summed maximum of the counts.

A window can only reach the similarity if that share of its shingles occurs in some item of its
length, so windows with fewer are never fingerprinted; this drops nothing that could pass.

A document with fewer words than an item is compared with it as a whole. That is one window, so the
items that share enough shingles with it are looked up directly, without fingerprints.

Documents are read in one Arrow pass without a shuffle. The items travel with the function in blocks
of about ``ITEM_BLOCK``. A larger benchmark takes one pass per block, whose matches are stored before the
next block is built, so memory does not grow with the benchmark.

Words are runs of ASCII letters and digits and of any other characters beyond ASCII, in lower case.
Defined results: null or wordless texts and items match nothing; an item of fewer than five words is
one shingle; a document too short for one of an item's shingles does not match it; an item that repeats
an id is searched for each of its texts and the best match counts; items without an id are items of their
own; rows that repeat a doc_id are searched each; an empty table on either side gives no matches. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import read_text_table
from linkflow.runtime import fresh_dir, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
ITEM_BLOCK = 2_000
_BLOCKS, _WIDTH = 4, 16
_SPAN = 1 << 14
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit value per run of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        out = (out + hashes[k:k + len(out)]) * _PRIME
    return out


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the words' hash bits, each counted as +1 or -1; row 0 is zero."""
    mixed = (hashes + np.uint64(1)) * _PRIME
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    bits = np.unpackbits(mixed.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(2 * bits.astype(np.int8) - 1, axis=0, dtype=np.int32, out=sums[1:])
    return sums


def _blocks(sums: np.ndarray) -> np.ndarray:
    """The SimHash of each row of bit sums as four 16-bit blocks."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u2")


def similarity(a: list[bytes], b: list[bytes], size: int = SHINGLE_WORDS) -> float:
    """Weighted Jaccard similarity of two word lists' shingles."""
    size = max(1, min(size, len(a), len(b)))
    x, y = (Counter(tuple(w[i:i + size]) for i in range(len(w) - size + 1)) for w in (a, b))
    both = (x & y).total()
    return both / max(1, x.total() + y.total() - both)


class ItemIndex:
    """Benchmark items by length, with their shingles and a multi-index over their SimHashes."""

    def __init__(self, items: list[tuple[object, str | None]], shingle_words: int = SHINGLE_WORDS,
                 radius: int = RADIUS):
        found = [(key, words_of(text)) for key, text in items]
        self.items = [(key, words) for key, words in found if words]
        self.size = shingle_words
        hashed = [_hashes(words) for _, words in self.items]
        self.lengths = np.array([len(h) for h in hashed], dtype=np.int64)
        self.known = []
        for size in sorted({min(len(h), shingle_words) for h in hashed}):
            own = [(len(h), _shingles(h, size)) for h in hashed if min(len(h), shingle_words) == size]
            known = np.unique(np.concatenate([x for _, x in own]))
            holds = {n: np.isin(known, np.concatenate([x for m, x in own if m == n])) for n in {n for n, _ in own}}
            numbers = [i for i, h in enumerate(hashed) if min(len(h), shingle_words) == size]
            pairs = [np.unique(x) for _, x in own]
            values, holders = np.concatenate(pairs), np.repeat(numbers, [len(x) for x in pairs])
            order = np.argsort(values, kind="stable")
            starts = np.append(np.searchsorted(values[order], known), len(values))
            self.known.append((size, known, holds, starts, holders[order]))
        prints = np.array([_blocks(_sums(h)[-1:])[0] for h in hashed], dtype=np.uint16).reshape(-1, _BLOCKS)
        flips = np.array([sum(1 << b for b in chosen) for r in range(radius // _BLOCKS + 1)
                          for chosen in combinations(range(_WIDTH), r)], dtype=np.uint16)
        self.slots = []
        for k in range(_BLOCKS):
            near = (prints[:, k, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            ends = np.searchsorted(near[order], np.arange(1 << _WIDTH), side="right")
            self.slots.append((ends, (order // len(flips)).astype(np.int32)))
        self.prints, self.radius = prints, radius

    def candidates(self, blocks: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """(row, item) for every item of ``length`` words within the radius of a row of ``blocks``."""
        for k, (ends, items) in enumerate(self.slots):
            for row, key in enumerate(blocks[:, k]):
                own = items[ends[key - 1] if key else 0:ends[key]]
                own = own[self.lengths[own] == length]
                apart = np.bitwise_count(self.prints[own] ^ blocks[row])
                for item in own[apart.sum(1) <= self.radius]:
                    yield row, int(item)

    def longer(self, n_words: int, size: int, held: np.ndarray, least: float) -> np.ndarray:
        """The items of more than ``n_words`` words that can be similar to a whole document of so many, given
        the items that hold each of its shingles."""
        shared = np.bincount(held, minlength=len(self.items))
        return np.flatnonzero((self.lengths > n_words) & (shared >= least * (self.lengths - size + 1) - 1e-9))

    def matches(self, text: str | None, least: float = SIMILARITY) -> dict[object, tuple[float, int, int]]:
        """For every item that ``text`` contains: (similarity, first word, words) of the best window."""
        words, best = words_of(text), {}
        hashes = _hashes(words)

        def compare(item: int, start: int, length: int) -> None:
            key, wanted = self.items[item]
            score = similarity(words[start:start + length], wanted, self.size)
            if score >= least and (key not in best or (score, -start) > (best[key][0], -best[key][1])):
                best[key] = (score, start, length)

        for size, known, holds, first, holders in self.known:
            shingles = _shingles(hashes, size)
            if not len(shingles):
                continue
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            places = np.flatnonzero(known[at] == shingles)
            at = at[places]
            if len(places) >= max(1, least * len(shingles) - 1e-9) and len(words) < self.lengths.max():
                held = np.concatenate([holders[first[k]:first[k + 1]] for k in at])
                for item in self.longer(len(words), size, held, least):
                    compare(int(item), 0, len(words))
            for length, held in holds.items() if len(places) else ():
                n = length - size + 1
                need = math.ceil(least * n - 1e-9)
                own = places[held[at]]
                if len(own) < need or length > len(words):
                    continue
                hits = np.zeros(len(shingles) + 1, dtype=np.int64)
                hits[own + 1] = 1
                hits = np.cumsum(hits)
                starts = np.flatnonzero(hits[n:] - hits[:-n] >= need)
                for low in np.unique(starts // _SPAN) * _SPAN:
                    own = starts[(starts >= low) & (starts < low + _SPAN)]
                    sums = _sums(hashes[own[0]:own[-1] + length])
                    blocks = _blocks(sums[own - own[0] + length] - sums[own - own[0]])
                    for row, item in set(self.candidates(blocks, length)):
                        compare(item, int(own[row]), int(length))
        return best


def item_blocks(benchmark: DataFrame, item_block: int) -> list[DataFrame]:
    """The distinct items in blocks of about ``item_block``; all texts of an id are in the same one."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    blocks = max(1, math.ceil(items.count() / item_block))
    place = F.when(F.col("item_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("item_id"))
    return [items.where(F.pmod(place, F.lit(blocks)) == block) for block in range(blocks)]


def item_index(items: DataFrame) -> ItemIndex:
    """The index of one block. Its keys are (item_id, number), where only items without an id have a number."""
    return ItemIndex([((r["item_id"], n if r["item_id"] is None else 0), r["text"]) for n, r in enumerate(items.collect())])


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY,
                 item_block: int = ITEM_BLOCK) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): every benchmark item found in a document."""
    id_kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_kind}, item_id {item_kind}, similarity double, first_word long, n_words long"
    texts = docs.select("doc_id", F.col("text").cast("string"))
    item_arrow = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            target = None
            for batch in batches:
                rows = [(doc.as_py(), key[0], *found) for doc, text in zip(batch.column(0), batch.column(1))
                        for key, found in index.matches(text.as_py(), least).items()]
                target = target or pa.schema([batch.schema.field(0).with_name("doc_id"), ("item_id", item_arrow),
                                              ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

        return texts.mapInArrow(run, schema)

    return _by_block(lambda items: search(item_index(items)), item_blocks(benchmark, item_block))


def _by_block(search: Callable[[DataFrame], DataFrame], blocks: list[DataFrame]) -> DataFrame:
    """The results of all blocks together; where there are several, each is stored before the next begins."""
    if len(blocks) == 1:
        return search(blocks[0])
    spark = blocks[0].sparkSession
    folder = fresh_dir(spark, "benchmark-blocks")
    paths = [f"{folder}/{number}" for number in range(len(blocks))]
    for items, path in zip(blocks, paths):
        write_table(search(items), path)
    return spark.read.parquet(*paths)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns. Every row is judged by
    its own text, also when ids are null or repeated."""
    def free_of(items: DataFrame) -> Column:
        index = item_index(items)

        def free(texts: pa.Array) -> pa.Array:
            return pa.array([not index.matches(t.as_py()) for t in texts], pa.bool_())

        return F.arrow_udf(free, "boolean")(F.col("text").cast("string"))

    blocks = item_blocks(benchmark, item_block)
    if len(blocks) == 1:
        return docs.where(free_of(blocks[0]))
    key = [F.col("doc_id").alias("found_id"), F.xxhash64("text").alias("found_hash")]
    found = _by_block(lambda items: docs.where(~free_of(items)).select(*key), blocks).distinct()
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the similarity."""
    return contaminated(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))

"""Ranked search: the documents that score highest for each of many word queries.

A document's score is the sum, over the query's terms, of the term's weight times a share that grows with
the term's occurrences and shrinks with the document's length. All of it is integer arithmetic but for the
logarithm in the weights, so scores are the same on every machine.

1. One pass over the texts counts documents, terms and, for every term of a query, the documents with it.
2. A second pass scores. Documents come in blocks. Every query term has a bitmap of the block's documents
   that hold it; the bitmaps of a query's terms, turned on their side, give each document its presence mask,
   the set of terms it matches. Documents with the same mask form a group. No document of a group can score
   more than the mask's terms at their highest shares, so groups are scored by descending maximum until the
   next maximum is below the score that a document needs to be among the best. Nothing that could be among
   them is left out, and common words cost little.
3. Every task keeps the best documents of each query over all its blocks; these few rows are then ranked.

Texts are never shuffled. Queries are handled in blocks of about ``BLOCK_TERMS`` terms, each with its own
passes and its own result table, so the driver and the tasks never hold more than one block.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII, in lower case. Defined
results: null and wordless texts match nothing and count nowhere; a query whose id repeats asks for the
terms of all its texts; rows that repeat a doc_id are ranked each; of equal scores the smaller doc_id comes
first and a null one last; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.contamination import words_of
from linkflow.llm.tables import read_text_table
from linkflow.runtime import checkpoint, fresh_dir, write_table

TOP = 50
BLOCK_TERMS = 50_000
_DOCS, _CHARS = 4_096, 1 << 23
_STEP = 256
_DOCUMENTS, _WORDS = b"", b" "  # no term is empty or holds a space, so these name the totals


class Best:
    """The best (score, doc_id) rows of one query so far."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.ids, self.named = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids, named = (np.concatenate(pair) for pair in (
            (self.scores, scores[good]), (self.ids, ids[good]), (self.named, named[good])))
        order = np.lexsort((ids, ~named, -scores))[:self.top]
        self.scores, self.ids, self.named = scores[order], ids[order], named[order]


class Block:
    """Some documents' query terms: postings with their shares of the score, and a bitmap for each term."""

    def __init__(self, ids: list[int | None], found: list[np.ndarray], lengths: list[int], documents: int, words: int):
        self.ids = np.array([i or 0 for i in ids], dtype=np.int64)
        self.named = np.array([i is not None for i in ids])
        self.size = len(ids)
        owner = np.repeat(np.arange(self.size), [len(f) for f in found])
        # Ascending by term, then by document.
        self.places, times = np.unique(np.concatenate(found) * self.size + owner, return_counts=True)
        holder = self.places % self.size
        relative = np.array([50 + 50 * n * documents // words for n in lengths], dtype=np.int64)
        self.shares = 1_000_000_000 * times // (1000 * times + 20 * relative[holder])
        self.terms, self.first = np.unique(self.places // self.size, return_index=True)
        self.most = np.maximum.reduceat(self.shares, self.first) if len(self.first) else self.shares
        width = -(-self.size // 8)
        row = np.repeat(np.arange(len(self.terms)), np.diff(np.append(self.first, len(self.places))))
        self.bitmaps = np.zeros(len(self.terms) * width, dtype=np.uint8)
        at, start = np.unique(row * width + holder // 8, return_index=True)
        if len(at):
            self.bitmaps[at] = np.bitwise_or.reduceat((1 << holder % 8).astype(np.uint8), start)
        self.bitmaps = self.bitmaps.reshape(-1, width)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add this block's documents to the ``best`` of a query of ascending ``terms``."""
        rows = np.searchsorted(self.terms, terms)
        rows[rows == len(self.terms)] = 0
        present = self.terms[rows] == terms if len(self.terms) else np.zeros(len(terms), bool)
        terms, weights, rows = terms[present], weights[present], rows[present]
        if not len(terms) or int(weights @ self.most[rows]) < best.least():
            return
        matched = np.unpackbits(self.bitmaps[rows], axis=1, count=self.size, bitorder="little")
        packed = np.ascontiguousarray(np.packbits(matched, axis=0).T)
        _, member, group = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
        limits = (weights * self.most[rows]) @ matched[:, member]  # the highest score of each mask
        order = np.argsort(-limits, kind="stable")
        documents = np.argsort(np.argsort(order)[group], kind="stable")
        ends = np.cumsum(np.bincount(group)[order])
        done = 0
        while done < len(order) and limits[order[done]] >= best.least():
            low = ends[done - 1] if done else 0
            until = int(np.searchsorted(ends, low + _STEP)) + 1
            own = documents[low:ends[min(until, len(order)) - 1]]
            which, doc = np.nonzero(matched[:, own])
            shares = self.shares[np.searchsorted(self.places, terms[which] * self.size + own[doc])]
            scores = np.zeros(len(own), dtype=np.int64)
            np.add.at(scores, doc, weights[which] * shares)
            best.add(scores, self.ids[own], self.named[own])
            done = until


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def count_terms(docs: DataFrame, wanted: Iterable[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all terms, and for each wanted term the documents with it."""
    wanted = frozenset(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                words = words_of(text.as_py())
                found.update(wanted.intersection(words))
                found[_DOCUMENTS] += bool(words)
                found[_WORDS] += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    sums = _rows(docs).mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {bytes(r["term"]): r["n"] for r in sums.collect()}  # at most a row per wanted term
    return counts.pop(_DOCUMENTS, 0), counts.pop(_WORDS, 0), counts


def _best_per_task(docs: DataFrame, queries: dict[object, list[bytes]], top: int, id_field: pa.Field, id_kind: str) -> DataFrame:
    """(item_id, doc_id, score): every task's best documents of each query."""
    documents, words, holding = count_terms(docs, {t for terms in queries.values() for t in terms})
    number = {term: i for i, term in enumerate(sorted(holding))}
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in number], dtype=np.int64)
    asked = [np.array(sorted(number[t] for t in terms if t in number), dtype=np.int64) for terms in queries.values()]
    keys = pa.array(queries.keys(), id_field.type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in asked]
        ids: list = []
        found: list[np.ndarray] = []
        lengths: list[int] = []
        held = 0

        def close() -> None:
            block = Block(ids, found, lengths, documents, words)
            for terms, own in zip(asked, best):
                block.search(terms, weight[terms], own)
            ids.clear(), found.clear(), lengths.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = words_of(text.as_py())
                if not own:
                    continue
                ids.append(doc_id)
                lengths.append(len(own))
                found.append(np.array([number[w] for w in own if w in number], dtype=np.int64))
                held += len(own)
                if len(ids) == _DOCS or held > _CHARS:
                    close()
                    held = 0
        if ids:
            close()
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(np.repeat(np.arange(len(best)), sizes))),
                 pa.array(np.concatenate([b.ids for b in best]), mask=~np.concatenate([b.named for b in best])),
                 pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"])

    return _rows(docs).mapInArrow(run, f"item_id {id_kind}, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of every query (item_id, text) of ``items``."""
    spark = docs.sparkSession
    id_kind = items.schema["item_id"].dataType.simpleString()
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    term = F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"))))
    queries = checkpoint(items.select("item_id", term.alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    id_field = queries.select("item_id").limit(0).toArrow().schema.field(0)
    blocks = math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    folder, tables = fresh_dir(spark, "ranked-search"), []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if own:
            rows = _best_per_task(docs, {r["item_id"]: [t.encode() for t in r["terms"]] for r in own}, top, id_field, id_kind)
            ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            tables.append(f"{folder}/{block}")
            write_table(ranked.select("item_id", "rank", "doc_id", "score"), tables[-1])
    return spark.read.schema(f"item_id {id_kind}, rank int, doc_id long, score long").parquet(*tables) if tables else \
        spark.createDataFrame([], f"item_id {id_kind}, rank int, doc_id long, score long")


def benchmark_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of the corpus that rank highest for every benchmark item."""
    return best_documents(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))

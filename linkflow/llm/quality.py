"""Document quality by pairwise ranking: a Bradley-Terry model on features of the text's form.

A good and a poor labelled document form a preference pair. The model gives every document a score
``w . x`` and fits ``w`` so that the logistic loss of the score differences is smallest, which needs
no intercept. The cut is a quantile of the fitted documents' scores: the share that is labelled poor
lies below it. ``score`` in (0, 1) is the logistic value shifted so that the cut falls on
``ACCEPT``, hence ``score >= ACCEPT`` keeps what lies above the quantile.

Fitting takes every labelled id outside the held-out fold, with one text of each, and every pair of a good and a
poor one. Only sums over bins of scores reach the driver, so their size is bounded. Scoring is one Arrow pass over
the whole texts, without a shuffle.

Defined results: null and empty texts get the lowest possible features and a score like any other
text; ids with several labels count as good only if all are good; without both kinds of label every
document scores 0.5 above the cut, that is, it is accepted; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import fold_of, read_text_table
from linkflow.operators.positions import with_position

#: Scores are binned for fitting; the outermost bins hold all that lies beyond.
BINS, BIN_WIDTH = 512, 1 / 16
#: Tasks that add up the sums of all others.
ADDERS = 4
ACCEPT = 0.7
FOLDS, HELD_OUT = 4, 2

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\"-()"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)


class QualityModel(NamedTuple):
    weights: np.ndarray
    cut: float


def features(text: str | None) -> list[float]:
    """How the text is built: length, letter case, symbols, digits and repetition."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = text.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    count = lambda chars: size - len(raw.translate(None, chars)) if raw else 0
    marks, upper, digits, stops = count(_MARKS), count(_UPPER), count(_DIGITS), count(_STOPS)
    repeats = sum(map(eq, words, islice(words, 1, None))) / n
    lines = text.split("\n")
    capitals = upper / max(1, upper + count(_LOWER))
    shares = [marks / n, capitals, digits / size, stops / n, repeats, 1 - len(set(lines)) / len(lines)]
    return [1.0 if not words else 0.0, math.log1p(len(words)), min(size / n, 40.0) / 10, len(set(words)) / n,
            len(lines) / n, *(min(s, 2.0) for s in shares), *(math.sqrt(min(s, 2.0)) for s in shares)]


def pair_sums(rows: DataFrame, weights: np.ndarray, centre: float) -> np.ndarray:
    """What a Newton step needs of the rows (good, x): for both kinds and every bin of their scores, the number of
    rows, the sum of ``x`` and the sums of its products. The size of the result does not depend on the rows'
    number."""
    left, right = np.triu_indices(len(weights))
    width = 1 + len(weights) + len(left)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * BINS, width))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(weights))
            bins = np.clip(np.rint((x @ weights - centre) / BIN_WIDTH) + BINS // 2, 0, BINS - 1).astype(int)
            bins += BINS * batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(bins, kind="stable")
            found, starts = np.unique(bins[order], return_index=True)
            x = x[order]
            sums[found] += np.add.reduceat(np.column_stack([np.ones(len(x)), x, x[:, left] * x[:, right]]), starts)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.float64()))], ["bin", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for place, part in zip(batch.column(0).to_pylist(), batch.column(1).flatten().to_numpy().reshape(-1, width)):
                sums[place] = sums.get(place, 0) + part
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         ["bin", "sums"])

    kind = "bin long, sums array<double>"
    found = rows.select("good", "x").mapInArrow(run, kind).repartition(ADDERS, "bin").mapInArrow(add, kind).toArrow()
    sums = np.zeros((2 * BINS, width))
    sums[found["bin"].to_numpy()] = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return sums.reshape(2, BINS, width)


def fit_preferences(rows: DataFrame, steps: int = 30, ridge: float = 1e-3) -> tuple[np.ndarray, int, int]:
    """Weights that rank the good of ``rows`` (good, x) above the poor, by Newton steps on the mean logistic loss of
    all pairs of a good and a poor row; and the numbers of poor and good rows.

    The pairs are never listed: rows of one bin share the bin's mean score, so a step sums over pairs of bins."""
    size = len(features(""))
    weights, centre = np.zeros(size), 0.0
    left, right = np.triu_indices(size)
    for _ in range(steps):
        sums = pair_sums(rows, weights, centre)
        (n_poor, n_good), (x_poor, x_good) = sums[:, :, 0], sums[:, :, 1:size + 1]
        poor, good = int(n_poor.sum()), int(n_good.sum())
        if not poor or not good:
            break
        mean = [x @ weights / np.maximum(n, 1) for x, n in ((x_good, n_good), (x_poor, n_poor))]
        won = 1 / (1 + np.exp(-np.clip(mean[0][:, None] - mean[1], -30, 30)))
        slope = (((won - 1) @ n_poor) @ x_good - (n_good @ (won - 1)) @ x_poor) / (good * poor) + ridge * weights
        doubt = won * (1 - won)
        products = np.zeros((size, size))
        products[left, right] = (n_good @ doubt) @ sums[0, :, size + 1:] + (doubt @ n_poor) @ sums[1, :, size + 1:]
        products[right, left] = products[left, right]
        crossed = x_good.T @ doubt @ x_poor
        step = np.linalg.solve((products - crossed - crossed.T) / (good * poor) + ridge * np.eye(size), slope)
        # Sums over tasks differ in their last digits from run to run; rounded weights do not.
        weights = np.round(weights - step, 9)
        centre = float(sums[:, :, 1:size + 1].sum((0, 1)) @ weights / (good + poor))
        if np.abs(step).max() < 1e-4:
            break
    return weights, poor, good


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, good, x) for every labelled document outside the held-out fold, one text of each id.

    The features are taken where the text lies, so no text is shuffled."""
    learnt = fold_of("doc_id", FOLDS) != HELD_OUT
    marked = labels.where(F.col("quality").isNotNull() & learnt).groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.float64()))], names)

    names = ["doc_id", "place", "x"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(learnt).select("doc_id", F.xxhash64("text").alias("place"), F.col("text").cast("string"))
    found = texts.mapInArrow(run, f"doc_id {kind}, place long, x array<double>")
    return found.join(marked, "doc_id").groupBy("doc_id", "good").agg(F.min_by("x", "place").alias("x"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents outside the held-out fold."""
    rows = labelled_features(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, poor, good = fit_preferences(rows)
        if not poor or not good:
            return QualityModel(np.zeros(len(weights)), -0.5)
        score = sum(F.col("x")[i] * float(w) for i, w in enumerate(weights))
        placed = with_position(rows.select("doc_id", score.alias("score")), [F.col("score"), F.col("doc_id")], "at")
        # The cut lies between the best of the ``poor`` lowest scores and the next one.
        below, above = sorted(r.score for r in placed.where(F.col("at").isin(poor - 1, poor)).collect())
    finally:
        rows.unpersist()
    return QualityModel(weights, below + (above - below) * good / (good + poor))


def scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    """A function that gives every text of an array its score."""
    weights, shift = model.weights, math.log(ACCEPT / (1 - ACCEPT)) - model.cut

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(weights))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights + shift, -30, 30))))

    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): a score in (0, 1) for every row; ``ACCEPT`` is the cut."""
    score = scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), score(batch.column(1))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns. Every row is judged by its own
    text, also when ids are null or repeated."""
    score = F.arrow_udf(scorer(fit_quality(docs, labels)), "double")
    return docs.where(score(F.col("text").cast("string")) >= ACCEPT)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every document, and whether its label was held out of the fit."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_text_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))

"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, made from its code point. The vector of an n-gram binds
its letters: each letter's vector is rotated by its place in the n-gram and all are multiplied. A
text's profile bundles the vectors of all its n-grams, and so does a language's prototype over its
sample texts. A text gets the language whose prototype has the largest cosine with its profile.

Prototypes are learned from about ``SAMPLE_PER_LANGUAGE`` documents of each language, all if it has
fewer, chosen by a hash of the id; tasks send up one vector per language. All texts are profiled whole in one Arrow pass
without a shuffle, and long ones in blocks.

Defined results: a text without letters, a null text included, is ``und`` with score 0; so is every
text when nothing could be learned; ties go to the first language by name. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import fold_of, read_text_table

DIMENSIONS = 512
GRAM = 3
SAMPLE_PER_LANGUAGE = 3_000
UNKNOWN = "und"
FOLDS, HELD_OUT = 5, 0
_BLOCK = 2_048
_CODE_BITS = 21


@lru_cache(maxsize=1 << 14)
def _letter(code: int) -> np.ndarray:
    """The vector of a letter, once for every place in an n-gram, rotated by the place."""
    signs = np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, GRAM - 1 - place) for place in range(GRAM)]).astype(np.float32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


class _GramVectors:
    """The vectors of n-grams seen by this process; starts over when ``capacity`` is reached."""

    def __init__(self, capacity: int = 1 << 15):
        self.rows: dict[int, int] = {}
        self.table = np.zeros((capacity, DIMENSIONS), dtype=np.float32)

    def of(self, grams: list[int]) -> np.ndarray:
        if len(self.rows) + len(grams) > len(self.table):
            self.rows.clear()
        for gram in grams:
            if gram not in self.rows:
                bound = np.ones(DIMENSIONS, dtype=np.float32)
                for place in range(GRAM):
                    bound *= _letter(gram >> _CODE_BITS * (GRAM - 1 - place) & (1 << _CODE_BITS) - 1)[place]
                self.table[len(self.rows)] = bound
                self.rows[gram] = len(self.rows)
        return self.table[[self.rows[gram] for gram in grams]]


@lru_cache(maxsize=1)
def _gram_vectors() -> _GramVectors:
    return _GramVectors()


def profile(text: str | None) -> np.ndarray | None:
    """The bundled n-grams of a text; a word's edge counts as a letter. None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype(np.int64)
    codes = np.concatenate([[32], codes[letter | np.append(letter[1:], False)], [32]])
    grams = np.zeros(max(0, len(codes) - GRAM + 1), dtype=np.int64)
    for place in range(GRAM):
        grams = grams << _CODE_BITS | codes[place:place + len(grams)]
    grams, counts = np.unique(grams, return_counts=True)
    total = np.zeros(DIMENSIONS, dtype=np.float64)
    for start in range(0, len(grams), _BLOCK):
        total += counts[start:start + _BLOCK].astype(np.float32) @ _gram_vectors().of(grams[start:start + _BLOCK].tolist())
    return total


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Language names and their prototypes of length 1, from documents outside the held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & (fold_of("doc_id", FOLDS) != HELD_OUT))
    # One row per language, as many as the model's prototypes on the driver.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(draw * F.col("_n") < per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = profile(text.as_py())
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found / np.linalg.norm(found).clip(1e-9)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * DIMENSIONS), "at": pa.array(range(DIMENSIONS), pa.int32()),
                                              "value": pa.array(vector, pa.float64())})

    sums = sample.select("lang", "text").mapInArrow(run, "lang string, at int, value double").groupBy("lang", "at").agg(
        F.sum("value").alias("value"))
    table = sums.toPandas().pivot(index="lang", columns="at", values="value").sort_index()
    prototypes = table.to_numpy(dtype=np.float64).reshape(-1, DIMENSIONS)
    return list(table.index), prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True).clip(1e-9)


def identify_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score): the nearest language of every row and its cosine, 0 at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                found = profile(text.as_py()) if languages else None
                if found is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = prototypes @ (found / np.linalg.norm(found).clip(1e-9))
                names.append(languages[int(cosines.argmax())])
                scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of the fit."""
    docs = read_text_table(spark, data_dir, "documents")
    found = identify_languages(docs, *fit_languages(docs))
    held_out = F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""SentencePiece encoding and decoding: the best-scoring cut of a text into vocabulary pieces.

The score of a cut is the sum of its pieces' scores, and a max-plus (Viterbi) search finds the best.
No piece reaches over the start of a word, so the words of a text are cut one by one and a task
keeps the cuts of words it has seen.

A giant text is split into chunks that any task can handle. Pieces may reach over a chunk's end, so
the state at a boundary is how many characters the last piece takes from the next chunk. Each chunk
yields a transfer matrix with the best score from every state at its start to every state at its end.
Matrices combine associatively in the (max, +) algebra: groups of ``FAN`` chunks are multiplied level
by level, then the chosen states travel back down, and each chunk is traced by itself between its two
states. No task ever holds a whole giant text until its ids become one row.

Of cuts with equal scores, the one whose last piece is longest counts, then the one whose last piece but
one is longest, and so on. Matrices carry, next to the scores, in which order this rule puts the states at
a chunk's start, so a text has the same ids however it is split. Scores are multiples of 1/1024, which add
up without rounding.

The other texts are encoded and decoded again in one pass over the rows, in slices of about ``SLICE``
characters, so a task holds little besides the batch that Spark hands it.

One space leads the text. The vocabulary writes a space as U+2581; that character itself has no piece.
Characters without a piece are written as UTF-8 byte pieces, so decoding gives back every text exactly.

Defined results: null and empty texts have no pieces and decode to an empty text; repeated rows are
encoded each; an empty table gives an empty result. ``encode`` keeps all columns and adds ``pieces`` and
``exact``, which replace columns of these names.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from linkflow.llm.tables import read_text_table
from linkflow.llm.word_cache import WordCache
from linkflow.runtime import checkpoint

CHUNK = 1 << 15
FAN = 64
SLICE = 1 << 20
#: A word with the spaces before it.
_UNIT = re.compile(" *[^ ]+| +")
_NONE = -np.inf


class Vocabulary(WordCache):
    """Pieces and scores of a SentencePiece model file; as a mapping, the ids of a word's best cut."""

    limit = 350_000

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {self.names[i].replace("▁", " "): (round(model.get_score(i) * 1024) / 1024, i) for i in plain}
        if any(re.search("[^ ] ", name) for name in self.scores):
            raise ValueError("a piece reaches over the start of a word")
        #: The score of every piece; beginnings of pieces that are none themselves cannot win.
        self.starts = {name[:n]: _NONE for name in self.scores for n in range(1, len(name))}
        self.starts |= {name: score for name, (score, _) in self.scores.items()}
        self.reach = max(map(len, self.scores))
        self.fallback = min(score for score, _ in self.scores.values()) - 10
        self.raw = [b""] * len(self.names)
        for i in plain:
            self.raw[i] = self.names[i].replace("▁", " ").encode()
        #: The score of every id; a character written in bytes counts once, at its first byte.
        self.gains = np.zeros(len(self.names))
        for score, i in self.scores.values():
            self.gains[i] = score
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
            self.gains[i] = 0.0 if value & 0xC0 == 0x80 else self.fallback

    def compute(self, word: str) -> bytes:
        return self.ids(self.cut(word))

    def best(self, text: str, start: int = 0, size: int | None = None) -> tuple[list[float], list[int]]:
        """For every position, the best score of a path from ``start`` whose pieces all begin before
        ``size``, and where the last of them begins."""
        size, length = len(text) if size is None else size, len(text)
        score, back = [_NONE] * (length + 1), [-1] * (length + 1)
        score[start] = 0.0
        gain_of, none = self.starts.get, _NONE
        for i in range(start, size):
            here = score[i]
            if here == none:
                continue
            end = i + 1
            gain = gain_of(text[i])
            if gain is None or gain == none:  # no piece for this character
                if here + self.fallback > score[end]:
                    score[end], back[end] = here + self.fallback, i
            while gain is not None:  # until no piece begins like this
                if here + gain > score[end]:
                    score[end], back[end] = here + gain, i
                end += 1
                if end > length:
                    break
                gain = gain_of(text[i:end])
        return score, back

    def cut(self, text: str, start: int = 0, end: int | None = None, size: int | None = None) -> list[str]:
        """The pieces of the best such path from ``start`` to ``end``."""
        end = len(text) if end is None else end
        back, at, pieces = self.best(text, start, size)[1], end, []
        while at > start:
            pieces.append(text[back[at]:at])
            at = back[at]
        return pieces[::-1]

    def ids(self, pieces: list[str]) -> bytes:
        out: list[int] = []
        for piece in pieces:
            found = self.scores.get(piece)
            if found:
                out.append(found[1])
            else:
                out.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a text that begins at the start of a word."""
        return b"".join(map(self.__getitem__, _UNIT.findall(text)))

    def path(self, back: list[int], end: int) -> tuple[int, ...]:
        """Where the pieces of a path begin, from ``end`` backwards. Of two such paths the smaller one counts."""
        places = [end]
        while back[places[-1]] >= 0:
            places.append(back[places[-1]])
        return tuple(places)

    def transfer(self, chunk: str, size: int) -> np.ndarray:
        """Best scores from every entry state to every exit state of a chunk of ``size`` characters, and
        for every exit state the order in which paths from the entry states count at equal scores;
        ``chunk`` holds a few more characters, which its last piece may take."""
        reach = self.reach
        scores = np.full((reach, reach), _NONE)
        paths = [[()] * reach for _ in range(reach)]
        borders = _borders(chunk, size)
        # Every path passes both borders, so what lies between them is the same for all states.
        first, last = borders or (size, 0)
        inner = self.gains[np.frombuffer(self.encode(chunk[first:last]), dtype=np.int32)].sum()
        ends = np.full(reach, _NONE)
        if borders:
            found = self.best(chunk[last:], 0, size - last)[0][size - last:][:reach]
            ends[:len(found)] = found
        for a in range(reach):
            if borders:
                if a <= first:
                    score, back = self.best(chunk[:first], a)
                    scores[a] = score[first] + inner + ends
                    paths[a] = [self.path(back, first)] * reach
            elif a >= size:
                scores[a, a - size], paths[a][a - size] = 0.0, (a,)
            else:
                score, back = self.best(chunk, a, size)
                for b in range(min(reach, len(chunk) - size + 1)):
                    scores[a, b] = score[size + b]
                    if score[size + b] > _NONE:
                        paths[a][b] = self.path(back, size + b)
        order = np.empty((reach, reach))
        for b in range(reach):
            order[sorted(range(reach), key=lambda a: paths[a][b]), b] = np.arange(reach)
        return np.stack([scores, order])

    def trace(self, chunk: str, size: int, a: int, b: int) -> bytes:
        """The ids of a chunk's best path between two states."""
        if a >= size:
            return b""
        borders = _borders(chunk, size)
        if borders is None or borders[0] < a:
            return self.ids(self.cut(chunk, a, size + b, size))
        first, last = borders
        tail = self.cut(chunk[last:], 0, size - last + b, size - last)
        return self.ids(self.cut(chunk[:first], a)) + self.encode(chunk[first:last]) + self.ids(tail)


def _borders(chunk: str, size: int) -> tuple[int, int] | None:
    """The first and the last start of a word inside a chunk, if it has any."""
    starts = [m.end() - 1 for m in re.finditer("[^ ] ", chunk[:size])]
    return (starts[0], starts[-1]) if starts else None


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of ``model_file``, loaded once per Python process."""
    return Vocabulary(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))


def through(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The (max, +) product of two transfer matrices, with the order of its entry states."""
    ways = left[0][:, :, None] + right[0][None]
    scores = ways.max(axis=1)
    via = np.where(ways == scores[:, None], right[1][None], np.inf).argmin(axis=1)
    entry, leave = np.indices(scores.shape)
    order = np.lexsort((left[1][entry, via], right[1][via, leave]), axis=0)
    return np.stack([scores, order.argsort(axis=0)])


def _giant_pieces(giant: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """(_row, pieces) for texts of more than one chunk, keyed by ``_row``."""
    reach = vocabulary(model_file).reach

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = " " + text.as_py()
                for low in range(0, len(text), chunk * FAN):
                    starts = range(low, min(len(text), low + chunk * FAN), chunk)
                    yield pa.RecordBatch.from_pydict({
                        "_row": pa.array([row] * len(starts), pa.int64()),
                        "k": pa.array([s // chunk for s in starts], pa.int64()),
                        "size": pa.array([min(chunk, len(text) - s) for s in starts], pa.int32()),
                        "chunk": pa.array([text[s:s + chunk + reach - 1] for s in starts])})

    def matrices(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        words = vocabulary(model_file)
        return pa.array([words.transfer(t, n).ravel().tolist()
                         for t, n in zip(texts.to_pylist(), sizes.to_pylist())], pa.list_(pa.float64()))

    def traces(texts: pa.Array, sizes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        words = vocabulary(model_file)
        return _lists([words.trace(t, n, a, b) for t, n, a, b in
                       zip(*(x.to_pylist() for x in (texts, sizes, entries, exits)))])

    def square(values) -> np.ndarray:
        return np.asarray(values, dtype=float).reshape(2, reach, reach)

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group, product = group.sort_values("k"), None
        for values in group["m"]:
            product = square(values) if product is None else through(product, square(values))
        return pd.DataFrame({"_row": [key[0]], "k": [key[1]], "m": [product.ravel()]})

    def descend(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """The best states at the borders inside a group whose outer states are fixed."""
        group = group.sort_values("k")
        score, back = np.full(reach, _NONE), []
        score[group["a"].iloc[0]] = 0.0
        for values in group["m"]:
            scores, order = square(values)
            ways = score[:, None] + scores
            score = ways.max(axis=0)
            back.append(np.where(ways == score, order, np.inf).argmin(axis=0))
        states = [int(group["b"].iloc[0])]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        states = states[::-1]
        return pd.DataFrame({"_row": group["_row"], "k": group["k"], "a": states[:-1], "b": states[1:]})

    chunks = checkpoint(giant.select("_row", "text").mapInArrow(
        split, "_row long, k long, size int, chunk string").repartition("_row", "k"))
    above = [F.col("_row"), F.floor(F.col("k") / FAN).alias("up")]
    levels = [checkpoint(chunks.select("_row", "k", F.arrow_udf(matrices, "array<double>")("chunk", "size").alias("m")))]
    while levels[-1].agg(F.max("k")).first()[0]:
        levels.append(checkpoint(levels[-1].groupBy(*above).applyInPandas(combine, "_row long, k long, m array<double>")))
    states = levels[-1].select("_row", "k", F.lit(0).alias("a"), F.lit(0).alias("b"))
    for level in reversed(levels[:-1]):
        outer = states.select("_row", F.col("k").alias("up"), "a", "b")
        states = level.withColumn("up", above[1]).join(outer, ["_row", "up"]).groupBy("_row", "up").applyInPandas(
            descend, "_row long, k long, a int, b int")
    ids = F.arrow_udf(traces, "array<int>")("chunk", "size", "a", "b")
    traced = chunks.join(states, ["_row", "k"]).select("_row", F.struct("k", ids.alias("ids")).alias("part"))
    whole = F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["ids"]))
    return traced.groupBy("_row").agg(whole.alias("pieces"))


def _decode(ids: bytes, raw: list[bytes]) -> bytes:
    return b"".join(map(raw.__getitem__, np.frombuffer(ids, dtype=np.int32).tolist()))[1:]


def _encode_usual(docs: DataFrame, schema: StructType, model_file: str) -> DataFrame:
    """``docs`` with ``pieces`` and ``exact``; its last column is the text as a string."""
    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        low, held = 0, 0
        for row, length in enumerate(pa.compute.binary_length(batch.columns[-1]).to_pylist()):
            held += length
            if held >= SLICE:
                yield batch.slice(low, row + 1 - low)
                low, held = row + 1, 0
        if low < len(batch):
            yield batch.slice(low)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_file)
        for batch in batches:
            for part in slices(batch):
                ids, exact = [], []
                for text in part.columns[-1].to_pylist():
                    ids.append(words.encode(" " + text) if text else b"")
                    exact.append(_decode(ids[-1], words.raw) == text.encode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _lists(ids), pa.array(exact)], schema.names)

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """``docs`` plus ``pieces``, the ids of the best cut of ``text``, and ``exact``, whether they decode to it."""
    model_file = model_file or default_model()
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("pieces", "exact")])
    schema = StructType([*kept.schema.fields]).add("pieces", ArrayType(IntegerType())).add("exact", BooleanType())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    is_giant = F.char_length(text) >= chunk
    usual = _encode_usual(kept.where(~is_giant).select("*", text.alias("pieces")), schema, model_file)
    giant = checkpoint(kept.where(is_giant).select(
        F.struct("*").alias("doc"), text.alias("text"), F.monotonically_increasing_id().alias("_row")))
    if giant.isEmpty():
        return usual
    found = giant.join(_giant_pieces(giant, model_file, chunk), "_row")
    return usual.unionByName(found.select("doc.*", "pieces", (decoded(F.col("pieces"), model_file) == F.col("text")).alias("exact")))


def decoded(pieces: Column, model_file: str | None = None) -> Column:
    """The text of a column of piece ids."""
    model_file = model_file or default_model()

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        raw = vocabulary(model_file).raw
        return pa.array([_decode(np.asarray(ids.values, dtype=np.int32).tobytes(), raw).decode("utf-8", "replace")
                         for ids in rows], pa.string())
    return text_of(pieces)


def encode_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, pieces, n_pieces, exact): ``exact`` tells whether decoding gives the text back."""
    coded = encode(docs.select("doc_id", "text"), model_file)
    return coded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), "exact")


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document and whether they decode to its exact text."""
    return encode_and_verify(read_text_table(spark, data_dir, "documents"))

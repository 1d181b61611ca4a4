"""Near-duplicate groups by SimHash: 64-bit fingerprints that differ in a few bits are linked.

1. ``fingerprints``: XXH64 of every word shingle of the whole text; a bit is set if more than half
   of the hashes have it. One Arrow pass over the texts, no shuffle, long texts in blocks.
2. ``probe_plan``: a generalised pigeonhole. If the 64 bits are cut into parts and part i gets a
   number of units u_i that add up to ``max_distance + 1``, then two fingerprints within
   ``max_distance`` differ in fewer than u_i bits in some part i. Correlated bits are put into the
   same part, and a dynamic program shares out the units so that the estimated number of index rows
   and candidate pairs is smallest. The statistics cover all distinct fingerprints.
3. ``fingerprint_links``: probes every part with its threshold and verifies the whole distance.
   Fingerprints in crowded buckets do not meet in pairs: each emits every point within half the
   distance, and two fingerprints share a point exactly if they are close enough. A point is shared
   by at most 65 of them at distance 2, so the work stays linear in the size of a bucket.
4. ``near_duplicate_groups``: connected components of the links.

Defined results: null and blank texts get fingerprint zero and are linked like any other; texts
shorter than a shingle hash as one shingle; rows that repeat an id keep their own fingerprint.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import read_text_table
from linkflow.operators.components import component_roots
from linkflow.runtime import checkpoint

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CROWDED = 64
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, shingles, _BLOCK):
        stop = min(shingles, start + _BLOCK)
        runs = zip(*(words[start + k:stop + k] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((digest(join(run), 42) for run in runs), dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp): the fingerprint of every row as a signed BIGINT with the same bits, and a
    hash that tells rows with the same id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))], ["doc_id", "text_hash", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash bigint, fp bigint")


class Probe(NamedTuple):
    """A part of the bits, as a mask, and how many of them a probe may flip."""

    mask: int
    flips: int


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _bit_statistics(prints: DataFrame) -> np.ndarray:
    """For every two bits, in how many fingerprints both are set. Tasks send up 64 x 64 sums each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), dtype="<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        cell = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(both.ravel().astype(np.int64))], ["cell", "n"])

    sums = prints.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(BITS * BITS)
    for row in sums.collect():
        table[row["cell"]] = row["n"]
    return table.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of near equal size, each grown around its most lopsided bit by
    adding the bit that correlates most with the group."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (abs(share[b] - 0.5), -b))]
        left.remove(group[0])
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(max(left, key=lambda b: (tie[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def share_units(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """The cheapest way to give ``units`` units to parts, where ``costs[i][u]`` prices u in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for u in range(units - used + 1):
                offer = (cost + row[u], [*chosen, u])
                if used + u not in grown or offer < grown[used + u]:
                    grown[used + u] = offer
        best = grown
    return best[units]


def probe_plan(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> list[Probe]:
    """The parts to probe and their thresholds for a table of distinct fingerprints ``fp``."""
    both = _bit_statistics(prints)
    total = prints.count()
    share = np.diag(both) / max(total, 1)
    differ = np.clip(2 * share * (1 - share), 0, 0.5)
    odds = differ / (1 - differ)
    layouts = [correlated_parts(both, total, m) for m in range(2, max_distance + 2)] or [[list(range(BITS))]]
    masks = [sum(1 << b for b in group) for layout in layouts for group in layout]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(masks)])
    sizes = prints.select(F.explode(keys).alias("k")).groupBy("k.part", "k.key").count()
    n = F.col("count").cast("double")
    equal = {r["part"]: r["pairs"] for r in sizes.groupBy("part").agg(F.sum(n * (n - 1) / 2).alias("pairs")).collect()}
    best: tuple[float, list[Probe]] | None = None
    part = 0
    for layout in layouts:
        costs = []
        for group in layout:
            # Pairs that differ in exactly j bits of the part, relative to those that are equal in it.
            ways, price, probes, pairs = np.array([1.0]), [0.0], 0.0, 0.0
            for b in group:
                ways = np.convolve(ways, [1.0, odds[b]])[:max_distance + 2]
            balls = 1.0
            for j in range(max_distance + 1):
                probes += balls
                balls *= (len(group) - j) / (j + 1)
                pairs += (equal.get(part, 0.0) + 1e-3 * total) * (ways[j] if j < len(ways) else 0.0)
                price.append(total * (1 + probes) + pairs)
            costs.append(price)
            part += 1
        cost, units = share_units(costs, max_distance + 1)
        plan = [Probe(sum(1 << b for b in g), u - 1) for g, u in zip(layout, units) if u]
        if best is None or cost < best[0]:
            best = (cost, plan)
    return best[1]


def _ball(value: Column, mask: int, radius: int) -> Column:
    """All values that differ from ``value`` in at most ``radius`` bits of ``mask``."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: value.bitwiseXOR(f))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect everything within
    ``max_distance`` bits. Every link is within that distance; ``max_distance`` must be even."""
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = prints.select("fp")
    everyone = (1 << BITS) - 1
    plan = probe_plan(prints, max_distance)

    def keys_of(part: int, probe: Probe, flips: int) -> Column:
        ball = _ball(F.col("fp").bitwiseAND(F.lit(_signed(probe.mask))), probe.mask, flips)
        return F.transform(ball, lambda key: F.struct(F.lit(part).alias("part"), key.alias("key")))

    exact = F.concat(*[keys_of(i, p, 0) for i, p in enumerate(plan)])
    index = prints.select("fp", F.explode(exact).alias("k")).select("fp", "k.part", "k.key")
    sizes = index.groupBy("part", "key").count()
    full = sizes.where(F.col("count") > crowded).select("part", "key")
    probes = F.concat(*[keys_of(i, p, p.flips) for i, p in enumerate(plan)])
    asked = prints.select(F.col("fp").alias("a"), F.explode(probes).alias("k")).select("a", "k.part", "k.key")
    sparse = index.join(full, ["part", "key"], "left_anti").select("part", "key", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = asked.join(sparse, ["part", "key"]).where((F.col("a") != F.col("b")) & near).select("a", "b")
    packed = index.join(full, ["part", "key"], "left_semi").select("fp").distinct()
    points = packed.select("fp", F.explode(_ball(F.col("fp"), everyone, max_distance // 2)).alias("point"))
    meet = points.groupBy("point").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    stars = meet.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b")
    return pairs.unionByName(stars).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, text_hash, fp, root, component_id) of every row; ``root`` names its group."""
    prints = checkpoint(fingerprints(docs, shingle_words))
    distinct = checkpoint(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(fingerprint_links(distinct, max_distance), "a", "b")
    placed = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(checkpoint(placed.join(smallest, "root").select("fp", "root", "component_id")), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id): ``component_id`` is the smallest doc_id that a chain of
    links reaches, the row's own included; null if none of the group has an id."""
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows are judged by id and text together. Where several rows of a group have the smallest id, one of them
    stays; a row with a null id stays only if no other row of its group has one."""
    first = _grouped(docs, SHINGLE_WORDS, MAX_DISTANCE).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = checkpoint(first.groupBy("root", "component_id").agg(
        F.min("text_hash").alias("kept_hash"), F.count(F.lit(1)).alias("rows")))
    own_id, own_hash = docs["doc_id"], F.xxhash64(docs["text"])
    stay = docs.join(kept, own_id.eqNullSafe(kept["component_id"]) & (own_hash == kept["kept_hash"]), "left_semi")
    if kept.where("rows > 1").isEmpty():
        return stay
    names = [f"c{i}" for i in range(len(docs.columns))]  # so that no column of the caller can clash
    once = stay.toDF(*names).withColumn("hash", F.xxhash64(names[docs.columns.index("text")]))
    return once.dropDuplicates([names[docs.columns.index("doc_id")], "hash"]).drop("hash").toDF(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_text_table(spark, data_dir, "documents"))

"""Balanced sharding: linked documents move towards their neighbours' shards under quotas.

Label propagation on an undirected link table. Every document starts in a shard chosen by a hash of its
id. In each round a join counts, for every document, its neighbours per shard; a document wants the
shard where most of them are if that cuts fewer links than staying. How many may go from one shard to
another follows from a table of shards x shards counts, so that linked documents never outgrow a shard.
A hash of id and round picks who goes, so no list of wishes is sorted or gathered. In a round only half of
the documents may move, and those whose neighbours all have smaller ids, so that linked ones seldom swap.
Rounds go on until no document wants to move or ``IDLE_ROUNDS`` in a row have cut no fewer links, as when
the wanted shards are full; one idle round may be chance. The placement that cuts the fewest links counts.
Documents without links stay out of this; they fill what the others leave.

A last pass makes the sizes exact: shards hold equal numbers of documents, at most one apart. Rows are
put in order of shard, with linked documents first, and the surplus at the end of a full shard fills
the free slots of others. Slots count from 0 without gaps.

Ids, sizes and links are a few dozen bytes a row; texts are read once to find links and never shuffled.
Defined results: null texts have size 1 and are linked with empty ones; rows that repeat an id are
placed each, and a null id is placed like any other; an empty table gives an empty result. Extra columns
are ignored.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import read_text_table
from linkflow.runtime import checkpoint

SHARDS = 16
IDLE_ROUNDS = 4


def text_links(texts: DataFrame) -> DataFrame:
    """(a, b): every row of equal texts linked to the first of them, for rows (node, digest)."""
    first = checkpoint(texts.groupBy("digest").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return texts.join(first, "digest").where("node != a").select("a", F.col("node").alias("b"))


def quotas(wishes: dict[tuple[int, int], int], sizes: list[int], limit: int) -> dict[tuple[int, int], float]:
    """The share of every wish (from, to) that may be granted so that no shard outgrows ``limit``.

    Moves in both directions between two shards cancel out and are always granted; the rest shares the
    room that the target has left."""
    swaps = {(i, j): min(n, wishes.get((j, i), 0)) for (i, j), n in wishes.items()}
    granted = {}
    for (i, j), n in wishes.items():
        extra = sum(m - swaps[k, t] for (k, t), m in wishes.items() if t == j)
        room = max(0, limit - sizes[j])
        more = (n - swaps[i, j]) * min(1.0, room / extra) if extra else 0.0
        granted[i, j] = (swaps[i, j] + more) / n
    return granted


def first_shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")


def propagate(links: DataFrame, limit: int, shards: int = SHARDS, idle_rounds: int = IDLE_ROUNDS) -> DataFrame:
    """(node, shard) for every linked node after label propagation, with about ``limit`` nodes a shard at most."""
    both = checkpoint(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    placed = checkpoint(both.select(F.col("a").alias("node")).distinct().select("node", first_shard(shards).alias("shard")))
    if both.isEmpty():
        return placed
    best, most, idle = placed, -1, 0
    for number in count():
        near = both.join(placed.withColumnRenamed("node", "b"), "b").groupBy("a", "shard").agg(
            F.count(F.lit(1)).alias("count"), F.max("b").alias("top"))
        tie = F.struct(F.col("count").alias("n"), (-F.col("shard")).alias("low"))
        liked = near.groupBy("a").agg(F.max(tie).alias("best"), F.max("top").alias("top"), F.map_from_entries(
            F.collect_list(F.struct("shard", "count"))).alias("counts"))  # one entry a shard at most
        voted = placed.join(liked.withColumnRenamed("a", "node"), "node", "left")
        stay = F.coalesce(F.try_element_at("counts", "shard"), F.lit(0))
        awake = (F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0) | (F.col("top") < F.col("node"))
        wants = F.col("best.n") > stay
        wish = F.when(awake & wants, (-F.col("best.low")).cast("int"))
        voted = checkpoint(voted.select("node", "shard", wish.alias("wish"), wants.alias("wants"), stay.alias("stay")))
        counts = voted.groupBy("shard", "wish").agg(  # at most shards x (shards + 1) rows
            F.count(F.lit(1)).alias("count"), F.max("wants").alias("wants"), F.sum("stay").alias("whole")).collect()
        whole = sum(r["whole"] for r in counts)  # twice the links that are not cut
        best, most, idle = (placed, whole, 0) if whole > most else (best, most, idle + 1)
        if idle == idle_rounds or not any(r["wants"] for r in counts):
            return best
        sizes = [sum(r["count"] for r in counts if r["shard"] == k) for k in range(shards)]
        wishes = {(r["shard"], r["wish"]): r["count"] for r in counts if r["wish"] is not None}
        if not wishes:
            continue
        granted = quotas(wishes, sizes, limit)
        chance = F.create_map(*[F.lit(v) for (i, j), share in sorted(granted.items()) for v in (i * shards + j, share)])
        draw = F.pmod(F.xxhash64("node", F.lit("draw"), F.lit(number)), F.lit(1 << 30)) / float(1 << 30)
        moves = F.col("wish").isNotNull() & (draw < F.try_element_at(chance, F.col("shard") * shards + F.col("wish")))
        placed = checkpoint(voted.select("node", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")))


def level(placed: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``placed`` with ``shard`` changed for as few rows as give equal counts, and with ``slot``.

    Rows need ``shard``, ``node`` and ``group``; those with a null group are moved first."""
    order = ["shard", F.col("group").isNull(), "group", "node"]
    rows = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpoint(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(part.alias("part"), "shard").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("low")).collect()
    sizes, starts = [0] * shards, []
    for r in sorted(counts, key=lambda r: (r["shard"], r["part"])):  # a row for each partition and shard it holds
        starts.append(((r["part"] * shards + r["shard"]), sizes[r["shard"]] - r["low"]))
        sizes[r["shard"]] += r["n"]
    total = sum(sizes)
    wanted = [total // shards + (k < total % shards) for k in range(shards)]
    spark = placed.sparkSession
    offsets = spark.createDataFrame(starts, "_key long, _offset long")
    rows = rows.withColumn("_key", part * shards + F.col("shard")).join(F.broadcast(offsets), "_key")
    rank = F.col("_at") + F.col("_offset")
    over, before = F.lit(None).cast("long"), 0
    for k in range(shards):  # the surplus of all shards in one row, counted from 0
        over = F.when((F.col("shard") == k) & (rank >= wanted[k]), rank - wanted[k] + before).otherwise(over)
        before += max(0, sizes[k] - wanted[k])
    rows = rows.withColumn("_rank", rank).withColumn("_over", over)
    shard, slot, filled = F.col("shard"), F.col("_rank"), 0
    for k in range(shards):
        free = max(0, wanted[k] - sizes[k])
        fits = F.col("_over").between(filled, filled + free - 1)
        shard = F.when(fits, F.lit(k)).otherwise(shard)
        slot = F.when(fits, F.col("_over") - filled + sizes[k]).otherwise(slot)
        filled += free
    return rows.select(*[c for c in placed.columns if c != "shard"], shard.cast("int").alias("shard"), slot.alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): every row's shard and place in it.

    Equal texts are linked. ``law`` is ``rows``: the shards' row counts are at most one apart."""
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                       F.unhex(F.md5(raw)).alias("digest"))
    rows = checkpoint(rows.withColumn("node", F.monotonically_increasing_id()))
    links = checkpoint(text_links(rows.select("node", "digest")))
    linked = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("group")).distinct()
    moved = propagate(links, math.ceil(rows.count() / shards), shards).join(linked, "node")
    placed = rows.select("node").join(moved, "node", "left").select(
        "node", "group", F.coalesce("shard", first_shard(shards)).alias("shard"))
    leveled = level(placed, shards)
    return rows.join(leveled, "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts that keep equal texts together."""
    return shard_documents(read_text_table(spark, data_dir, "documents"))

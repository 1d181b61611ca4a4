"""Dense PageRank steps over blocks of pages, for runs of many steps.

Pages are dealt into blocks by a hash of their id. A block keeps its links sorted by target, so a step adds up
what its pages send to each target with one pass over arrays, and sends every other block a single row of sums.
Pages send the change of their rank instead of the rank, which adds up to the same ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.operators.pagerank import DAMPING
from linkflow.runtime import shuffle_partitions

#: Pages and links in a block, on average.
BLOCK_LINKS = 500_000
STATE = "block long, page_id array<long>, rank array<double>, unsent array<double>, delta double"


def block_of(page_id: Column | str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(page_id), F.lit(blocks))


def block_count(pages: DataFrame, block_links: int = BLOCK_LINKS) -> int:
    size = pages.agg(F.sum(F.size("destinations").cast("long") + 1)).first()[0] or 0
    return size // block_links + 1


def _sorted_links(pages: pa.Table) -> pa.Table:
    """One row for a block of pages: their degrees, and for every target in order of its block and id the
    places of the pages that link to it."""
    pages = pages.sort_by("page_id")
    lists = pages["targets"].combine_chunks()
    source = np.repeat(np.arange(len(pages), dtype=np.int32), lists.value_lengths().to_numpy())
    target = lists.flatten().to_numpy()
    home = pages["homes"].combine_chunks().flatten().to_numpy()
    order = np.lexsort((target, home))
    source, target, home = source[order], target[order], home[order]
    starts = np.flatnonzero(np.append(True, target[1:] != target[:-1])[:len(target)])
    arrays = {"degree": pages["degree"].to_numpy().astype(np.int32), "source": source, "starts": starts,
              "target": target[starts], "home": home[starts].astype(np.int32)}
    return pa.table({"block": pages["block"][:1]} | {name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()})


def block_links(pages: DataFrame, blocks: int) -> DataFrame:
    """The links of ``pages`` (page_id, destinations), a row per block, persisted for many steps."""
    targets = F.array_compact("destinations")
    rows = pages.select(block_of("page_id", blocks).alias("block"), "page_id", F.size("destinations").alias("degree"),
                        targets.alias("targets"), F.transform(targets, lambda t: block_of(t, blocks)).alias("homes"))
    return rows.repartition(shuffle_partitions(pages.sparkSession), "block").groupBy("block").applyInArrow(
        _sorted_links, "block long, degree binary, source binary, starts binary, target binary, home binary"
    ).repartition(shuffle_partitions(pages.sparkSession), "block").persist(StorageLevel.MEMORY_AND_DISK)


def block_state(ranks: DataFrame, blocks: int) -> DataFrame:
    """The result of ``dense_step_with_change``, a row per block with its pages in order."""
    rows = ranks.groupBy(block_of("page_id", blocks).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("page_id", "rank", "unsent"))).alias("p"), F.max("delta").alias("delta"))
    return rows.select("block", "p.page_id", "p.rank", "p.unsent", "delta")


def page_ranks(state: DataFrame) -> DataFrame:
    """(page_id, rank) of every page in a block state."""
    return state.select(F.explode(F.arrays_zip("page_id", "rank")).alias("p")).select("p.page_id", "p.rank")


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def block_step(links: DataFrame, state: DataFrame, held_back: float = 0.0, damping: float = DAMPING) -> DataFrame:
    """The dense step after ``state``, a result of ``block_state`` or of this function.

    A page whose change is at most ``held_back`` sends nothing and keeps it in ``unsent`` until it has grown."""

    def send(links: pa.Table, state: pa.Table) -> pa.Table:
        def part(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(links[name][0].as_buffer(), kind)

        unsent = _column(state, "unsent")
        share = np.where(np.abs(unsent) <= held_back, 0.0, unsent) / np.maximum(part("degree", np.int32), 1)
        starts = part("starts", np.int64)
        sums = np.add.reduceat(share[part("source", np.int32)], starts) if len(starts) else np.empty(0)
        sent = np.flatnonzero(sums)
        homes, cuts = np.unique(part("home", np.int32)[sent], return_index=True)
        target, sums = part("target", np.int64)[sent], sums[sent]
        return pa.table({"block": homes.astype(np.int64),
                         "target": pa.array([t.tobytes() for t in np.split(target, cuts[1:])][:len(homes)], pa.binary()),
                         "sums": pa.array([v.tobytes() for v in np.split(sums, cuts[1:])][:len(homes)], pa.binary())})

    def receive(state: pa.Table, sent: pa.Table) -> pa.Table:
        if not len(state):  # links to ids that are no page
            return state
        pages, unsent = _column(state, "page_id"), _column(state, "unsent")
        gain = np.zeros(len(pages))
        for target, sums in zip(sent["target"], sent["sums"]):
            ids = np.frombuffer(target.as_buffer(), np.int64)
            at = np.minimum(np.searchsorted(pages, ids), len(pages) - 1)
            known = pages[at] == ids
            gain[at[known]] += np.frombuffer(sums.as_buffer(), np.float64)[known]
        gain *= damping
        kept = np.where(np.abs(unsent) <= held_back, unsent, 0.0)
        return pa.table({"block": state["block"], "page_id": state["page_id"], "rank": pa.array([_column(state, "rank") + gain]),
                         "unsent": pa.array([kept + gain]), "delta": [np.abs(gain).max()]})

    sums = links.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(send, "block long, target binary, sums binary")
    return state.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(receive, STATE)

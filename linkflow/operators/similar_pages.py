"""Pages that are linked from the same places.

Two pages are compared only if some page links to both. Pages with exactly the same linking pages are
compared as one: they form a group named by its smallest page, so a directory that links to a million
pages nobody else links to costs one comparison and not one for each pair.

Groups are numbered by how many pages link to them. Every group receives the link lists it is in, as short
numbers, and counts there how often it meets each other group. Among groups it meets equally often those with
fewer linking pages are more alike, so only the first few of each count leave the task. Very popular
groups receive no lists: the groups they meet count for them. Lists come in blocks of bounded length,
and the block pairs of a very long list are spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators import skew
from linkflow.operators.positions import top_per_key, with_position
from linkflow.runtime import checkpoint, shuffle_partitions

BLOCK_TARGETS = 1000
#: Groups with more linking pages than this receive no link lists.
POPULAR_SOURCES = 10_000
#: List entries that are counted at once.
BUCKET_ENTRIES = 2_000_000


def page_links(pages: DataFrame, block: int = BLOCK_TARGETS) -> DataFrame:
    """(src, blocks, dst): every distinct link, with the number of blocks its link list is cut into."""
    targets = F.array_distinct(F.array_compact("destinations"))
    return pages.select(F.col("page_id").alias("src"), F.ceil(F.size(targets) / F.lit(block)).cast("int").alias("blocks"),
                        F.explode(targets).alias("dst"))


def same_source_groups(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, sources, group_id) for every linked page: how many pages link to it, and the smallest page
    that exactly the same pages link to.

    Sets of linking pages are equal when their sizes and 128 bits of combined hashes are, so no set is
    ever gathered."""
    source_set = F.struct(F.count(F.lit(1)).alias("sources"), F.bit_xor(F.xxhash64("src")).alias("a"),
                          F.bit_xor(F.xxhash64("src", F.lit("second"))).alias("b"))
    linked = links.groupBy(F.col("dst").alias("page_id")).agg(source_set.alias("source_set"))
    linked = checkpoint(linked.join(pages.select("page_id"), "page_id", "left_semi"))
    groups = linked.groupBy("source_set").agg(F.min("page_id").alias("group_id"), F.count(F.lit(1)).alias("members"))
    hot = skew.plan_hot_keys(groups, "source_set", "members")
    named = skew.salt_big_side(linked, "source_set", hot, ["page_id"]).join(
        skew.salt_small_side(groups, "source_set", hot), ["source_set", "_salt"])
    return checkpoint(named.select("page_id", "source_set.sources", "group_id"))


def first_of_each(n: int, *keys: np.ndarray) -> np.ndarray:
    """Places of the first ``n`` entries, by the last key, of every combination of the other keys."""
    order = np.lexsort(keys[::-1])
    more = np.zeros(len(order), dtype=bool)
    more[n:] = np.logical_and.reduce([k[order[n:]] == k[order[:-n]] for k in keys[:-1]])
    return order[~more]


def count_meetings(met: pa.Table, n: int, popular_from: int) -> pa.Table:
    """(x, y, shared_sources) from rows (x, others), one for each link list that x is in: for every x and every
    count its first ``n`` partners, and the same for every partner numbered ``popular_from`` or higher."""
    others = met["others"].combine_chunks()
    xs, at = np.unique(met["x"].to_numpy(), return_inverse=True)
    ys = others.flatten().to_numpy().astype(np.int64)
    span = int(ys.max()) + 1
    pairs, shared = np.unique(np.repeat(at, others.value_lengths().to_numpy()) * span + ys, return_counts=True)
    x, y = xs[pairs // span].astype(np.int64), pairs % span
    x, y, shared = (v[x != y] for v in (x, y, shared))
    # Most partners are met once; they are in order already, so only their first n are sorted with the rest.
    once = np.flatnonzero(shared == 1)
    later = once[n:][x[once[n:]] == x[once[:-n]]]
    own = np.delete(np.arange(len(x)), later)
    own = own[first_of_each(n, x[own], shared[own], y[own])]
    popular = np.flatnonzero(y >= popular_from)
    popular = popular[first_of_each(n, y[popular], shared[popular], x[popular])]
    kept = np.union1d(own, popular)
    return pa.table({"x": np.minimum(x, y)[kept], "y": np.maximum(x, y)[kept], "shared_sources": shared[kept]})


def shared_sources(links: DataFrame, groups: DataFrame, n: int = 5, popular: int = POPULAR_SOURCES) -> DataFrame:
    """(x, y, x_sources, y_sources, shared_sources) for pairs of groups that a page links to, each pair once.

    For every group and every number of shared sources the ``n`` most similar partners are there, ties to
    the smaller group_id; a pair that is in neither group's selection is left out."""
    named = with_position(groups.where("page_id = group_id").select("group_id", "sources"),
                          [F.col("sources"), F.col("group_id")], "number")
    size, popular_from = named.agg(F.count(F.lit(1)), F.count(F.when(F.col("sources") <= popular, 1))).first()
    number = F.col("number").cast("int" if size < 1 << 31 else "bigint")
    members = skew.plan_hot_keys(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id", "members")
    targets = checkpoint(skew.salt_big_side(groups, "group_id", members, ["page_id"]).join(
        skew.salt_small_side(named.select("group_id", number.alias("number")), "group_id", members), ["group_id", "_salt"]
    ).select(F.col("page_id").alias("dst"), "sources", "number"))
    hot = skew.plan_hot_keys(targets, "dst", "sources")
    numbered = skew.salt_big_side(links, "dst", hot, ["src"]).join(skew.salt_small_side(targets, "dst", hot), ["dst", "_salt"])
    lists = checkpoint(numbered.groupBy("src", "blocks", F.pmod(F.xxhash64("number"), F.col("blocks")).alias("a_block")).agg(
        F.collect_set("number").alias("a_list")))

    whole = lists.where("blocks = 1 AND size(a_list) > 1").select("a_list", F.col("a_list").alias("b_list"))
    cut = lists.where("blocks > 1")
    crossed = cut.join(cut.select("src", F.col("a_block").alias("b_block"), F.col("a_list").alias("b_list")), "src").repartition(
        shuffle_partitions(links.sparkSession), "src", "a_block", "b_block")
    both = whole.unionByName(crossed.select("a_list", "b_list"))
    entries = both.agg(F.sum(F.size("a_list").cast("long") * F.size("b_list"))).first()[0] or 0
    met = both.select(F.explode(F.filter("a_list", lambda g: g < popular_from)).alias("x"), F.col("b_list").alias("others"))
    counted = met.groupBy(F.pmod(F.xxhash64("x"), F.lit(entries // BUCKET_ENTRIES + 1)).alias("bucket")).applyInArrow(
        lambda rows: count_meetings(rows, n, popular_from), "x long, y long, shared_sources long")
    # Two popular groups meet in the lists themselves, where most of their pairs are summed before the shuffle.
    hubs = both.select(F.explode(F.filter("a_list", lambda g: g >= popular_from)).alias("x"), "b_list").select(
        "x", F.explode(F.filter("b_list", lambda g: g > F.col("x"))).alias("y")).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("shared_sources"))
    pairs = counted.distinct().unionByName(hubs)
    for side in ("x", "y"):
        pairs = pairs.join(named.select(F.col("number").alias(side), F.struct("group_id", "sources").alias(f"{side}_group")), side)
    return pairs.select(F.col("x_group.group_id").alias("x"), F.col("y_group.group_id").alias("y"),
                        F.col("x_group.sources").alias("x_sources"), F.col("y_group.sources").alias("y_sources"), "shared_sources")


def related_pages(pages: DataFrame, n: int = 5, block: int = BLOCK_TARGETS, popular: int = POPULAR_SOURCES) -> DataFrame:
    """(page_id, position, related_id, shared_sources, similarity): the ``n`` pages most like each page.

    ``pages`` holds link lists (page_id, destinations), one row per page; repeated links count once, links
    to ids that are no page are left out. The similarity is the share of pages linking to both among those
    linking to either; ties go to the smaller related_id."""
    links = page_links(pages, block)
    groups = same_source_groups(pages, links)
    # A page's own group comes first, with similarity 1. One member more than wanted, as the page itself is one.
    members = checkpoint(top_per_key(groups, "group_id", [F.col("page_id")], n + 1).select(
        "group_id", F.col("page_id").alias("related_id"), "sources"))
    own = members.select("group_id", "related_id", F.col("sources").alias("shared_sources"), F.lit(1.0).alias("similarity"))

    pairs = shared_sources(links, groups, n, popular)
    either = F.col("x_sources") + F.col("y_sources") - F.col("shared_sources")
    sides = F.array(F.struct(F.col("x").alias("group_id"), F.col("y").alias("other")),
                    F.struct(F.col("y").alias("group_id"), F.col("x").alias("other")))
    scored = pairs.select(F.explode(sides).alias("s"), "shared_sources", (F.col("shared_sources") / either).alias("similarity"))
    # A group is named by its smallest page, so the n best pages lie in the n best groups.
    best = top_per_key(scored.select("s.*", "shared_sources", "similarity"), "group_id",
                       [F.col("similarity").desc(), F.col("other")], n)
    others = best.join(members.select(F.col("group_id").alias("other"), "related_id"), "other").select(own.columns)

    order = F.struct((-F.col("similarity")).alias("unlike"), "related_id", "shared_sources", "similarity")
    near = own.unionByName(others).groupBy("group_id").agg(F.sort_array(F.collect_list(order)).alias("near"))
    hot = skew.plan_hot_keys(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id", "members")
    placed = skew.salt_big_side(groups.select("page_id", "group_id"), "group_id", hot, ["page_id"]).join(
        skew.salt_small_side(near, "group_id", hot), ["group_id", "_salt"])
    rest = F.slice(F.filter("near", lambda r: r["related_id"] != F.col("page_id")), 1, n)
    return placed.select("page_id", F.posexplode(rest).alias("at", "r")).select(
        "page_id", (F.col("at") + 1).alias("position"), "r.related_id", "r.shared_sources", "r.similarity")

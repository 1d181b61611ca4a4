"""PageRank steps and the resumable step loop.

Semantics (ranks are not normalised; the base is 0.15, not 0.15 / N):

* A page A holding rank r with d > 0 links sends r / d along every link; repeated links and
  self-links count in d and each carries a share.
* **Sparse** step: every id that receives a share gets ``base + damping * sum``; ids that receive
  nothing get no row and their links stop counting in later steps. Targets outside the page
  table still receive a rank.
* **Dense** step: every page of the graph gets ``base + damping * (sum or 0)``; shares sent to
  ids outside the graph are lost.

Physical plan per step, with the graph hash-partitioned on page_id and persisted: the previous
ranks are shuffled once to meet the graph, links are exploded in the same stage, and the shares
are summed with a partial (map-side) aggregate before the one shuffle on the receiving id, which
absorbs pages that receive a large share of all links. Each step is written to the job folder,
which cuts the lineage and lets a stopped job resume from its last finished step.

For edge tables (one row per link) the links are first gathered into lists of bounded length that carry
their page's degree, so a step needs one join. A page with more links has several lists, each with a salt
(``linkflow.operators.skew``), so its links are split over many tasks and never become one giant row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.operators import skew
from linkflow.runtime import (checkpoint, is_committed, latest_committed, list_dirs, new_attempt_dir,
                              shuffle_partitions, write_table)

DAMPING = 0.85
BASE = 0.15
#: A page with more links than this has several lists.
LONGEST_LIST = 1 << 20

RANKS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("rank", T.DoubleType())])


def _shares(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """(page_id of receiver, share) for every link of every ranked page with links."""
    joined = pages.join(ranks, "page_id", "inner")
    exploded = joined.select(F.explode("destinations").alias("_dst"),
                             F.size("destinations").alias("_d"), "rank")
    return exploded.select(F.col("_dst").alias("page_id"), (F.col("rank") / F.col("_d")).alias("share"))


def _sum_shares(shares: DataFrame) -> DataFrame:
    return shares.groupBy("page_id").agg(F.sum("share").alias("_sum"))


def _damped(sums: DataFrame, damping: float, base: float) -> DataFrame:
    return sums.select("page_id", (F.lit(base) + F.lit(damping) * F.col("_sum")).alias("rank"))


def _densify(vertices: DataFrame, sums: DataFrame, damping: float, base: float) -> DataFrame:
    filled = vertices.select("page_id").join(sums, "page_id", "left")
    return filled.select("page_id", (F.lit(base) + F.lit(damping) * F.coalesce(
        F.col("_sum"), F.lit(0.0))).alias("rank"))


def sparse_step(pages: DataFrame, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One sparse step over a pages table (page_id, destinations) from ranks (page_id, rank)."""
    return _damped(_sum_shares(_shares(pages, ranks)), damping, base)


def dense_step(pages: DataFrame, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One dense step: every page of ``pages`` keeps a row."""
    return _densify(pages, _sum_shares(_shares(pages, ranks)), damping, base)


def dense_step_with_change(pages: DataFrame, ranks: DataFrame, damping: float = DAMPING,
                           base: float = BASE) -> DataFrame:
    """One dense step that also reports each page's change: (page_id, rank, unsent, delta), ``unsent`` with
    its sign and ``delta`` as its size.

    The ranks meet the pages in one left join whose result feeds both the shares and the
    previous rank, so the change costs no second join. A page without a previous rank has an
    infinite change.
    """
    joined = pages.join(ranks, "page_id", "left")
    sent = joined.where(F.col("rank").isNotNull()).select(
        F.explode("destinations").alias("_dst"), F.size("destinations").alias("_d"), "rank")
    sums = _sum_shares(sent.select(F.col("_dst").alias("page_id"),
                                   (F.col("rank") / F.col("_d")).alias("share")))
    new_rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("_sum"), F.lit(0.0))
    out = joined.select("page_id", F.col("rank").alias("_prev")).join(sums, "page_id", "left")
    return out.select("page_id", new_rank.alias("rank"), (new_rank - F.coalesce("_prev", F.lit(0.0))).alias("unsent"),
                      F.coalesce(F.abs(new_rank - F.col("_prev")), F.lit(float("inf"))).alias("delta"))


def change_step(pages: DataFrame, state: DataFrame, held_back: float = 0.0, damping: float = DAMPING) -> DataFrame:
    """The dense step after ``state``, a result of ``dense_step_with_change`` or of this function.

    Pages send the change of their rank instead of the rank, which adds up to the same ranks. A page whose
    change is at most ``held_back`` sends nothing and keeps it in ``unsent`` until it has grown, so the links
    of pages that have settled are no longer shuffled."""
    moves = F.abs("unsent") > held_back
    sums = _sum_shares(_shares(pages, state.where(moves).select("page_id", F.col("unsent").alias("rank"))))
    gain = F.lit(damping) * F.coalesce("_sum", F.lit(0.0))
    kept = F.when(moves, F.lit(0.0)).otherwise(F.col("unsent"))
    return state.join(sums, "page_id", "left").select(
        "page_id", (F.col("rank") + gain).alias("rank"), (kept + gain).alias("unsent"), F.abs(gain).alias("delta"))


@dataclass
class EdgeGraph:
    """An edge table prepared for repeated ranking steps.

    ``blocks``: (src, _salt, d, targets), a page's links in lists of bounded length, each with the number
    ``d`` of all the page's links; hash-partitioned on the page and its salt.
    ``hot``: (src, d, _salts) for the pages whose links fill several lists (bounded, broadcast), or None.
    ``links``: the number of links.
    """

    blocks: DataFrame
    hot: DataFrame | None
    links: int

    def unpersist(self) -> None:
        self.blocks.unpersist()


def prepare_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                  salt_cols: list[str] | None = None, persist: bool = True) -> EdgeGraph:
    """Prepare (src, dst, ...) rows for ``edge_step``. The rows are computed once, whatever lies behind them.

    ``salt_cols`` are the columns hashed to spread a hot source's links (default: all columns). With
    ``persist`` the result is kept for many steps and has to be released; without, it serves a single one."""
    spark = edges.sparkSession
    cols = salt_cols or edges.columns
    base = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                        F.xxhash64(*[F.col(c) for c in cols]).alias("_h"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK) if persist else checkpoint(base)
    links = base.count()
    longest = min(LONGEST_LIST, skew.hot_threshold(links, shuffle_partitions(spark)))
    hot = None
    if links > longest:
        degrees = base.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
        hot = skew.resolve_hot_keys(skew.hot_keys(degrees, "src", "d", longest))
    if hot is None:
        keys, salted = ["src"], base.withColumn("_salt", F.lit(0))
    else:
        keys, salted = ["src", "_salt"], skew.salt_big_side(base, "src", hot, ["_h"])
    lists = salted.repartition(shuffle_partitions(spark), *keys).groupBy("src", "_salt").agg(F.collect_list("dst").alias("targets"))
    degree = F.size("targets").cast("long")
    if hot is not None:
        lists, degree = lists.join(F.broadcast(hot.drop("_salts")), "src", "left"), F.coalesce("d", degree)
    blocks = lists.select("src", "_salt", degree.alias("d"), "targets")
    if persist:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
        base.unpersist()
    return EdgeGraph(blocks, hot, links)


def _edge_sums(graph: EdgeGraph, ranks: DataFrame) -> DataFrame:
    ranks = ranks.withColumnRenamed("page_id", "src")
    if graph.hot is None:
        met = graph.blocks.join(ranks, "src")
    else:
        met = graph.blocks.join(skew.salt_small_side(ranks, "src", graph.hot), ["src", "_salt"])
    return _sum_shares(met.select(F.explode("targets").alias("page_id"), (F.col("rank") / F.col("d")).alias("share")))


def edge_step(graph: EdgeGraph, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One sparse step over a prepared edge table."""
    return _damped(_edge_sums(graph, ranks), damping, base)


def edge_dense_step(graph: EdgeGraph, vertices: DataFrame, ranks: DataFrame,
                    damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One dense step over a prepared edge table; every id of ``vertices`` keeps a row."""
    return _densify(vertices, _edge_sums(graph, ranks), damping, base)


def link_weights(links: DataFrame) -> DataFrame:
    """(page_id, dst, weight) from counted links (page_id, dst, links): the part of a page's rank that
    each target receives."""
    degrees = links.groupBy("page_id").agg(F.sum("links").alias("_d"))
    return links.join(degrees, "page_id").select("page_id", "dst", (F.col("links") / F.col("_d")).alias("weight"))


def weighted_step(weights: DataFrame, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One sparse step over ``link_weights``; ids may be of any type."""
    sent = weights.join(ranks, "page_id").select(F.col("dst").alias("page_id"), (F.col("rank") * F.col("weight")).alias("share"))
    return _damped(_sum_shares(sent), damping, base)


def read_ranks(spark: SparkSession, path: str, schema: T.StructType = RANKS) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def step_path(run_dir: str, step: int) -> str | None:
    """Folder of the committed result of ``step`` in ``run_dir``, if any."""
    spark = SparkSession.getActiveSession()
    prefix = f"step-{step:05d}."
    for name in sorted(list_dirs(spark, run_dir)):
        if name.startswith(prefix) and is_committed(spark, f"{run_dir}/{name}"):
            return f"{run_dir}/{name}"
    return None


def iterate(spark: SparkSession, step, start: DataFrame, steps: int, run_dir: str) -> DataFrame:
    """Apply ``step`` (ranks -> ranks) ``steps`` times, writing each result under ``run_dir``.

    A rerun with the same ``run_dir`` resumes after the last committed step. With ``steps == 0``
    the start ranks are returned unchanged.
    """
    if steps <= 0:
        return start
    done = latest_committed(spark, run_dir, "step-")
    current, ranks = 0, start
    if done is not None and done[0] <= steps:
        current, path = done
        ranks = read_ranks(spark, path, start.schema)
    while current < steps:
        nxt = step(ranks)
        out = new_attempt_dir(run_dir, f"step-{current + 1:05d}")
        write_table(nxt, out)
        current += 1
        ranks = read_ranks(spark, out, start.schema)
    return ranks


def iterate_until_stable(spark: SparkSession, step, start: DataFrame, tolerance: float,
                         max_steps: int, run_dir: str) -> tuple[DataFrame, int]:
    """Apply ``step`` (start ranks or its own last result -> (page_id, rank, delta, ...)) until the largest
    change of a step is below ``tolerance`` or ``max_steps`` steps have run.

    Every step is written under ``run_dir``; its largest change is observed while it is written,
    so a step costs one job. Returns the last ranks and the number of steps run; a rerun resumes.
    """
    done = latest_committed(spark, run_dir, "step-")
    current, state, last_delta = 0, start, None
    if done is not None:
        current, path = done
        state = spark.read.parquet(path)
        last_delta = state.agg(F.max("delta")).first()[0]
    while current < max_steps and not (last_delta is not None and last_delta < tolerance):
        out = new_attempt_dir(run_dir, f"step-{current + 1:05d}")
        watch = Observation(f"delta-{current + 1}")
        following = step(state)
        write_table(following.observe(watch, F.max("delta").alias("max_delta")), out)
        current += 1
        last_delta = watch.get.get("max_delta")
        if last_delta is None:
            last_delta = 0.0
        state = spark.read.schema(following.schema).parquet(out)
    return state.select("page_id", "rank"), current

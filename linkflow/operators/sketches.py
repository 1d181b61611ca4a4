"""Approximate statistics of the link log with bounded error, in one or two passes.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``); relative standard
  error 0.5% gives estimates within 2% (four standard errors).
* Quantiles use ``percentile_approx`` with accuracy 10,000: the returned value's rank lies within
  N / 10,000 of the requested one, ten times inside a 0.001 * N budget.
* Heavy targets come from a frequent-items sketch of the distinct rows, whose error is a set share of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def distinct_estimates(df: DataFrame, cols: dict[str, str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: for each output name, an estimate of the distinct values of its column."""
    return df.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(name) for name, c in cols.items()])


def distinct_per_key(df: DataFrame, key: str, value: str, out: str, log_buckets: int = 12) -> DataFrame:
    """(key, out): estimated distinct ``value`` per ``key``; never below 1 for a key that occurs.

    These sketches grow with what they hold, so a key with few values costs a few dozen bytes."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, log_buckets))
    return df.groupBy(key).agg(F.greatest(F.coalesce(estimate, F.lit(1)), F.lit(1)).cast("bigint").alias(out))


def quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, value): an approximate ``probs`` quantile of ``col`` per row, values taken from the data."""
    est = df.agg(F.percentile_approx(col, probs, accuracy).alias("_v"))
    zipped = est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                                               F.col("_v").alias("value"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def heavy_targets(links: DataFrame, share: float = 0.005, floor_share: float = 0.004) -> DataFrame:
    """(page_id, links_est): pages that are the dst of at least ``share`` of the distinct link
    rows, and none below ``floor_share``.

    Copies are dropped first, so they neither hide nor lift a page. Every task then keeps a frequent-items
    sketch of bounded size, and the sketches are merged: no page gets a counter of its own. The sketch is off
    by at most ``3.5 / tracked`` of all rows, a tenth of the gap between the two shares or less."""
    cut = 0.5 * (share + floor_share)
    tracked = math.ceil(35 / (share - floor_share))
    sketch = links.dropDuplicates().agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(dst, {math.ceil(2 / cut)}, {tracked})").alias("top"))
    return sketch.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(cut) * F.col("total")).select(
        F.col("t.item").alias("page_id"), F.col("t.count").alias("links_est"))

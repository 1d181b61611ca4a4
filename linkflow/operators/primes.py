"""Primes by a segmented sieve of Eratosthenes, and the sieve's filter step on a table.

``primes(spark, upper)`` cuts [2, upper] into segments, one row each, spread evenly over tasks by
``spark.range``. The base primes up to ``isqrt(upper)`` come from the same operator applied to
``isqrt(upper)``; their number is bounded by about ``2 * sqrt(upper) / ln(upper)`` (3,401 for one
billion), so they travel to the tasks with the function. Inside a task, ``mapInPandas`` sieves
each segment with a NumPy mask: marking multiples is a strided slice assignment per base prime,
which Spark's array functions can only do one boxed element at a time. No shuffle; one row per
prime.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SEGMENT = 1 << 16
MAX_SEGMENT = 1 << 22


def drop_multiples(df: DataFrame, col: str, divisors: list[int]) -> DataFrame:
    """Rows of ``df`` whose ``col`` no divisor divides; a value equal to a divisor, and 0, are dropped."""
    if not divisors:
        return df
    keep: Column = F.lit(True)
    for d in divisors:
        keep = keep & (F.pmod(F.col(col), F.lit(int(d))) != 0)
    return df.where(keep)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(F.col("id").alias("prime"))


def segment_size(upper: int) -> int:
    """Numbers per segment: about sqrt(upper), kept between 2**16 and 2**22."""
    return int(min(MAX_SEGMENT, max(MIN_SEGMENT, math.isqrt(upper))))


def _sieve(base: np.ndarray, upper: int, segment: int):
    def run(batches):
        for pdf in batches:
            for lo in pdf["lo"].to_numpy():
                lo = int(lo)
                hi = min(lo + segment - 1, upper)
                keep = np.ones(hi - lo + 1, dtype=bool)
                for p in base:
                    p = int(p)
                    sq = p * p
                    if sq > hi:
                        break
                    first = max(sq, lo + (-lo) % p)
                    keep[first - lo::p] = False
                yield pd.DataFrame({"prime": np.flatnonzero(keep).astype(np.int64) + lo})
    return run


def primes(spark: SparkSession, upper: int) -> DataFrame:
    """(prime BIGINT): every prime p with 2 <= p <= upper; empty when upper < 2."""
    upper = int(upper)
    if upper < 2:
        return _empty(spark)
    if upper < 4:
        return spark.range(2, upper + 1).select(F.col("id").alias("prime"))
    base = np.array(sorted(r[0] for r in primes(spark, math.isqrt(upper)).collect()), dtype=np.int64)
    segment = segment_size(upper)
    n_segments = math.ceil((upper - 1) / segment)
    slices = max(1, min(n_segments, spark.sparkContext.defaultParallelism * 4))
    segs = spark.range(0, n_segments, numPartitions=slices).select(
        (F.lit(2) + F.col("id") * F.lit(segment)).alias("lo"))
    return segs.mapInPandas(_sieve(base, upper, segment), "prime long")

"""Exact totals, slices, chunks, unions and primes on small inputs built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkflow.operators import primes
from linkflow.operators.positions import with_position


def vec(spark, values, idx=None, value_type="long"):
    idx = idx if idx is not None else list(range(len(values)))
    return spark.createDataFrame(list(zip(idx, values)), f"idx long, value {value_type}")


def test_positions_follow_idx_with_gaps(spark):
    df = vec(spark, [10, 20, 30, 40], idx=[100, 7, 55, 3]).repartition(3)
    got = {r.idx: r.position for r in with_position(df, "idx").collect()}
    assert got == {3: 0, 7: 1, 55: 2, 100: 3}


@pytest.mark.parametrize("upper,count", [(-3, 0), (1, 0), (2, 1), (3, 2), (4, 2), (30, 10), (49, 15)])
def test_prime_counts_at_the_edges(spark, upper, count):
    assert primes.primes(spark, upper).count() == count


def test_primes_match_trial_division(spark):
    got = sorted(r.prime for r in primes.primes(spark, 5000).collect())
    want = [n for n in range(2, 5001) if all(n % d for d in range(2, int(n ** 0.5) + 1))]
    assert got == want


def test_primes_up_to_200000(spark):
    row = primes.primes(spark, 200_000).agg(F.count(F.lit(1)).alias("n"), F.max("prime").alias("m"),
                                           F.sum("prime").alias("s")).first()
    assert (row.n, row.m, row.s) == (17_984, 199_999, 1_709_600_813)


def test_drop_multiples(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "value")
    got = sorted(r.value for r in primes.drop_multiples(df, "value", [2, 3, 5, 7]).collect())
    assert got == [n for n in range(50) if all(n % d for d in (2, 3, 5, 7))]
    assert 7 not in got and 0 not in got and 1 in got

"""Positions of rows in sort order: over a whole table without a single-task window, and per key.

``with_position(df, order)`` gives every row the number of rows before it (``order`` must leave no
ties). Plan: range-partition and sort on ``order``; tag each row with
``monotonically_increasing_id`` (partition index in the high bits, row number inside the sorted
partition in the low 33 bits); checkpoint so both uses below see the same rows; count rows per
partition (one row per partition); turn the counts into offsets; and add the offset of the row's
partition through a broadcast join whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.runtime import checkpoint, shuffle_partitions

_LOW_BITS = 33


def with_position(df: DataFrame, order: str | list[Column], out_col: str = "position") -> DataFrame:
    """``df`` plus ``out_col`` (BIGINT): 0-based position of the row by ``order``, a column name or sort
    columns, in which no two rows may be equal."""
    spark = df.sparkSession
    cols = df.columns
    sort = [F.col(order)] if isinstance(order, str) else order
    ordered = (df.repartitionByRange(shuffle_partitions(spark), *sort)
               .sortWithinPartitions(*sort)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = checkpoint(ordered)
    tagged = ordered.select(*cols, F.shiftright("_mid", _LOW_BITS).alias("_part"),
                            F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)).alias("_local"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.select(*cols, (F.col("_offset") + F.col("_local")).alias(out_col))


def with_neighbours(df: DataFrame, key: str, col: str, block: int = 100_000) -> DataFrame:
    """(key, col, previous, next): for every distinct pair of ``key`` and ``col`` the values of ``col`` before
    and after it under the same key, null at the ends.

    Rows are looked at in blocks of bounded length, cut by their position in the whole table; the rows at a
    cut are in both blocks. A key that holds a large share of the rows is spread over many tasks."""
    placed = with_position(df.select(key, col).distinct(), [F.col(key), F.col(col)], "_at")
    at = F.col("_at")
    home = F.floor(at / F.lit(block))
    blocks = F.array_distinct(F.array(home, F.floor((at - 1) / F.lit(block)), F.floor((at + 1) / F.lit(block))))
    copies = placed.select(key, col, home.alias("_home"), F.explode(blocks).alias("_block"))
    near = Window.partitionBy("_block", key).orderBy(col)
    return copies.select(key, col, F.lag(col).over(near).alias("previous"), F.lead(col).over(near).alias("next"),
                         "_home", "_block").where("_home = _block").drop("_home", "_block")


def top_per_key(df: DataFrame, key: str, order: list[Column], n: int, out_col: str = "position") -> DataFrame:
    """The first ``n`` rows of every ``key`` by ``order``, numbered from 1 in ``out_col``.

    Spark keeps at most ``n`` rows per key in each task before the shuffle, so a key with a large share of
    the rows sends only a few of them."""
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(window)).where(F.col(out_col) <= n)

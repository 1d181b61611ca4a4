"""Values at given positions in sort order, found by counting instead of sorting.

Each pass counts the rows of up to 4,096 value ranges and goes on inside the ones that hold a wanted
position. Only counts are shuffled, and for a few positions the range filter reaches the Parquet scan. A
64-bit column needs six passes at most, a column that spans less than 16 million values two. With many
positions every range is split less finely, so that a pass never returns more than about ``_COUNTS`` rows.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 12
_COUNTS = 1 << 17
_FEW = 64


def values_at(df: DataFrame, col: str, positions: list[int]) -> list[int | None]:
    """For every 0-based position the value of the unique integer column ``col`` that has so many
    smaller ones; None where there is no such row."""
    low, high, rows = df.agg(F.min(col), F.max(col), F.count(col)).first()
    # position: first and last value of the range that holds it, rows before that range
    found = {p: (low, high, 0) for p in positions if 0 <= p < rows}
    shift = (high - low).bit_length() if found else 0
    whole = True
    while shift:
        ranges = sorted({r[:2] for r in found.values()})
        if whole or len(ranges) <= _FEW:
            inside = reduce(or_, [F.col(col).between(a, b) for a, b in ranges])
        else:  # a look-up in a set, whatever the number of ranges
            inside = F.shiftright(F.col(col).cast("long"), shift).isin([a >> shift for a, _ in ranges])
        whole = False
        shift = max(0, shift - min(_BITS, max(1, (_COUNTS // len(ranges)).bit_length() - 1)))
        part = F.shiftright(F.col(col).cast("long"), shift)
        counts = sorted(tuple(r) for r in df.where(inside).groupBy(part.alias("part")).count().collect())
        for p, (first, _, before) in found.items():
            at = bisect_left(counts, (first >> shift,))
            while p >= before + counts[at][1]:
                before += counts[at][1]
                at += 1
            found[p] = (counts[at][0] << shift, (counts[at][0] + 1 << shift) - 1, before)
    return [found[p][0] if p in found else None for p in positions]

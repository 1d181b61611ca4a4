"""Exact totals over the number_vectors table: whole columns, a position slice, k chunks.

Positions are 0-based ranks by ``idx`` (which is unique but may have gaps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators import primes, vectors
from linkflow.sources.tables import read_number_vectors

SLICE_START, SLICE_END = 1_000, 1_000_000
CHUNKS = 7
TOTAL_CHUNKS = 4
DIVISORS = [2, 3, 5, 7]


def sum_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit total of the 32-bit column."""
    return vectors.total(read_number_vectors(spark, data_dir), "int_value")


def sum_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of the 64-bit column; an out-of-range total raises."""
    return vectors.total(read_number_vectors(spark, data_dir), "long_value")


def sum_slice(spark: SparkSession, data_dir: str, start: int = SLICE_START, end: int = SLICE_END) -> DataFrame:
    """Exact total of long_value over positions [start, end)."""
    return vectors.sum_slice(read_number_vectors(spark, data_dir), "idx", "long_value", start, end)


def assign_chunks(spark: SparkSession, data_dir: str, k: int = CHUNKS) -> DataFrame:
    """Every row tagged with its contiguous chunk of size ceil(n / k)."""
    df = read_number_vectors(spark, data_dir).select("idx", "long_value")
    return vectors.assign_chunks(df, "idx", k).select("idx", "long_value", "chunk_id")


def chunk_sums(spark: SparkSession, data_dir: str, k: int = CHUNKS) -> DataFrame:
    """Exact sums of long_value over exactly k contiguous chunks, empty ones included."""
    return vectors.chunk_sums(read_number_vectors(spark, data_dir), "idx", "long_value", k)


def chunked_total(spark: SparkSession, data_dir: str, k: int = TOTAL_CHUNKS) -> DataFrame:
    """The sum of the k chunk sums; equals the plain total."""
    return vectors.chunked_total(read_number_vectors(spark, data_dir), "idx", "long_value", k)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact running total at every position: the sum of a slice is the difference of two rows."""
    return vectors.running_totals(read_number_vectors(spark, data_dir), "idx", "long_value")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping producers (first 60% and last 60% of positions) merged without loss."""
    df = read_number_vectors(spark, data_dir)
    n = df.count()
    return vectors.union_all(vectors.slice_rows(df, "idx", 0, -(-6 * n // 10)), vectors.slice_rows(df, "idx", 4 * n // 10, n))


def drop_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose idx no divisor in 2, 3, 5, 7 divides."""
    return primes.drop_multiples(read_number_vectors(spark, data_dir), "idx", DIVISORS)


# Result SQL (DuckDB dialect, tables as views of the same names) stating what the vector
# queries return; tests compare the queries with it.

INT_TOTAL_SQL = "SELECT CAST(coalesce(sum(int_value), 0) AS BIGINT) AS total FROM number_vectors"

LONG_TOTAL_SQL = "SELECT CAST(coalesce(sum(long_value), 0) AS BIGINT) AS total FROM number_vectors"

RUNNING_TOTALS_SQL = """SELECT idx, CAST(coalesce(sum(long_value) OVER (ORDER BY idx), 0) AS BIGINT) AS running_total
FROM number_vectors"""

POSITIONS_CTE = """p AS (SELECT idx, int_value, long_value, row_number() OVER (ORDER BY idx) - 1 AS pos FROM number_vectors),
n AS (SELECT count(*) AS n FROM number_vectors)"""

SLICE_TOTAL_SQL = f"""WITH {POSITIONS_CTE}
SELECT CAST(coalesce(sum(long_value), 0) AS BIGINT) AS total FROM p WHERE pos >= {SLICE_START} AND pos < {SLICE_END}"""

CHUNK_OF_EVERY_ROW_SQL = f"""WITH {POSITIONS_CTE}
SELECT idx, long_value, CAST(pos // greatest(1, (n.n + {CHUNKS} - 1) // {CHUNKS}) AS INTEGER) AS chunk_id FROM p, n"""


def _chunk_sums_sql(k: int) -> str:
    return f"""WITH {POSITIONS_CTE},
s AS (SELECT greatest(1, (n.n + {k} - 1) // {k}) AS size, n.n FROM n),
c AS (SELECT unnest(range(0, {k})) AS chunk_id)
SELECT CAST(c.chunk_id AS INTEGER) AS chunk_id, least(c.chunk_id * s.size, s.n) AS start_pos,
       least((c.chunk_id + 1) * s.size, s.n) AS end_pos,
       CAST(coalesce((SELECT sum(long_value) FROM p WHERE p.pos >= c.chunk_id * s.size
                      AND p.pos < (c.chunk_id + 1) * s.size), 0) AS BIGINT) AS total
FROM c, s"""


CHUNK_SUMS_SQL = _chunk_sums_sql(CHUNKS)

CHUNKED_TOTAL_SQL = f"SELECT CAST(sum(total) AS BIGINT) AS total FROM ({_chunk_sums_sql(TOTAL_CHUNKS)})"

OVERLAPPING_PRODUCERS_SQL = f"""WITH {POSITIONS_CTE}
SELECT idx, int_value, long_value FROM p, n WHERE p.pos < ceil(0.6 * n.n)
UNION ALL
SELECT idx, int_value, long_value FROM p, n WHERE p.pos >= floor(0.4 * n.n)"""

NO_SMALL_DIVISOR_SQL = """SELECT idx, int_value, long_value FROM number_vectors
WHERE idx % 2 <> 0 AND idx % 3 <> 0 AND idx % 5 <> 0 AND idx % 7 <> 0"""

"""Versioned snapshot tables maintained by upserts, of a stream's batches or of whole tables.

A snapshot table is a folder of versions ``v{batch:012d}.{attempt}``, each committed by Spark's
``_SUCCESS`` marker. Rows lie in buckets by a hash of their key, and a version holds only the buckets
that its batch touched: a small batch rewrites its own buckets, not the table. Batch ``b`` merges its rows
into the newest older copy of these buckets. A replayed batch after a restart finds version ``b``
committed and skips it, or rewrites it from the same older versions, so restarts neither lose nor
double-count rows. Readers take the newest committed copy of every bucket; every fiftieth version holds all
buckets, so they never look further back. Superseded versions stay in place for audit; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.runtime import is_committed, list_dirs, new_attempt_dir, write_table

BUCKETS = 64
COMPLETE_EVERY = 50

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def committed_versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(number, path) of every committed version of a snapshot table, oldest first."""
    found = []
    for name in list_dirs(spark, base):
        if not name.startswith("v"):
            continue
        number = name[1:].split(".", 1)[0]
        if number.isdigit() and is_committed(spark, f"{base}/{name}"):
            found.append((int(number), f"{base}/{name}"))
    return sorted(found)


def next_version(spark: SparkSession, base: str) -> int:
    versions = committed_versions(spark, base)
    return versions[-1][0] + 1 if versions else 0


def _bucket(key: list[str]) -> Column:
    """A row's bucket, by the hash that Spark also shuffles by, so that a task writes few buckets."""
    return F.pmod(F.hash(*key), F.lit(BUCKETS)) if key else F.lit(0)


def _touched(rows: DataFrame, key: list[str]) -> set[int]:
    return {r[0] for r in rows.select(_bucket(key)).distinct().collect()}


def _newest_buckets(spark: SparkSession, base: str, before: int | None = None) -> dict[int, str]:
    """The folder with the newest committed copy of every bucket, of versions older than ``before``."""
    newest: dict[int, str] = {}
    for number, path in reversed(committed_versions(spark, base)):
        if before is not None and number >= before:
            continue
        for name in list_dirs(spark, path):
            newest.setdefault(int(name.removeprefix("bucket=")), f"{path}/{name}")
        if number % COMPLETE_EVERY == 0:
            break
    return newest


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The current rows of a snapshot table; empty when it has no committed version."""
    return _read(spark, list(_newest_buckets(spark, base).values()), schema)


def read_touched(rows: DataFrame, base: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The current rows of those buckets that hold a ``key`` of ``rows``."""
    touched = _touched(rows, key)
    return _read(rows.sparkSession, [p for b, p in _newest_buckets(rows.sparkSession, base).items() if b in touched], schema)


def version_name(number: int) -> str:
    """A folder name for one attempt at writing version ``number``."""
    return new_attempt_dir("", f"v{number:012d}").strip("/")


def write_version(rows: DataFrame, base: str, name: str, number: int, schema: T.StructType, merge: Merge,
                  key: list[str]) -> None:
    """Write merge(older rows, ``rows``) for the buckets that ``rows`` touch as version ``number``, in folder ``name``."""
    older = _newest_buckets(rows.sparkSession, base, number)
    if number % COMPLETE_EVERY:
        touched = _touched(rows, key)
        older = {b: p for b, p in older.items() if b in touched}
    merged = merge(_read(rows.sparkSession, list(older.values()), schema), rows)
    write_table(merged.select(*schema.fieldNames(), _bucket(key).alias("bucket")), f"{base}/{name}", ["bucket"])


def merge_rows(rows: DataFrame, base: str, schema: T.StructType, merge: Merge, key: list[str]) -> DataFrame:
    """Merge ``rows`` into the snapshot table under ``base`` as its next version and return the table."""
    number = next_version(rows.sparkSession, base)
    write_version(rows, base, version_name(number), number, schema, merge, key)
    return read_latest(rows.sparkSession, base, schema)


def upsert_batch(base: str, schema: T.StructType, merge: Merge, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into the snapshot table as version ``batch_id``.

    ``merge`` takes the older rows of the batch's buckets and the batch, and keeps rows of other keys as they are."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if any(number == batch_id for number, _ in committed_versions(batch.sparkSession, base)):
            return
        batch.persist()
        try:
            write_version(batch, base, version_name(batch_id), batch_id, schema, merge, key)
        finally:
            batch.unpersist()

    return run

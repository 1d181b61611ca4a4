"""Binary record files written and read by Spark tasks, with a separate index of every record.

Each task writes its partition, in order, into one new file and returns an index row per record. The
index becomes a Parquet table, and only files it names count: what a failed or repeated task attempt
left behind is never read. A folder without a scheme is taken where Spark itself would look for it. Files
are opened through ``pyarrow.fs``, so the folder may be on any store that Arrow can open.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.runtime import qualified_path

INDEX = "part int, file string, offset long, length long, n long, before long"
SPAN_BYTES = 8 << 20
SPANS_PER_TASK = 4


def arrow_uri(uri: str) -> str:
    """A URI as Hadoop writes it in the form that Arrow reads."""
    scheme, _, rest = uri.partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest.removeprefix('//')}"


def _store(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def write_records(rows: DataFrame, folder: str, frame: Callable[[pa.RecordBatch], Iterable[tuple[bytes, int]]],
                  suffix: str) -> DataFrame:
    """Write ``rows`` as files under ``folder``/data and return their index, stored under ``folder``/index.

    ``frame`` turns a batch into (record bytes, n) pairs. The index has one row per record: the
    partition, file, offset and length, ``n``, and ``before``, the sum of ``n`` before it in the file."""
    spark = rows.sparkSession
    data = arrow_uri(qualified_path(spark, f"{folder}/data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{data}/part-{part:05d}-{uuid.uuid4().hex}{suffix}"
        sink, offset, before = None, 0, 0
        for batch in batches:
            if sink is None:
                store, path = _store(name)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(path, compression=None)
            index: list[tuple] = []
            for record, n in frame(batch):
                sink.write(record)
                index.append((part, name, offset, len(record), n, before))
                offset, before = offset + len(record), before + n
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), _TYPES)], _NAMES)
        if sink is not None:
            sink.close()

    rows.mapInArrow(run, INDEX).write.mode("errorifexists").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


_NAMES = [field.split()[0] for field in INDEX.split(", ")]
_TYPES = [pa.int32(), pa.string(), *[pa.int64()] * 4]


def read_records(index: DataFrame, parse: Callable[[bytes, int], Iterator[tuple]], schema: str,
                 arrow_schema: pa.Schema) -> DataFrame:
    """Rows that ``parse`` makes of the files' records, in spans of about ``SPAN_BYTES`` per call.

    ``parse`` gets whole records in file order and the sum of ``n`` of everything before them in all
    files, in the order of the partitions."""
    parts = index.groupBy("part").agg(F.sum("n").alias("n"))
    first = parts.select(F.col("part").alias("_part"), F.expr(
        "coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("first"))
    spans = index.groupBy("part", "file", F.floor(F.col("offset") / SPAN_BYTES)).agg(
        F.min("offset").alias("low"), F.max(F.col("offset") + F.col("length")).alias("high"), F.min("before").alias("before"))
    placed = spans.join(first, F.col("part") == F.col("_part")).select(
        "file", "low", "high", (F.col("first") + F.col("before")).alias("before"))
    # Spans are tiny rows, so only a fixed number of partitions keeps Spark from merging them into one task.
    tasks = math.ceil((index.agg(F.sum("length")).first()[0] or 0) / (SPAN_BYTES * SPANS_PER_TASK))
    placed = placed.repartition(max(1, tasks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, low, high, before in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = _store(file)
                with store.open_input_file(path) as source:
                    rows = list(parse(source.read_at(high - low, low), before))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    return placed.mapInArrow(run, schema)

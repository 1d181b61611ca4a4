"""Structured Streaming jobs over the crawl tables.

Sources are file streams with declared schemas: a folder that new Parquet files land in, or a
glob. Each job runs with ``Trigger.availableNow`` (process what has arrived, then stop) so it can
be scheduled like a batch job; a long-running deployment can use a processing-time trigger with
the same code. Every job keeps a checkpoint folder, so a stopped job resumes where it stopped.

* Link ingest drops re-delivered copies with streaming deduplication (exact: the state holds every
  distinct row; set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for
  large state) and appends to a Parquet file sink, which commits each batch exactly once.
* Counts (in-degree, hourly counts, vector totals) are streaming aggregations in update or
  complete mode. Their rows carry absolute values, so writing them into versioned snapshot
  tables (``linkflow.streaming.snapshots``) is idempotent under replay.
* Current-row tables (pages, ranks) are upserted batch by batch with the same "newest row per key"
  rule as the batch jobs: a late, older row never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.operators import crawl
from linkflow.operators.vectors import as_bigint, wide_sum
from linkflow.runtime import checkpoint, stream_dir
from linkflow.sources.tables import NUMBER_VECTORS, PAGE_LINKS, RANK_SNAPSHOTS, WEB_PAGES
from linkflow.streaming import snapshots

LINK_COLUMNS = ["src", "dst", "found_at", "anchor"]

IN_DEGREE = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("in_links", T.LongType())])
HOUR_SOURCES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("src", T.LongType()),
    T.StructField("links", T.LongType()),
])
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("links", T.LongType()),
    T.StructField("pages", T.LongType()),
])
CURRENT_PAGES = WEB_PAGES
CURRENT_RANKS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])
VECTOR_TOTALS = T.StructType([
    T.StructField("n_rows", T.LongType()),
    T.StructField("int_total", T.LongType()),
    T.StructField("long_total", T.LongType()),
])


def table_glob(data_dir: str, name: str) -> str:
    """A streaming source path for table ``name`` of a data folder (file or folder of files).

    A stream takes a single file only through a pattern; this one matches the exact name alone."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replace_by_key(key: list[str]):
    """Merge rule for absolute-valued update rows: batch rows replace previous rows of their key."""
    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return previous.join(batch.select(*key), key, "left_anti").unionByName(batch)
    return merge


def ingest_links(links: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Append each distinct link row of a link stream to the link table, exactly once."""
    deduped = links.dropDuplicates(LINK_COLUMNS)
    _run(deduped.writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint_path))


def _ingested(spark: SparkSession, source: str, max_files: int | None) -> str:
    folder = stream_dir(spark, "stream-link-ingest", source)
    table = f"{folder}/table"
    ingest_links(read_stream(spark, source, PAGE_LINKS, max_files), table, f"{folder}/checkpoint")
    return table


def stream_link_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the link log stream into the link table, once per distinct row; returns the table."""
    table = _ingested(spark, source or table_glob(data_dir, "page_links"), max_files_per_trigger)
    return spark.read.schema(PAGE_LINKS).parquet(table)


def stream_in_degree(spark: SparkSession, data_dir: str, source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct link rows into each page, kept in a snapshot table."""
    source = source or table_glob(data_dir, "page_links")
    folder = stream_dir(spark, "stream-in-degree", source)
    links = read_stream(spark, source, PAGE_LINKS, max_files_per_trigger)
    counts = links.dropDuplicates(LINK_COLUMNS).groupBy(F.col("dst").alias("page_id")).agg(
        F.count(F.lit(1)).alias("in_links"))
    table = f"{folder}/table"
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(snapshots.upsert_batch(table, IN_DEGREE, replace_by_key(["page_id"]), ["page_id"]))
         .option("checkpointLocation", f"{folder}/checkpoint"))
    return snapshots.read_latest(spark, table, IN_DEGREE)


def _hourly_batch(pairs_table: str, hourly_table: str):
    hour = ["window_start"]  # pairs lie in buckets by hour, so an hour is counted from its own buckets alone
    merge_pairs = snapshots.upsert_batch(pairs_table, HOUR_SOURCES, replace_by_key(["window_start", "src"]), hour)
    merge_hours = snapshots.upsert_batch(hourly_table, HOURLY, replace_by_key(hour), hour)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            hours = checkpoint(batch.select("window_start").distinct())
            merge_pairs(batch, batch_id)
        finally:
            batch.unpersist()
        pairs = snapshots.read_touched(hours, pairs_table, HOUR_SOURCES, hour)
        merge_hours(pairs.join(hours, "window_start", "left_semi").groupBy("window_start").agg(
            F.sum("links").alias("links"), F.count(F.lit(1)).alias("pages")), batch_id)

    return run


def stream_hourly_new_links(spark: SparkSession, data_dir: str, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct link rows and distinct linking pages per hour of found_at, late rows included.

    The link stream is first ingested once per distinct row; a second stream over the link table
    keeps per (hour, src) counts, and every batch rewrites the totals of the hours it touched.
    """
    source = source or table_glob(data_dir, "page_links")
    links_table = _ingested(spark, source, max_files_per_trigger)
    folder = stream_dir(spark, "stream-hourly-links", source)
    distinct_rows = read_stream(spark, links_table, PAGE_LINKS)
    pairs = distinct_rows.groupBy(F.window("found_at", "1 hour").start.alias("window_start"), "src").agg(
        F.count(F.lit(1)).alias("links"))
    hourly = f"{folder}/hourly"
    _run(pairs.writeStream.outputMode("update")
         .foreachBatch(_hourly_batch(f"{folder}/pairs", hourly))
         .option("checkpointLocation", f"{folder}/checkpoint"))
    return snapshots.read_latest(spark, hourly, HOURLY)


def stream_page_upsert(spark: SparkSession, data_dir: str, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-pages table (newest crawl per page) up to date from a crawl stream."""
    source = source or table_glob(data_dir, "web_pages")
    folder = stream_dir(spark, "stream-page-upsert", source)
    pages = read_stream(spark, source, WEB_PAGES, max_files_per_trigger)
    table = f"{folder}/table"
    _run(pages.writeStream.foreachBatch(
        snapshots.upsert_batch(table, CURRENT_PAGES, crawl.merge_latest_pages, ["page_id"]))
        .option("checkpointLocation", f"{folder}/checkpoint"))
    return snapshots.read_latest(spark, table, CURRENT_PAGES)


def stream_rank_upsert(spark: SparkSession, data_dir: str, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current rank per page (newest write, ties to the greater run) from a rank stream."""
    source = source or table_glob(data_dir, "rank_snapshots")
    folder = stream_dir(spark, "stream-rank-upsert", source)
    ranks = read_stream(spark, source, RANK_SNAPSHOTS, max_files_per_trigger)
    table = f"{folder}/table"
    _run(ranks.writeStream.foreachBatch(
        snapshots.upsert_batch(table, CURRENT_RANKS, crawl.merge_latest_ranks, ["page_id"]))
        .option("checkpointLocation", f"{folder}/checkpoint"))
    return snapshots.read_latest(spark, table, CURRENT_RANKS)


def stream_vector_total(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running exact row count and totals of a vector stream; a total beyond BIGINT raises."""
    source = source or table_glob(data_dir, "number_vectors")
    folder = stream_dir(spark, "stream-vector-total", source)
    values = read_stream(spark, source, NUMBER_VECTORS, max_files_per_trigger)
    totals = values.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("int_value"), F.lit(0).cast("bigint")).alias("int_total"),
        as_bigint(wide_sum("long_value")).alias("long_total"))
    table = f"{folder}/table"
    _run(totals.writeStream.outputMode("complete").foreachBatch(
        snapshots.upsert_batch(table, VECTOR_TOTALS, lambda previous, batch: batch, []))
        .option("checkpointLocation", f"{folder}/checkpoint"))
    result = snapshots.read_latest(spark, table, VECTOR_TOTALS)
    empty = spark.createDataFrame([(0, 0, 0)], VECTOR_TOTALS)
    return _or_zero(result, empty)


def _or_zero(result: DataFrame, zero: DataFrame) -> DataFrame:
    """``result``, or the zero row when no batch has run yet."""
    return result if result.take(1) else zero


# Result SQL (DuckDB dialect, tables as views of the same names) for the final state of each
# stream once every row has arrived; tests compare the streams with it.

FINAL_IN_DEGREE_SQL = """SELECT dst AS page_id, count(*) AS in_links
FROM (SELECT DISTINCT src, dst, found_at, anchor FROM page_links) GROUP BY dst"""

FINAL_HOURLY_LINKS_SQL = """SELECT date_trunc('hour', timezone('UTC', found_at)) AS window_start,
       count(*) AS links, count(DISTINCT src) AS pages
FROM (SELECT DISTINCT src, dst, found_at, anchor FROM page_links) GROUP BY 1"""

FINAL_VECTOR_TOTALS_SQL = """SELECT count(*) AS n_rows, CAST(coalesce(sum(int_value), 0) AS BIGINT) AS int_total,
       CAST(coalesce(sum(long_value), 0) AS BIGINT) AS long_total FROM number_vectors"""

"""Declared schemas and readers for the crawl and vector tables.

Every reader passes a fixed schema, so Spark never infers types and a changed file fails loudly
instead of silently widening a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("destinations", T.ArrayType(T.LongType())),
])

PAGE_LINKS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("found_at", T.TimestampType()),
    T.StructField("anchor", T.StringType()),
])

LINK_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("found_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PAGE_RANKS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
])

RANK_SNAPSHOTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])

NUMBER_VECTORS = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("int_value", T.IntegerType()),
    T.StructField("long_value", T.LongType()),
])

SCHEMAS = {
    "web_pages": WEB_PAGES,
    "page_links": PAGE_LINKS,
    "link_arrivals": LINK_ARRIVALS,
    "page_ranks": PAGE_RANKS,
    "rank_snapshots": RANK_SNAPSHOTS,
    "number_vectors": NUMBER_VECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder holding one ``{name}.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def read_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_links")


def read_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_ranks")


def read_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rank_snapshots")


def read_number_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_vectors")


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Number of rows of a table; Parquet answers this from its footers without reading columns."""
    return read_table(spark, data_dir, name).count()

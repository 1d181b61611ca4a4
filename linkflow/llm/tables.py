"""Readers for the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (documents, labels, benchmark, pages) of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; null for a null id."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string").cast("binary")) % F.lit(folds)

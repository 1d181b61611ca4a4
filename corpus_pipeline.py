"""From raw documents to piece ids: the stages that prepare a text corpus for training.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with their columns; the
last one returns the encoded documents. ``run`` writes each stage's result as Parquet into the shared
checkpoint folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.llm.contamination import drop_contaminated
from linkflow.llm.exact_copies import drop_exact_copies
from linkflow.llm.pieces import encode_and_verify
from linkflow.llm.quality import drop_poor_documents
from linkflow.llm.simhash import drop_near_duplicates
from linkflow.llm.tables import read_text_table
from linkflow.runtime import fresh_dir, write_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    return drop_poor_documents(docs, read_text_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every exact text."""
    return drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return drop_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every remaining document."""
    return encode_and_verify(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("benchmark passages", keep_uncontaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; returns the encoded documents."""
    folder = fresh_dir(spark, "corpus")
    docs = read_text_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        write_table(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
    return docs

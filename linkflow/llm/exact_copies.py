"""Exact deduplication: documents whose texts are equal up to runs of white space.

Texts are grouped by the 128-bit MD5 of the normalised text and, inside a hash, by the text itself,
so two texts that share a hash by accident never share a group. The aggregate keeps one row per
distinct text and task before it shuffles, so a group holding a third of the corpus costs one row
per task. Documents then look up their group by hash alone; both sides of that join carry a few
dozen bytes per row and come straight from a shuffle, so Spark can split a hot hash.

Defined results: a null text counts as empty; empty texts form one group; rows that repeat both
id and text are the same document and share one decision; a null id stays only if its whole group
has no other id. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import read_text_table
from linkflow.runtime import checkpoint

EXACT_COPIES_SQL = r"""
WITH n AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
), g AS (SELECT norm, min(doc_id) AS keep_id, count(*) AS group_size FROM n GROUP BY norm)
SELECT n.doc_id, g.keep_id, g.group_size, n.doc_id IS NOT DISTINCT FROM g.keep_id AS kept,
       sha256(n.norm) AS text_sha256
FROM n JOIN g USING (norm)
"""


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): the exact-copy group of every row."""
    rows = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
    rows = rows.select("doc_id", "norm", content_hash(F.col("norm")).alias("hash"))
    texts = rows.groupBy("hash", "norm").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    facts = [F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"]
    groups = checkpoint(texts.select("hash", *facts))
    shared = groups.groupBy("hash").count().where("count > 1").select("hash")
    if shared.isEmpty():
        found = rows.select("doc_id", "hash").join(groups, "hash")
    else:  # different texts under one hash: only the text itself can tell them apart
        clear = groups.join(shared, "hash", "left_anti")
        clashing = texts.join(shared, "hash", "left_semi").select("hash", "norm", *facts)
        found = rows.select("doc_id", "hash").join(clear, "hash").unionByName(
            rows.join(clashing, ["hash", "norm"]).drop("norm"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one per distinct text, with all their columns."""
    norm_hash = md5_bytes(normalised(F.col("text")))
    groups = exact_groups(docs)
    kept = checkpoint(groups.where("kept").select(
        F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha")))
    names = kept.distinct()
    sha = F.sha2(normalised(F.col("text")).cast("binary"), 256)
    stay = docs.join(names, docs["doc_id"].eqNullSafe(names["_keep_id"]) & (sha == names["_keep_sha"]), "left_semi")
    if kept.groupBy("_keep_id", "_keep_sha").count().where("count > 1").isEmpty():
        return stay
    names = [f"c{i}" for i in range(len(docs.columns))]  # so that no column of the caller can clash
    once = stay.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], norm_hash.alias("hash"))
    return once.dropDuplicates([names[docs.columns.index("doc_id")], "hash"]).drop("hash").toDF(*docs.columns)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy group of every document: which row stays and how many share its text."""
    return exact_groups(read_text_table(spark, data_dir, "documents"))

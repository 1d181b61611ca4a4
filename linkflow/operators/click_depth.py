"""Clicks from a site's front page to each of its pages, by breadth-first search over the link lists.

Every round follows the links of the pages reached last and writes the pages found for the first time
as the table's next level. Each list is followed once in a whole run, and a target linked from many
pages of a level is one row before it is shuffled. A lost executor costs at most one level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.runtime import fresh_dir, shuffle_partitions, write_table

KEY = ["page_id", "host"]


def click_depths(pages: DataFrame) -> DataFrame:
    """(page_id, host, depth) for every row of ``pages`` (page_id, host, is_front, destinations).

    Only links between pages of one host are clicks. Front pages have depth 0; pages that no clicks lead
    to, and all pages of a host without a front page, have a null depth."""
    spark = pages.sparkSession
    site = pages.select(*KEY, "is_front", "destinations").repartition(shuffle_partitions(spark), *KEY).persist(
        StorageLevel.MEMORY_AND_DISK)
    folder, depth = fresh_dir(spark, "click-depths"), 0
    schema = site.select(*KEY, F.lit(0).alias("depth")).schema
    found = site.where("is_front").select(*KEY)
    try:
        while True:
            write_table(found, f"{folder}/depth={depth}")
            reached = spark.read.schema(schema).parquet(folder)
            level = reached.where(F.col("depth") == depth).select(*KEY)
            if level.isEmpty():
                return pages.select(*KEY).join(reached, KEY, "left").select(*KEY, "depth")
            clicked = level.join(site, KEY).select(F.explode("destinations").alias("page_id"), "host").distinct()
            found = clicked.join(site.select(*KEY), KEY, "left_semi").join(reached.select(*KEY), KEY, "left_anti")
            depth += 1
    finally:
        site.unpersist()

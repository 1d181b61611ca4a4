"""Late-arrival report: links delivered after the watermark of the link stream has passed them.

The watermark of a delivery is the greatest found_at of everything delivered before it, minus the allowed
delay. It depends on delivery times alone, so neither the order of rows or files nor the size of the
portions read changes which links are late.

Plan: one pre-aggregated row per delivery time, a running maximum over those rows, and a join that brings
each link the watermark of its delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.sources.tables import read_table

DEFAULT_DELAY = "1 hour"

LATE_LINKS_SQL = """
WITH d AS (SELECT arrived_at, max(found_at) AS top FROM link_arrivals GROUP BY arrived_at),
m AS (SELECT arrived_at, max(top) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 1 HOUR AS watermark FROM d)
SELECT a.arrival_id, a.src, a.dst, a.found_at, a.arrived_at, m.watermark,
       epoch_us(m.watermark) - epoch_us(a.found_at) AS late_by_us
FROM link_arrivals a JOIN m USING (arrived_at) WHERE a.found_at < m.watermark"""


def late_links(arrivals: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """(arrival_id, src, dst, found_at, arrived_at, watermark, late_by_us) for every late link."""
    deliveries = arrivals.groupBy("arrived_at").agg(F.max("found_at").alias("top"))
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = deliveries.select("arrived_at", (F.max("top").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    late = arrivals.join(marks, "arrived_at").where(F.col("found_at") < F.col("watermark"))
    return late.select("arrival_id", "src", "dst", "found_at", "arrived_at", "watermark",
                       (F.unix_micros("watermark") - F.unix_micros("found_at")).alias("late_by_us"))


def late_link_report(spark: SparkSession, data_dir: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Links that were delivered too late under a watermark delay (default one hour)."""
    return late_links(read_table(spark, data_dir, "link_arrivals"), delay)

"""Streaming jobs fed file by file, stopped and restarted, against the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from linkflow.operators import crawl, graph
from linkflow.sources.tables import LINK_ARRIVALS, PAGE_LINKS, RANK_SNAPSHOTS, WEB_PAGES
from linkflow.streaming import jobs, late, snapshots

from conftest import assert_same_rows


def _split(spark, src_path, schema, out_dir, parts):
    """Write a table as ``parts`` files; rows are dealt round-robin so every file spans all hours."""
    df = spark.read.schema(schema).parquet(src_path).withColumn("_k", F.monotonically_increasing_id())
    dealt = df.withColumn("_part", (F.col("_k") % parts).cast("int")).drop("_k")
    files = []
    for i in range(parts):
        path = f"{out_dir}/part-{i:03d}.parquet"
        dealt.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _stage(spark, files, landing, upto):
    """Make the first ``upto`` files visible in the landing folder, as a loader would."""
    for i, path in enumerate(files[:upto]):
        target = f"{landing}/batch-{i:03d}"
        if not os.path.exists(target):
            spark.read.parquet(path).coalesce(1).write.parquet(target)


def test_link_ingest_and_in_degree_survive_restarts(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-links-")
    files = _split(spark, f"{sf01}/page_links.parquet", PAGE_LINKS, f"{work}/parts", 4)
    landing = f"{work}/landing"
    source = f"{landing}/batch-*"
    _stage(spark, files, landing, 2)
    jobs.stream_link_ingest(spark, "", source=source, max_files_per_trigger=1)
    jobs.stream_in_degree(spark, "", source=source, max_files_per_trigger=1)
    _stage(spark, files, landing, 4)
    _stage(spark, files, landing, 4)
    ingested = jobs.stream_link_ingest(spark, "", source=source, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{sf01}/page_links.parquet")
    assert_same_rows(ingested, crawl.distinct_links(raw).collect())
    counts = jobs.stream_in_degree(spark, "", source=source, max_files_per_trigger=1)
    assert_same_rows(counts, graph.in_degree(crawl.distinct_links(raw)).select("page_id", "in_links").collect())
    again = jobs.stream_link_ingest(spark, "", source=source)
    assert again.count() == ingested.count()


def test_hourly_counts_include_late_rows(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-hours-")
    files = _split(spark, f"{sf01}/page_links.parquet", PAGE_LINKS, f"{work}/parts", 3)
    landing = f"{work}/landing"
    _stage(spark, files, landing, 1)
    jobs.stream_hourly_new_links(spark, "", source=f"{landing}/batch-*", max_files_per_trigger=1)
    _stage(spark, files, landing, 3)
    hourly = jobs.stream_hourly_new_links(spark, "", source=f"{landing}/batch-*", max_files_per_trigger=1)
    links = crawl.distinct_links(spark.read.parquet(f"{sf01}/page_links.parquet"))
    want = links.groupBy(F.window("found_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("src").alias("pages"))
    assert_same_rows(hourly, want.collect())


def test_page_upsert_ignores_a_late_older_crawl(spark):
    work = tempfile.mkdtemp(prefix="stream-pages-")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    newer = [(1, "https://a.example/", t0 + dt.timedelta(days=2), 404, None)]
    older = [(1, "https://a.example/", t0, 200, [2, 3]), (2, "https://b.example/", t0, 200, [1])]
    spark.createDataFrame(newer, WEB_PAGES).coalesce(1).write.parquet(f"{work}/in/batch-000")
    jobs.stream_page_upsert(spark, "", source=f"{work}/in/batch-*")
    spark.createDataFrame(older, WEB_PAGES).coalesce(1).write.parquet(f"{work}/in/batch-001")
    current = {r.page_id: (r.status, list(r.destinations)) for r in
               jobs.stream_page_upsert(spark, "", source=f"{work}/in/batch-*").collect()}
    assert current == {1: (404, []), 2: (200, [1])}


def test_a_small_batch_rewrites_only_its_own_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "COMPLETE_EVERY", 4)
    base, schema = f"{tmp_path}/table", jobs.IN_DEGREE
    upsert = snapshots.upsert_batch(base, schema, jobs.replace_by_key(["page_id"]), ["page_id"])

    def counts():
        return {r.page_id: r.in_links for r in snapshots.read_latest(spark, base, schema).collect()}

    assert counts() == {}
    want = {i: 1 for i in range(1000)}
    upsert(spark.createDataFrame(list(want.items()), schema), 0)
    for batch_id in range(1, 6):
        rows = {7: batch_id, 2000 + batch_id: 5}
        upsert(spark.createDataFrame(list(rows.items()), schema), batch_id)
        upsert(spark.createDataFrame([(7, -1)], schema), batch_id)  # a replay of a finished batch
        want |= rows
        assert counts() == want
    folders = [len(list((tmp_path / "table").glob(f"v{i:012d}.*/bucket=*"))) for i in range(6)]
    assert folders[0] == folders[4] == snapshots.BUCKETS and all(1 <= n <= 2 for n in folders[1:4] + folders[5:])


def test_rank_upsert_newest_write_wins(spark):
    work = tempfile.mkdtemp(prefix="stream-ranks-")
    t0 = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(2, 10, 2.0, t0 + dt.timedelta(hours=1))], RANK_SNAPSHOTS).write.parquet(
        f"{work}/in/batch-000")
    jobs.stream_rank_upsert(spark, "", source=f"{work}/in/batch-*")
    spark.createDataFrame([(1, 10, 1.0, t0), (1, 11, float("nan"), t0)], RANK_SNAPSHOTS).write.parquet(
        f"{work}/in/batch-001")
    got = {r.page_id: (r.run_id, r.rank) for r in jobs.stream_rank_upsert(spark, "", source=f"{work}/in/batch-*").collect()}
    assert got[10] == (2, 2.0) and got[11][0] == 1 and got[11][1] != got[11][1]


def test_vector_total_counts_each_row_once(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-vector-")
    df = spark.read.parquet(f"{sf01}/number_vectors.parquet")
    df.where("idx % 2 = 0").write.parquet(f"{work}/in/batch-000")
    jobs.stream_vector_total(spark, "", source=f"{work}/in/batch-*")
    df.where("idx % 2 = 1").write.parquet(f"{work}/in/batch-001")
    got = jobs.stream_vector_total(spark, "", source=f"{work}/in/batch-*").first()
    again = jobs.stream_vector_total(spark, "", source=f"{work}/in/batch-*").first()
    want = df.agg(F.count(F.lit(1)), F.sum("int_value"), F.sum("long_value")).first()
    assert tuple(got) == tuple(want) == tuple(again)


def test_late_links_are_behind_everything_delivered_before(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    rows = [(h, 1, 2, t0 + h * hour, t0 + h * hour) for h in range(10)]
    rows += [(10, 3, 4, t0, t0 + 10 * hour),  # nine hours behind the newest link before it
             (11, 5, 6, t0 + 8 * hour, t0 + 10 * hour)]  # exactly at the watermark
    for parts in (1, 5):
        arrivals = spark.createDataFrame(rows, LINK_ARRIVALS).repartition(parts)
        report = late.late_links(arrivals, "1 hour").collect()
        assert [(r.arrival_id, r.late_by_us) for r in report] == [(10, 8 * 3600 * 10**6)]

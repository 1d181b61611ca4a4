"""What the load and merge jobs write: tables, quarantined rows and merged link history."""

from __future__ import annotations

from linkflow import runtime
from linkflow.operators import crawl
from linkflow.plans import tables
from linkflow.sources.tables import PAGE_LINKS, PAGE_RANKS

from conftest import assert_same_rows


def test_merging_the_same_log_again_changes_nothing(spark, sf01, tmp_path):
    first = tables.link_first_seen(spark, sf01, output_path=f"{tmp_path}/history")
    tables.load_page_links(spark, sf01, output_path=f"{tmp_path}/links")
    again = tables.link_first_seen(spark, sf01, f"{tmp_path}/history", f"{tmp_path}/links")
    assert_same_rows(again, first.collect())


def test_new_link_rows_add_to_the_history(spark):
    known = spark.createDataFrame([(1, 2, None, None), (1, 2, None, "a")], PAGE_LINKS)
    log = known.union(spark.createDataFrame([(1, 2, None, "b"), (1, 2, None, "b"), (3, 2, None, None)], PAGE_LINKS))
    merged = crawl.merge_link_history(crawl.link_first_seen(known), known, log)
    assert {(r.src, r.dst, r.times_found) for r in merged.collect()} == {(1, 2, 3), (3, 2, 1)}


def test_later_link_logs_merge_into_the_kept_history(spark, tmp_path):
    def history(rows):
        log = spark.createDataFrame(rows, "src bigint, dst bigint, at int, anchor string").selectExpr(
            "src", "dst", "timestamp_seconds(at) AS found_at", "anchor")
        kept = tables.merge_link_log(log, f"{tmp_path}/kept").selectExpr(
            "src", "dst", "unix_seconds(first_found_at)", "unix_seconds(last_found_at)", "times_found")
        return {tuple(r) for r in kept.collect()}

    first = [(1, 2, 10, None), (1, 2, 10, None), (1, 2, 20, "a")]
    assert history(first) == {(1, 2, 10, 20, 2)}
    assert history(first) == {(1, 2, 10, 20, 2)}
    # A merge that stopped after writing its link rows, before its history was committed.
    stopped = spark.createDataFrame([(3, 4, None, None)], PAGE_LINKS)
    stopped.write.parquet(f"{tmp_path}/kept/rows/v000000000001.stopped")
    assert history([(1, 2, 5, None), (1, 2, 20, "a"), (3, 4, 7, "b")]) == {(1, 2, 5, 20, 3), (3, 4, 7, 7, 1)}
    assert history([]) == {(1, 2, 5, 20, 3), (3, 4, 7, 7, 1)}


def test_unusable_start_ranks_are_set_aside(spark, tmp_path):
    rows = [(1, 0.5), (2, None), (3, 0.1), (3, 0.2)]
    spark.createDataFrame(rows, PAGE_RANKS).write.parquet(f"{tmp_path}/page_ranks.parquet")
    good = tables.load_page_ranks_validated(spark, str(tmp_path), f"{tmp_path}/good", f"{tmp_path}/bad")
    assert [tuple(r) for r in good.collect()] == [(1, 0.5)]
    bad = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert sorted((r.page_id, r.reason) for r in bad) == [
        (2, "null_rank"), (3, "repeated_page_id"), (3, "repeated_page_id")]


def test_a_stream_keeps_its_folder_when_the_library_changes(spark, monkeypatch):
    before = runtime.stream_dir(spark, "links", "source")
    monkeypatch.setattr(runtime, "code_digest", lambda: "other")
    assert runtime.stream_dir(spark, "links", "source") == before


def test_a_second_call_merges_into_the_table_of_the_first(spark, tmp_path):
    from datetime import datetime
    from linkflow.sources.tables import RANK_SNAPSHOTS, WEB_PAGES
    day = lambda n: datetime(2026, 3, n)

    def give(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    give("web_pages", [(1, "a", day(1), 200, [2]), (2, "b", day(3), 200, None)], WEB_PAGES)
    assert {r.page_id for r in tables.latest_page_snapshot(spark, str(tmp_path)).collect()} == {1, 2}
    give("web_pages", [(1, "a", day(2), 404, None), (2, "b", day(2), 500, None), (3, "c", day(1), 200, [])], WEB_PAGES)
    rows = tables.latest_page_snapshot(spark, str(tmp_path)).collect()
    assert {(r.page_id, r.status, tuple(r.destinations)) for r in rows} == {(1, 404, ()), (2, 200, ()), (3, 200, ())}
    give("rank_snapshots", [(1, 7, 0.5, day(1)), (1, 8, 0.25, day(4))], RANK_SNAPSHOTS)
    assert tables.latest_rank_per_page(spark, str(tmp_path)).count() == 2
    give("rank_snapshots", [(2, 7, 1.5, day(2)), (2, 8, 9.0, day(3))], RANK_SNAPSHOTS)
    assert {(r.page_id, r.rank) for r in tables.latest_rank_per_page(spark, str(tmp_path)).collect()} == {(7, 1.5), (8, 0.25)}


def test_streams_read_the_named_table_alone(spark, tmp_path):
    from linkflow.streaming import jobs
    rows = [(1, 2, None, None)]
    for name in ("page_links.parquet", "page_links.parquet.bak"):
        spark.createDataFrame(rows, PAGE_LINKS).write.parquet(f"{tmp_path}/{name}")
    assert jobs.stream_link_ingest(spark, str(tmp_path)).count() == 1
    assert jobs.stream_in_degree(spark, str(tmp_path)).first()["in_links"] == 1

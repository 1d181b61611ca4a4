"""Physical-plan checks: work stays in the JVM, aggregates combine before shuffles, scans are pruned."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkflow.operators import crawl, pagerank
from linkflow.plans import ranking
from linkflow.sources.tables import read_number_vectors, read_page_links, read_web_pages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_step_runs_without_python_and_combines_before_the_shuffle(spark, sf01):
    pages = ranking.persisted_graph(ranking.crawl_graph(spark, sf01))
    try:
        plan = plan_of(pagerank.sparse_step(pages, ranking.start_ranks(spark, sf01)))
    finally:
        pages.unpersist()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan
    assert "Generate" in plan and "InMemoryTableScan" in plan


def test_latest_crawl_limits_groups_before_the_shuffle(spark, sf01):
    plan = plan_of(crawl.current_pages(read_web_pages(spark, sf01)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_total_reads_one_column(spark, sf01):
    df = read_number_vectors(spark, sf01).agg(F.sum("int_value"))
    plan = plan_of(df)
    assert "ReadSchema: struct<int_value:int>" in plan


def test_in_degree_aggregates_in_two_levels(spark, sf01):
    from linkflow.operators import graph
    plan = plan_of(graph.in_degree(crawl.distinct_links(read_page_links(spark, sf01))))
    assert plan.count("partial_count") >= 1 and "partial_sum" in plan

"""Physical-plan shape and invariants of the jobs."""

import pytest
from pyspark.sql import functions as F

from batchworks.jobs import links, trips, visits
from batchworks.plans import links as link_plan
from batchworks.plans import pagerank as pr_plan
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        trips.tip_report_lines, trips.best_tip_day_report,
        visits.hourly_punctuality_report, links.page_link_counts,
    ],
)
def test_no_python_evaluation(spark, sf_small, job):
    plan = job(spark, sf_small)
    text = plan._jdf.queryExecution().toString()
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_league_is_broadcast(spark, sf_small):
    ranked = link_plan.popularity_league(read_table(spark, sf_small, "page_links"), read_table(spark, sf_small, "league_pages"))
    assert "BroadcastHashJoin" in _plan(ranked)


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(trips.friday_tip_profile(spark, sf_small))
    assert "PushedFilters: [IsNotNull(dropoff_at), IsNotNull(tip)]" in plan
    assert "ReadSchema: struct<dropoff_at:timestamp_ntz,tip:double>" in plan


def test_pagerank_round_has_one_exchange(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = pr_plan.prepare_graph(read_table(spark, sf_small, "page_links"))
        store = pr_plan.RoundStore(spark, new_folder(spark, "plan-check"))
        ranks = store.save(0, pr_plan.initial_ranks(graph))
        plan = _plan(pr_plan.step(graph, ranks, 0.8))
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_link_invariants(spark, sf_mid):
    page_links = read_table(spark, sf_mid, "page_links")
    stats = link_plan.page_stats(page_links)
    elements = page_links.select(F.sum(F.size("links"))).first()[0]
    assert stats.agg(F.sum("in_links")).first()[0] == elements
    orphans = {r.page for r in link_plan.orphan_pages(page_links).collect()}
    zero = {r.page for r in stats.where("declared AND in_links = 0").collect()}
    assert orphans == zero


def test_punctuality_invariant(spark, sf_mid):
    rows = visits.hourly_punctuality(spark, sf_mid).collect()
    assert rows and all(r.late + r.early <= r.appointments for r in rows)


def test_results_do_not_depend_on_partition_count(spark, sf_mid):
    first = sorted(links.page_link_counts(spark, sf_mid).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(links.page_link_counts(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second

import pytest

from batchworks.jobs import pagerank as jobs
from batchworks.plans import pagerank as plan
from batchworks.sources.storage import new_folder
from tests.oracle import assert_same_rows, duck, rows_of

LINK_SCHEMA = "page_id bigint, links array<bigint>"
A, B, C, D = 1, 2, 3, 4


def _ranks(spark, rows, rounds, beta):
    graph = plan.prepare_graph(spark.createDataFrame(rows, LINK_SCHEMA))
    store = plan.RoundStore(spark, new_folder(spark, "test_pagerank"))
    return dict(rows_of(plan.run_rounds(graph, rounds, beta, store)))


@pytest.mark.parametrize(
    "c_links, beta, rounds, expected",
    [
        ([A], 0.8, 10, (0.321421, 0.226193, 0.226193, 0.226193)),
        ([A], 1.0, 15, (0.333336, 0.222221, 0.222221, 0.222221)),
        ([], 0.8, 10, (0.101800, 0.129033, 0.129033, 0.129033)),
        ([C], 0.8, 10, (0.101800, 0.129033, 0.640134, 0.129033)),
        ([C], 1.0, 15, (0.001651, 0.002406, 0.993537, 0.002406)),
    ],
)
def test_small_graphs(spark, c_links, beta, rounds, expected):
    rows = [(A, [B, C, D]), (B, [A, D]), (C, c_links), (D, [B, C])]
    got = _ranks(spark, rows, rounds, beta)
    assert [round(got[k], 6) for k in (A, B, C, D)] == list(expected)


def test_one_round_with_undeclared_target_and_repeats(spark):
    rows = [(1, [2, 3, 3]), (2, [3]), (3, [3, 7]), (4, [2]), (5, [])]
    got = _ranks(spark, rows, 1, 0.8)
    assert {k: round(v, 6) for k, v in got.items()} == {
        1: 0.04, 4: 0.04, 5: 0.04, 2: 0.253333, 3: 0.386667, 7: 0.12
    }


def test_resume_continues_from_saved_round(spark):
    rows = [(A, [B, C, D]), (B, [A, D]), (C, [A]), (D, [B, C])]
    graph = plan.prepare_graph(spark.createDataFrame(rows, LINK_SCHEMA))
    store = plan.RoundStore(spark, new_folder(spark, "test_resume"))
    plan.run_rounds(graph, 4, 0.8, store)
    assert store.last_completed(10) == 4
    resumed = dict(rows_of(plan.run_rounds(graph, 10, 0.8, store)))
    fresh = _ranks(spark, rows, 10, 0.8)
    assert all(abs(resumed[k] - fresh[k]) < 1e-15 for k in fresh)


def test_fixed_point(spark):
    rows = [(A, [B, C, D]), (B, [A, D]), (C, []), (D, [B, C])]
    graph = plan.prepare_graph(spark.createDataFrame(rows, LINK_SCHEMA))
    store = plan.RoundStore(spark, new_folder(spark, "test_converged"))
    ranks, rounds = plan.run_to_fixed_point(graph, 0.8, store)
    got = dict(rows_of(ranks))
    # Solve r = 0.8 M r + 0.05 exactly by iterating far past convergence in Python.
    r = {A: 0.25, B: 0.25, C: 0.25, D: 0.25}
    out = {A: [B, C, D], B: [A, D], C: [], D: [B, C]}
    for _ in range(500):
        nxt = {k: 0.05 for k in r}
        for u, vs in out.items():
            for v in vs:
                nxt[v] += 0.8 * r[u] / len(vs)
        r = nxt
    assert rounds > 10
    assert all(abs(got[k] - r[k]) <= 1e-6 * r[k] for k in r)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.pagerank_fixed, jobs.PAGERANK_FIXED_SQL),
        (jobs.pagerank_one_step, jobs.PAGERANK_ONE_STEP_SQL),
        (jobs.pagerank_top_pages, jobs.PAGERANK_TOP_PAGES_SQL),
        (jobs.pagerank_rank_mass, jobs.PAGERANK_RANK_MASS_SQL),
        (jobs.pagerank_auto, jobs.PAGERANK_AUTO_SQL),
        (jobs.pagerank_resume, jobs.PAGERANK_RESUME_SQL),
        (jobs.league_pagerank_rank, jobs.LEAGUE_PAGERANK_RANK_SQL),
    ],
)
def test_jobs_match_sql(spark, table_dir, job, sql):
    assert_same_rows(job(spark, table_dir), duck(sql, table_dir), rel=1e-9)


def test_converged_job_matches_long_run(spark, sf_mid):
    got = jobs.pagerank_converged(spark, sf_mid)
    expected = duck(jobs._rounds_sql(150, 0.8) + "\nSELECT node, rank FROM r150", sf_mid)
    assert_same_rows(got.select("node", "rank"), expected, rel=1e-6)

import pytest

from batchworks.jobs import links as jobs
from batchworks.plans import links as plan
from tests.oracle import assert_same_rows, duck, rows_of

LINK_SCHEMA = "page_id bigint, links array<bigint>"


@pytest.fixture()
def graph(spark):
    # 1 links to 3 twice, 3 links to itself, 5 is a dead end, 7 is only a target,
    # and page 2 is split over two rows.
    rows = [(1, [2, 3, 3]), (2, [3]), (3, [3, 7]), (4, [2]), (5, []), (2, [])]
    return spark.createDataFrame(rows, LINK_SCHEMA)


def test_link_counts_keep_repeats_and_self_links(graph):
    got = plan.link_counts(graph)
    assert_same_rows(got, [(1, 0), (2, 2), (3, 4), (4, 0), (5, 0), (7, 1)])


def test_orphans_ascending(graph):
    assert rows_of(plan.orphan_pages(graph)) == [(1,), (4,), (5,)]


def test_top_pages_ascending_with_larger_page_winning_ties(graph):
    assert rows_of(plan.top_linked_pages(graph, 4)) == [(5, 0), (7, 1), (2, 2), (3, 4)]


def test_league_rank(graph, spark):
    league = spark.createDataFrame([(1,), (2,), (4,), (7,), (99,), (2,)], "page_id bigint")
    assert rows_of(plan.popularity_league(graph, league)) == [(1, 0), (4, 0), (7, 2), (2, 3)]


def test_nodes_edges_and_dead_ends(graph):
    assert_same_rows(
        plan.graph_nodes(graph),
        [(1, True, 3), (2, True, 1), (3, True, 2), (4, True, 1), (5, True, 0), (7, False, 0)],
    )
    assert_same_rows(
        plan.page_edges(graph),
        [(1, 2, 3), (1, 3, 3), (1, 3, 3), (2, 3, 1), (3, 3, 2), (3, 7, 2), (4, 2, 1)],
    )
    assert_same_rows(plan.dead_end_pages(graph), [(5, True, 0), (7, False, 1)])


def test_rank_histogram_and_stats(graph):
    assert_same_rows(
        plan.in_link_rank_all(graph), [(1, 0, 0), (4, 0, 0), (5, 0, 0), (7, 1, 3), (2, 2, 4), (3, 4, 5)]
    )
    assert_same_rows(plan.in_link_histogram(graph), [(0, 3), (1, 1), (2, 1), (4, 1)])
    # top 5: (4,0) (5,0) (7,1) (2,2) (3,4): mean floor(7/5)=1, var floor((1+1+0+1+9)/5)=2
    assert rows_of(plan.top_linked_page_stats(graph, 5)) == [
        ("Mean", 1), ("Sum", 7), ("Min", 0), ("Max", 4), ("Var", 2)
    ]


def test_stats_of_empty_graph_have_no_rows(spark):
    empty = spark.createDataFrame([], LINK_SCHEMA)
    assert plan.top_linked_page_stats(empty).count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.page_link_counts, jobs.PAGE_LINK_COUNTS_SQL),
        (jobs.orphan_pages, jobs.ORPHAN_PAGES_SQL),
        (jobs.top_linked_pages, jobs.TOP_LINKED_PAGES_SQL),
        (jobs.popularity_league, jobs.POPULARITY_LEAGUE_SQL),
        (jobs.page_edges, jobs.PAGE_EDGES_SQL),
        (jobs.graph_nodes, jobs.GRAPH_NODES_SQL),
        (jobs.dead_end_pages, jobs.DEAD_END_PAGES_SQL),
        (jobs.in_link_rank_all, jobs.IN_LINK_RANK_ALL_SQL),
        (jobs.top_linked_page_stats, jobs.TOP_LINKED_PAGE_STATS_SQL),
        (jobs.in_link_histogram, jobs.IN_LINK_HISTOGRAM_SQL),
        (jobs.adjacency_text_round_trip, jobs.ADJACENCY_TEXT_ROUND_TRIP_SQL),
    ],
)
def test_jobs_match_sql(spark, table_dir, job, sql):
    assert_same_rows(job(spark, table_dir), duck(sql, table_dir))

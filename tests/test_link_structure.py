"""Triangles, cores and mutual groups of small graphs, compared with plain Python versions."""

import random

import pytest

from batchworks.jobs import links as jobs
from batchworks.plans import link_structure
from tests.oracle import assert_same_rows, duck

LINKS = "page_id long, links array<long>"


def graph(seed):
    """A hub, a clique, a chain, a ring, self-links, repeats, an empty row and random links."""
    rng = random.Random(seed)
    rows = [(1, list(range(100, 140))), (1, [2, 1, 1]), (2, [1, 2])] + [(i, [j for j in range(10, 16)]) for i in range(10, 16)]
    rows += [(i, [i + 1]) for i in range(20, 29)] + [(30 + i, [30 + (i + 1) % 7]) for i in range(7)] + [(50, []), (51, [51])]
    return rows + [(rng.randrange(60, 90), [rng.randrange(60, 90) for _ in range(rng.randrange(5))]) for _ in range(40)]


def neighbours(rows):
    near = {p: set() for page, links in rows for p in [page, *links]}
    for page, links in rows:
        for other in links:
            if other != page:
                near[page].add(other)
                near[other].add(page)
    return near


def cores_by_peeling(near):
    near, core, k = {p: set(n) for p, n in near.items()}, {}, 0
    while near:
        weak = [p for p, n in near.items() if len(n) <= k]
        if not weak:
            k += 1
        for page in weak:
            core[page] = k
            for other in near.pop(page):
                near[other].discard(page)
    return core


def groups_by_search(rows):
    out = {p: set() for page, links in rows for p in [page, *links]}
    for page, links in rows:
        out[page].update(links)

    def reachable(page):
        seen, waiting = {page}, [page]
        while waiting:
            new = out[waiting.pop()] - seen
            seen |= new
            waiting += new
        return seen

    reach = {page: reachable(page) for page in out}
    groups = {page: [other for other in reach[page] if page in reach[other]] for page in out}
    return {page: (min(group), len(group)) for page, group in groups.items()}


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return graph(request.param)


def test_triangles_match_a_plain_count(spark, rows):
    near = neighbours(rows)
    expected = {p: (len(n), sum(a < b and b in near[a] for a in n for b in n)) for p, n in near.items()}
    found = link_structure.link_triangles(spark.createDataFrame(rows, LINKS)).collect()
    assert {r.page: (r.neighbours, r.triangles) for r in found} == expected and len(found) == len(expected)


def test_cores_match_peeling_one_by_one(spark, rows):
    found = link_structure.link_core_numbers(spark.createDataFrame(rows, LINKS)).collect()
    assert {r.page: r.core for r in found} == cores_by_peeling(neighbours(rows))


def test_groups_match_a_search_from_every_page(spark, rows):
    found = link_structure.mutual_link_groups(spark.createDataFrame(rows, LINKS)).collect()
    assert {r.page: (r.group_id, r.group_pages) for r in found} == groups_by_search(rows)


def test_structure_of_an_empty_graph(spark):
    nothing = spark.createDataFrame([], LINKS)
    for job in (link_structure.link_triangles, link_structure.link_core_numbers, link_structure.mutual_link_groups):
        assert job(nothing).count() == 0


@pytest.mark.parametrize("name", ["reciprocal_links", "link_triangles"])
def test_jobs_match_sql(spark, table_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, table_dir), duck(getattr(jobs, f"{name.upper()}_SQL"), table_dir))

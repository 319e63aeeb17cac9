"""Islands and link distances on small graphs, compared with plain Python versions."""

import random

import pytest

from batchworks.operators.components import connected_components
from batchworks.plans.link_structure import distance_from
from batchworks.plans.links import link_components
from batchworks.plans.pagerank import prepare_graph, rounds_needed, step, initial_ranks

LINKS = "page_id long, links array<long>"


def graph(seed: int) -> list[tuple[int, list[int]]]:
    """Chains, a hub, repeated and self-links, empty lists, and a page split over two rows."""
    rng = random.Random(seed)
    rows = [(i, [i + 1]) for i in range(100, 130)] + [(50, list(range(20, 45))), (50, [50, 20]), (60, []), (61, [61, 61])]
    return rows + [(rng.randrange(200, 260), [rng.randrange(200, 260)] * 2) for _ in range(25)]


def islands(rows):
    pages = {p for page, links in rows for p in [page, *links]}
    name = {p: p for p in pages}
    changed = True
    while changed:
        changed = False
        for page, links in rows:
            for other in links:
                low = min(name[page], name[other])
                changed |= name[page] != low or name[other] != low
                name[page] = name[other] = low
    return name


@pytest.mark.parametrize("seed", [1, 2])
def test_islands_match_plain_version(spark, seed):
    rows = graph(seed)
    name = islands(rows)
    found = {r.page: (r.component, r.component_pages) for r in link_components(spark.createDataFrame(rows, LINKS)).collect()}
    sizes = {c: sum(v == c for v in name.values()) for c in name.values()}
    assert found == {page: (c, sizes[c]) for page, c in name.items()}


def test_components_pass_over_null_and_self_links(spark):
    links = spark.createDataFrame([(1, 1), (3, 2), (2, 3), (4, None), (None, None)], "a long, b long")
    assert sorted(tuple(r) for r in connected_components(links).collect()) == [(2, 2), (3, 2)]
    assert connected_components(links.where("false")).count() == 0


def test_distances_match_plain_version(spark):
    rows, starts = graph(3), [100, 125, 50, 999, 50]
    distance, last = {}, {s for s in starts if s in islands(rows)}
    while last:
        distance |= {p: max(distance.values(), default=-1) + 1 for p in last}
        last = {o for page, links in rows if page in last for o in links} - distance.keys()
    league = spark.createDataFrame([(s,) for s in starts], "page long")
    found = distance_from(spark.createDataFrame(rows, LINKS), league).collect()
    assert {r.page: r.distance for r in found} == distance and len(found) == len(distance)


def test_enough_rounds_for_any_start():
    assert rounds_needed(10**9, 0.8, 5e-7) == 169
    assert 2 * 0.8 ** rounds_needed(50, 0.8, 1e-6) <= 1e-6 * 0.2 / 50


def test_pagerank_round_sorts_no_edges(spark):
    prepared = prepare_graph(spark.createDataFrame(graph(4), LINKS))
    plan = step(prepared, initial_ranks(prepared), 0.8)._jdf.queryExecution().executedPlan().toString()
    joined = plan[plan.index("ShuffledHashJoin") :]
    assert "ShuffledHashJoin [src" in plan and "Sort [src" not in joined
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("bw_")]


def test_components_of_very_large_ids(spark):
    far = 2**63 - 10
    links = spark.createDataFrame([(far, far + 1), (far + 2, far + 3), (far + 3, far + 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {far: far, far + 1: far, far + 2: far + 2, far + 3: far + 2, far + 4: far + 2}

"""PageRanks brought up to date, compared with the solution of the linear equations."""

import random

import numpy as np
import pytest

from batchworks.plans import rank_updates

LINKS = "page_id long, links array<long>"


def solved(rows, beta):
    """The exact ranks, from the equations that define them."""
    nodes = sorted({p for page, links in rows for p in [page, *links]})
    at = {node: i for i, node in enumerate(nodes)}
    out = {}
    for page, links in rows:
        out.setdefault(page, []).extend(links)
    matrix = np.eye(len(nodes))
    for page, links in out.items():
        for other in links:
            matrix[at[other], at[page]] -= beta / len(links)
    return dict(zip(nodes, np.linalg.solve(matrix, np.full(len(nodes), (1 - beta) / len(out)))))


def graph(seed, pages):
    rng = random.Random(seed)
    return [(page, [rng.randrange(60) for _ in range(rng.choice([0, 1, 3, 20]))]) for page in pages]


@pytest.mark.parametrize("seed", [1, 2])
def test_updated_ranks_are_exact(spark, seed):
    earlier = graph(seed, range(0, 40)) + [(5, [6, 5, 5]), (7, [])]
    # Pages that had links before, pages that were only linked to, new ones, and one without links.
    later = graph(seed + 10, [3, 5, 45, 50, 70]) + [(71, []), (72, [73])]
    found = rank_updates.update_ranks(spark.createDataFrame(earlier, LINKS), spark.createDataFrame(later, LINKS)).collect()
    old, new = solved(earlier, 0.8), solved(earlier + later, 0.8)
    assert {r.node for r in found} == set(new) and len(found) == len(new)
    for row in found:
        assert row.rank == pytest.approx(new[row.node], rel=1e-6)
        assert row.old_rank == (pytest.approx(old[row.node], rel=1e-6) if row.node in old else None)


def test_news_is_passed_on_only_where_it_matters(spark):
    """In 200 rings, one new link changes the ranks of two rings and leaves the others as they are."""
    rings = [(10 * ring + i, [10 * ring + (i + 1) % 5]) for ring in range(200) for i in range(5)]
    earlier, later = spark.createDataFrame(rings, LINKS), spark.createDataFrame([(0, [11])], LINKS)
    before = rank_updates.save_links(earlier, 0.8)
    saved, _ = rank_updates.settle(before, rank_updates.unranked(before))
    after = rank_updates.save_links(earlier.union(later), 0.8)
    state = rank_updates.with_later_links(before, saved, after, later)
    moving = state.where(f"abs(change) > {5e-7 * after.start}")
    assert {r.node for r in moving.collect()} == {1, 11}
    state, _ = rank_updates.settle(after, state)
    changed = rank_updates.ranks(state).join(rank_updates.ranks(saved).withColumnRenamed("rank", "old"), "node")
    assert {r.node // 10 for r in changed.where("abs(rank - old) > 1e-9").collect()} == {0, 1}


def test_updates_of_empty_graphs(spark):
    nothing, some = spark.createDataFrame([], LINKS), spark.createDataFrame([(1, [2]), (2, [])], LINKS)
    assert rank_updates.update_ranks(nothing, nothing).count() == 0
    found = {r.node: (r.old_rank, r.rank) for r in rank_updates.update_ranks(nothing, some).collect()}
    assert found == {1: (None, pytest.approx(0.1)), 2: (None, pytest.approx(0.18))}
    found = {r.node: r.old_rank == r.rank for r in rank_updates.update_ranks(some, nothing).collect()}
    assert found == {1: True, 2: True}
    with pytest.raises(ValueError, match="damping"):
        rank_updates.save_links(some, 1.0)

"""PageRank as a loop of Spark joins and aggregations, with every round saved.

The graph is prepared once: edge shares ``(src, dst, share)`` with ``share`` = the number of
``src -> dst`` links over src's out-degree, and the node list. Both are written as bucketed
tables (shares by ``src``, nodes by ``node``) in the shared checkpoint folder, and every
round's ranks are written bucketed by ``node`` with the same bucket count. The join of ranks
with shares and the join of the sums with the nodes then need no exchange, and each round
shuffles only the partially aggregated contributions:

    rank'(v) = beta * sum over u -> v of rank(u) * share(u, v) + (1 - beta) / n

Nodes are every page_id and every link target; n is the number of distinct page_id values.
Round 0 gives 1/n to each page_id and 0 to the other nodes. Dead ends pass nothing on, so
the total can fall below 1; there is no normalisation.

Writing every round cuts the lineage, survives lost executors, and lets a stopped run
continue from its last completed round (Spark's ``_SUCCESS`` marker shows completion).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from batchworks.plans.links import edges, page_stats
from batchworks.sources.storage import new_folder
from batchworks.sources.versioned import VersionedTable, save_bucketed


# A round's join holds one bucket of ranks in memory, at roughly 100 bytes a node.
BUCKET_NODES = 1 << 21


@dataclass
class PageRankGraph:
    shares: DataFrame  # (src, dst, share), bucketed by src
    nodes: DataFrame  # (node, declared), bucketed by node
    n: int  # number of distinct page_id values
    buckets: int
    folder: str


def bucket_count(page_links: DataFrame) -> int:
    """As many buckets as keep each below about ``BUCKET_NODES`` nodes: the number of shuffle partitions,
    or a multiple of it, so that a task writes whole buckets."""
    partitions = int(page_links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = page_links.select(F.explode(F.concat(F.array("page_id"), F.coalesce("links", F.array()))).alias("page"))
    nodes = pages.agg(F.approx_count_distinct("page")).first()[0]
    return partitions * max(1, math.ceil(nodes / (partitions * BUCKET_NODES)))


def prepare_graph(page_links: DataFrame, folder: str | None = None) -> PageRankGraph:
    """Merge the rows of each page_id, weight each distinct link by its repeats, save both tables."""
    spark = page_links.sparkSession
    folder = folder or new_folder(spark, "pagerank-graph")
    buckets = bucket_count(page_links)
    links = edges(page_links)
    multiplicity = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    listed = F.coalesce(F.size("links"), F.lit(0))
    degree = page_links.groupBy(F.col("page_id").alias("src")).agg(F.sum(listed).alias("out_degree"))
    shares = multiplicity.join(degree, "src").select(
        "src", "dst", (F.col("times") / F.col("out_degree")).alias("share")
    )
    nodes = page_stats(page_links).select(F.col("page").alias("node"), "declared")
    shares = save_bucketed(shares, "src", buckets, f"{folder}/shares")
    nodes = save_bucketed(nodes, "node", buckets, f"{folder}/nodes")
    n = nodes.where("declared").count()
    return PageRankGraph(shares, nodes, n, buckets, folder)


def initial_ranks(graph: PageRankGraph) -> DataFrame:
    """Round 0: 1/n on every page_id, 0 elsewhere."""
    start = 1.0 / graph.n if graph.n else 0.0
    return graph.nodes.select(
        "node", F.when(F.col("declared"), F.lit(start)).otherwise(F.lit(0.0)).alias("rank")
    )


def step(graph: PageRankGraph, ranks: DataFrame, beta: float, track_change: bool = False) -> DataFrame:
    """One round of the damped recurrence over all nodes.

    With ``track_change`` the result also has ``change`` = |new rank - previous rank|. The join
    hashes a bucket of ranks, so the edges are streamed past it and never sorted.
    """
    teleport = (1.0 - beta) / graph.n if graph.n else 0.0
    incoming = (
        graph.shares.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src")
        .groupBy("dst")
        .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
    )
    new = graph.nodes.join(incoming, graph.nodes["node"] == incoming["dst"], "left").select(
        "node", (F.lit(beta) * F.coalesce(F.col("incoming"), F.lit(0.0)) + F.lit(teleport)).alias("rank")
    )
    if not track_change:
        return new
    before = ranks.select("node", F.col("rank").alias("_before"))
    return new.join(before, "node", "left").select(
        "node", "rank", F.abs(F.col("rank") - F.coalesce(F.col("_before"), F.lit(0.0))).alias("change")
    )


class RoundStore(VersionedTable):
    """Saved rank tables, one version per round, bucketed by node like the graph tables."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder, bucket_column="node", buckets=buckets)

    def save(self, round_no: int, ranks: DataFrame) -> DataFrame:
        return self.write(round_no, ranks)

    def load(self, round_no: int) -> DataFrame:
        return self.read(round_no)

    def last_completed(self, limit: int) -> int | None:
        return self.latest(limit)


def run_rounds(graph: PageRankGraph, rounds: int, beta: float, store: RoundStore, save_every: int = 1) -> DataFrame:
    """Run (or continue) the recurrence up to ``rounds``.

    Every ``save_every``-th round and the last one are written to ``store``; the rounds in
    between are chained in one Spark job. A run continues from the highest saved round.
    """
    done = store.last_completed(rounds)
    if done is None:
        ranks = store.save(0, initial_ranks(graph))
        done = 0
    else:
        ranks = store.load(done)
    for r in range(done + 1, rounds + 1):
        ranks = step(graph, ranks, beta)
        if r % save_every == 0 or r == rounds:
            ranks = store.save(r, ranks)
    return ranks


def rank_mass(store: RoundStore, rounds: int) -> DataFrame:
    """(round, total_rank, ranked_nodes) for rounds 0..rounds of a saved run."""
    per_round = [
        store.load(r).agg(
            F.lit(r).alias("round"),
            F.sum("rank").alias("total_rank"),
            F.count_if(F.col("rank") != 0).alias("ranked_nodes"),
        )
        for r in range(rounds + 1)
    ]
    out = per_round[0]
    for extra in per_round[1:]:
        out = out.unionByName(extra)
    return out


def rounds_needed(n: int, beta: float, rel_tol: float) -> int:
    """After how many rounds every rank is within ``rel_tol`` (relative) of the fixed point.

    Two rank vectors are at most 2 apart in the L1 norm, and each round shrinks that by beta.
    """
    return math.ceil(math.log(2 / (rel_tol * (1 - beta) / max(n, 1))) / math.log(1 / beta))


def run_to_fixed_point(
    graph: PageRankGraph,
    beta: float,
    store: RoundStore,
    rel_tol: float = 5e-7,
    block: int = 8,
) -> tuple[DataFrame, int]:
    """Iterate until every rank is provably within ``rel_tol`` (relative) of the fixed point.

    A change of at most c * (1 - beta) / n on every node causes later changes that add up to at most
    c times the node's final rank, because that rank is itself the sum of what (1 - beta) / n on
    every node causes. So the loop stops once the greatest change of a round is below
    ``rel_tol`` * (1 - beta) / n, and at the latest after ``rounds_needed``: on very large graphs
    rounding alone can keep the measured change above the bound.
    Rounds run in blocks of ``block`` per Spark job; the last round of a block observes its
    greatest change while it is written, so checking costs no extra job.
    """
    floor_rank = (1.0 - beta) / graph.n if graph.n else 0.0
    ranks = store.save(0, initial_ranks(graph))
    done = 0
    most = rounds_needed(graph.n, beta, rel_tol)
    while done < most:
        size = min(block, most - done)
        chained = ranks
        for _ in range(size - 1):
            chained = step(graph, chained, beta)
        watch = Observation(f"pagerank-round-{done + size}")
        tracked = step(graph, chained, beta, track_change=True).observe(
            watch, F.coalesce(F.max("change"), F.lit(0.0)).alias("most")
        )
        done += size
        ranks = store.save(done, tracked.select("node", "rank"))
        if watch.get["most"] <= rel_tol * floor_rank:
            break
    return ranks, done


def merged_links(page_links: DataFrame) -> DataFrame:
    """(node, links): every node's out-links over all its rows, sorted ascending with repeats."""
    merged = page_links.groupBy("page_id").agg(F.sort_array(F.flatten(F.collect_list("links"))).alias("links"))
    return merged.withColumnRenamed("page_id", "node")

"""PageRank brought up to date by passing on changes, not by ranking anew.

Every node has a rank and a change that is still to be passed on. A round adds each node's change to its
rank and hands beta times that change to the pages it links to, in equal parts; changes too small to
matter wait until more comes in. From rank 0 and a change of (1 - beta) / n on every node this ends at the
PageRank of the graph. When links arrive, the saved ranks are kept and only what the new links alter
becomes a change, so pages that the news does not reach are never visited again.

The result is exact to a set tolerance: if no change exceeds c * (1 - beta) / n, every rank is within
c, relative, of its fixed point.

The links are written once, bucketed by source, each row with beta / out-degree, together with a row
per node that leads to the node itself and carries its rank over. A round is then one join without an
exchange and one aggregation. Rounds are saved in blocks in the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, functions as F

from batchworks.plans.links import page_stats
from batchworks.plans.pagerank import RoundStore, bucket_count
from batchworks.sources.storage import new_folder
from batchworks.sources.versioned import save_bucketed

ROUNDS_AT_ONCE = 8


@dataclass
class LinkTable:
    rows: DataFrame  # (src, links, passes, declared), bucketed by src; a node's own row has no `passes`
    n: int  # number of distinct page_id values
    beta: float
    buckets: int

    @property
    def start(self) -> float:
        """What every node gets in any case."""
        return (1.0 - self.beta) / self.n if self.n else 0.0

    def nodes(self) -> DataFrame:
        return self.rows.where("passes is null").select(F.col("src").alias("node"))

    def links(self) -> DataFrame:
        return self.rows.where("passes is not null")


def save_links(page_links: DataFrame, beta: float) -> LinkTable:
    """Write the link rows for ranking with damping ``beta``, which must be below 1."""
    if not 0 <= beta < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    spark = page_links.sparkSession
    buckets = bucket_count(page_links)
    degrees = page_links.groupBy("page_id").agg(F.sum(F.size("links")).alias("degree"))
    links = page_links.where(F.size("links") > 0).join(degrees, "page_id")
    links = links.select(
        F.col("page_id").alias("src"), "links", (F.lit(beta) / F.col("degree")).alias("passes"), F.lit(False).alias("declared")
    )
    own = page_stats(page_links).select(
        F.col("page").alias("src"), F.array("page").alias("links"), F.lit(None).cast("double").alias("passes"), "declared"
    )
    rows = save_bucketed(links.unionByName(own), "src", buckets, new_folder(spark, "rank-links"))
    return LinkTable(rows, rows.where("declared").count(), beta, buckets)


def unranked(table: LinkTable) -> DataFrame:
    """(node, rank, change) before anything is passed on."""
    return table.nodes().select("node", F.lit(0.0).alias("rank"), F.lit(table.start).alias("change"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node").agg(F.sum("rank").alias("rank"), F.sum("change").alias("change"))


def _matters(change: Column, table: LinkTable, rel_tol: float) -> Column:
    return F.abs(change) > rel_tol * table.start


def pass_on(table: LinkTable, state: DataFrame, rel_tol: float) -> DataFrame:
    """One round: take up every change that matters and hand it on. Only links of such nodes are read out."""
    moved = F.when(_matters(F.col("change"), table, rel_tol), F.col("change")).otherwise(F.lit(0.0))
    own = F.col("passes").isNull()
    rows = (
        table.rows.join(state.hint("shuffle_hash"), F.col("src") == F.col("node"))
        .withColumn("moved", moved)
        .where(own | (F.col("moved") != 0))
    )
    return _summed(
        rows.select(
            F.explode("links").alias("node"),
            F.when(own, F.col("rank") + F.col("moved")).otherwise(F.lit(0.0)).alias("rank"),
            F.when(own, F.col("change") - F.col("moved")).otherwise(F.col("moved") * F.col("passes")).alias("change"),
        )
    )


def settle(table: LinkTable, state: DataFrame, rel_tol: float = 5e-7) -> tuple[DataFrame, int]:
    """Pass on changes until none matters; return the saved (node, rank, change) and the rounds it took."""
    spark = table.rows.sparkSession
    store = RoundStore(spark, new_folder(spark, "ranks"), table.buckets)
    rounds = 0
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            state = pass_on(table, state, rel_tol)
        rounds += ROUNDS_AT_ONCE
        watch = Observation(f"changes-{rounds}")
        left = F.count_if(_matters(F.col("change"), table, rel_tol)).alias("left")
        state = store.save(rounds, state.observe(watch, left))
        if not watch.get["left"]:
            return state, rounds


def with_later_links(before: LinkTable, saved: DataFrame, after: LinkTable, later: DataFrame) -> DataFrame:
    """The saved state of the graph ``before`` as a start for the graph ``after``, which has the rows of
    ``later`` (``page_id``) as well.

    All ranks shrink alike as the number of pages grows. Besides, a page with later rows takes back what it
    gave along its old links and gives its rank along all of them, and new pages get their first share.
    """
    shrink = before.n / after.n if after.n else 0.0
    saved = saved.select(
        F.col("node").alias("known"), (F.col("rank") * shrink).alias("rank"), (F.col("change") * shrink).alias("change")
    )
    first = F.when(F.col("known").isNull(), F.lit(after.start)).otherwise(F.col("change"))
    parts = after.nodes().join(saved, F.col("node") == F.col("known"), "left").select(
        "node", F.coalesce("rank", F.lit(0.0)).alias("rank"), first.alias("change")
    )
    altered = saved.join(later.select(F.col("page_id").alias("known")), "known", "left_semi")
    for table, sign in ((after, 1.0), (before, -1.0)):
        given = table.links().join(altered, F.col("src") == F.col("known")).select(
            F.explode("links").alias("node"), F.lit(0.0).alias("rank"), (F.col("rank") * F.col("passes") * sign).alias("change")
        )
        parts = parts.unionByName(given)
    return _summed(parts)


def ranks(state: DataFrame) -> DataFrame:
    """(node, rank), with the small changes that were not passed on counted in."""
    return state.select("node", (F.col("rank") + F.col("change")).alias("rank"))


def update_ranks(earlier: DataFrame, later: DataFrame, beta: float = 0.8, rel_tol: float = 5e-7) -> DataFrame:
    """Rank the graph of ``earlier``, save it, and bring the ranks up to date with the rows of ``later``.

    Both have ``page_id`` and ``links``. Returns ``node``, ``old_rank`` (in the earlier graph, null if the node is
    not in it) and ``rank`` for every node of the whole graph.
    """
    before = save_links(earlier, beta)
    saved, _ = settle(before, unranked(before), rel_tol)
    after = save_links(earlier.unionByName(later), beta)
    state, _ = settle(after, with_later_links(before, saved, after, later), rel_tol)
    old = ranks(saved).withColumnRenamed("rank", "old_rank")
    return ranks(state).join(old, "node", "left").select("node", "old_rank", "rank")

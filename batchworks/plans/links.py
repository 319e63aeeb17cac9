"""Link-graph analyses over adjacency rows (page_id, links).

A page belongs to the graph when it is a row's page_id or an element of any links list.
Links are never de-duplicated: repeated links and self-links count each time, and a page
split over several rows counts all of them. Every per-page figure comes from one
aggregation over the union of source rows and exploded targets, so hot pages are absorbed by
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from batchworks.operators.aggregates import integer_stats
from batchworks.operators.components import connected_components
from batchworks.operators.ranking import rank_by_fewer, top_n


def edges(page_links: DataFrame) -> DataFrame:
    """(src, dst): one row per list element, repeats and self-links kept."""
    return page_links.select(F.col("page_id").alias("src"), F.explode("links").alias("dst"))


def page_stats(page_links: DataFrame) -> DataFrame:
    """(page, declared, out_degree, in_links) for every page of the graph."""
    sources = page_links.select(
        F.col("page_id").alias("page"),
        F.lit(True).alias("declared"),
        F.coalesce(F.size("links"), F.lit(0)).cast("bigint").alias("out_degree"),
        F.lit(0).cast("bigint").alias("in_links"),
    )
    targets = page_links.select(
        F.explode("links").alias("page"),
        F.lit(False).alias("declared"),
        F.lit(0).cast("bigint").alias("out_degree"),
        F.lit(1).cast("bigint").alias("in_links"),
    )
    return (
        sources.unionByName(targets)
        .groupBy("page")
        .agg(
            F.bool_or("declared").alias("declared"),
            F.sum("out_degree").alias("out_degree"),
            F.sum("in_links").alias("in_links"),
        )
    )


def link_counts(page_links: DataFrame) -> DataFrame:
    """(page, in_links), zeros included."""
    return page_stats(page_links).select("page", "in_links")


def graph_nodes(page_links: DataFrame) -> DataFrame:
    """(page, declared, out_degree) for every distinct page."""
    return page_stats(page_links).select("page", "declared", "out_degree")


def orphan_pages(page_links: DataFrame) -> DataFrame:
    """(page): declared pages that are no element of any list, ascending."""
    stats = page_stats(page_links)
    return stats.where(F.col("declared") & (F.col("in_links") == 0)).select("page").orderBy("page")


def dead_end_pages(page_links: DataFrame) -> DataFrame:
    """(page, declared, in_links): pages whose rows list no links, or that have no row."""
    stats = page_stats(page_links)
    return stats.where(F.col("out_degree") == 0).select("page", "declared", "in_links")


def page_edges(page_links: DataFrame) -> DataFrame:
    """(src, dst, out_degree): the edge list with each source's total out-degree.

    Out-degrees are summed per page_id first and joined back to the unexploded rows, so the
    join moves rows rather than edges.
    """
    listed = F.coalesce(F.size("links"), F.lit(0))
    degree = page_links.groupBy("page_id").agg(F.sum(listed).cast("bigint").alias("out_degree"))
    return (
        page_links.where(F.size("links") > 0)
        .join(degree, "page_id")
        .select(F.col("page_id").alias("src"), F.explode("links").alias("dst"), "out_degree")
    )


def top_linked_pages(page_links: DataFrame, n: int = 5) -> DataFrame:
    """The n greatest (in_links, page) pairs, listed ascending; the larger page wins a tie."""
    best = top_n(link_counts(page_links), n, F.desc("in_links"), F.desc("page"))
    return best.orderBy("in_links", "page")


def top_linked_page_stats(page_links: DataFrame, n: int = 5) -> DataFrame:
    """(stat, value): integer Mean, Sum, Min, Max and Var of the top pages' in-link counts."""
    stats = integer_stats(top_linked_pages(page_links, n), "in_links")
    return stats.orderBy("stat_order").select("stat", "value")


def popularity_league(page_links: DataFrame, league: DataFrame) -> DataFrame:
    """(page, rank): league pages of the graph ranked by how many have strictly fewer in-links.

    ``league`` has a ``page_id`` column; repeats have no effect and ids outside the graph get
    no row.
    """
    members = league.select(F.col("page_id").alias("page")).distinct()
    counts = link_counts(page_links).join(members, "page", "left_semi")
    return rank_by_fewer(counts, "in_links", broadcast_histogram=True).select("page", "rank").orderBy("rank", "page")


def in_link_rank_all(page_links: DataFrame) -> DataFrame:
    """(page, in_links, rank) for every page; rank counts pages with strictly fewer in-links.

    The histogram of in-link counts is broadcast: k distinct counts need at least
    0 + 1 + ... + (k - 1) links, so it has at most sqrt(2 * links) + 1 rows, while a single
    count (0 or 1) may be shared by a large part of all pages.
    """
    return rank_by_fewer(link_counts(page_links), "in_links", broadcast_histogram=True).select(
        "page", "in_links", "rank"
    )


def in_link_histogram(page_links: DataFrame) -> DataFrame:
    """(in_links, pages): how many pages have each in-link count."""
    return link_counts(page_links).groupBy("in_links").agg(F.count(F.lit(1)).alias("pages"))


def link_components(page_links: DataFrame) -> DataFrame:
    """(page, component, component_pages): the islands of pages that links join in either direction,
    each named after its least page."""
    linked = connected_components(edges(page_links))
    pages = graph_nodes(page_links).select("page")
    named = pages.join(linked, pages["page"] == linked["node"], "left").select(
        "page", F.coalesce("component", "page").alias("component")
    )
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("component_pages"))
    return named.join(sizes, "component").select("page", "component", "component_pages")

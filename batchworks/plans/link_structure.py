"""How closely pages of the link graph hang together: mutual links, triangles, cores and groups.

Pages are all ids in a row's page_id or in a links list. Two different pages are neighbours if at least one
links to the other; repeated links and self-links change nothing unless stated.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window, functions as F

from batchworks.operators.rounds import repeat_until_settled
from batchworks.plans.links import edges, graph_nodes
from batchworks.plans.pagerank import bucket_count
from batchworks.sources.storage import new_folder
from batchworks.sources.versioned import save_bucketed


def reciprocal_links(page_links: DataFrame) -> DataFrame:
    """(page_a, page_b, links_ab, links_ba) for pages that link to each other; repeated links count.

    Both directions of a pair meet in one aggregate, so nothing is joined.
    """
    forward = F.col("src") < F.col("dst")
    pairs = edges(page_links).where("src != dst").groupBy(
        F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b")
    )
    counts = pairs.agg(F.count_if(forward).alias("links_ab"), F.count_if(~forward).alias("links_ba"))
    return counts.where("links_ab > 0 and links_ba > 0")


def neighbour_pairs(page_links: DataFrame) -> DataFrame:
    """(a, b) with a < b: every pair of neighbours once."""
    links = edges(page_links).where("src != dst")
    return links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _saved(rows: DataFrame, label: str) -> DataFrame:
    folder = new_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def link_triangles(page_links: DataFrame) -> DataFrame:
    """(page, neighbours, triangles) for every page: how many pairs of its neighbours are neighbours too.

    Each pair of neighbours is directed from the page with fewer neighbours to the one with more. However
    many neighbours a page has, at most sqrt(2 * pairs) of them come after it, and only these lists are
    compared: those of the two ends of every pair. A triangle is found once, from its first page.
    """
    pairs = _saved(neighbour_pairs(page_links), "neighbours")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("page"))
    degrees = _saved(ends.groupBy("page").agg(F.count("*").alias("neighbours")), "degrees")
    ranked = pairs
    for end in "ab":
        place = F.struct("neighbours", "page").alias(f"{end}_place")
        ranked = ranked.join(degrees.select(F.col("page").alias(end), place), end)
    first, second = F.least("a_place", "b_place"), F.greatest("a_place", "b_place")
    after = ranked.select(first["page"].alias("first"), second["page"].alias("second")).groupBy("first")
    lists = _saved(after.agg(F.collect_list("second").alias("after")), "later-neighbours")
    joined = lists.select("first", "after", F.explode("after").alias("second")).join(
        lists.select(F.col("first").alias("second"), F.col("after").alias("others")), "second"
    )
    # Stored as a row of its own, the common part is worked out once for the three counts.
    shared = joined.select("first", "second", F.inline(F.array(F.struct(F.array_intersect("after", "others").alias("third")))))
    found = shared.where(F.size("third") > 0).select(
        F.explode(
            F.concat(
                F.array(*[F.struct(F.col(c).alias("page"), F.size("third").alias("n")) for c in ("first", "second")]),
                F.transform("third", lambda page: F.struct(page.alias("page"), F.lit(1).alias("n"))),
            )
        ).alias("t")
    )
    triangles = found.groupBy("t.page").agg(F.sum("t.n").alias("triangles"))
    pages = graph_nodes(page_links).select("page").join(degrees, "page", "left").join(triangles, "page", "left")
    return pages.select(
        "page", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )


def link_core_numbers(page_links: DataFrame) -> DataFrame:
    """(page, core): the greatest k for which the page is in a set of pages with k neighbours each in it.

    Every page starts with its number of neighbours and repeatedly falls to the greatest k such that k of its
    neighbours stand at k or more. This peels off weakly linked pages all over the graph at once and ends at
    the core numbers. A page keeps count of the neighbours that stand below it, so only pages that fell tell
    their neighbours, and only those with more neighbours than the new standing: for the others nothing
    changes. What a page is told is counted by standing before it is shuffled, so a hub receives a row per
    different standing, not per neighbour.
    """
    spark = page_links.sparkSession
    buckets = bucket_count(page_links)
    pairs = _saved(neighbour_pairs(page_links), "neighbours")
    both = pairs.selectExpr("inline(array(struct(a as other, b as page), struct(b as other, a as page)))")
    degrees = _saved(both.groupBy("page").agg(F.count("*").cast("int").alias("neighbours")), "degrees")
    links = both.join(degrees, "page").repartition(buckets, "other")
    links = save_bucketed(links, "other", buckets, new_folder(spark, "neighbour-links"))

    def fall(state: DataFrame) -> DataFrame:
        fallen = state.where("before is null or before > core").select("node", "core", "before")
        told = links.join(fallen.hint("shuffle_hash"), F.col("other") == F.col("node")).where("core < neighbours")
        # One neighbour more at the new standing, and one less at the old one if the page was told of that.
        changes = told.select(
            "page", "neighbours", F.expr("inline(array(struct(core as at, 1 as n), struct(before as at, -1 as n)))")
        ).where("at < neighbours")
        changes = changes.groupBy("page", "at").agg(F.sum("n").alias("n")).where("n != 0")
        changes = changes.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("changes"))
        joined = state.join(changes.hint("shuffle_hash"), F.col("node") == F.col("page"), "left")
        merged = F.map_zip_with("below", "changes", lambda at, n, more: F.coalesce(n, F.lit(0)) + F.coalesce(more, F.lit(0)))
        counted = joined.select(
            "node", "neighbours", F.col("core").alias("before"),
            F.when(F.col("changes").isNull(), F.col("below"))
            .otherwise(F.map_filter(merged, lambda at, n: (n > 0) & (at < F.col("core")))).alias("below"),
            F.when(F.col("changes").isNotNull(), F.lit(True)).alias("told"),
        )
        # From the lowest standing up: how many neighbours are left that stand there or higher.
        start = F.struct(F.col("neighbours").cast("long").alias("left"), F.lit(0).cast("long").alias("core"))
        core = F.aggregate(
            F.array_sort(F.map_entries("below")),
            start,
            lambda so_far, at: F.struct(
                (so_far["left"] - at["value"]).alias("left"),
                F.greatest(so_far["core"], F.least(at["key"], so_far["left"])).alias("core"),
            ),
            lambda so_far: F.greatest(so_far["core"], F.least("before", so_far["left"])).cast("int"),
        )
        return counted.select(
            "node", "neighbours", F.when(F.col("told"), core).otherwise(F.col("before")).alias("core"), "before", "below"
        )

    start = degrees.select(
        F.col("page").alias("node"), "neighbours", F.col("neighbours").alias("core"),
        F.lit(None).cast("int").alias("before"), F.expr("cast(map() as map<int, bigint>)").alias("below"),
    )
    start = save_bucketed(start, "node", buckets, new_folder(spark, "core-pages"))
    total = F.coalesce(F.sum(F.col("core").cast("decimal(38,0)")), F.lit(0))
    cores = repeat_until_settled(start, fall, total, buckets, at_once=1).select("node", "core")
    return graph_nodes(page_links).join(cores, F.col("page") == F.col("node"), "left").select(
        "page", F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )


def mutual_link_groups(page_links: DataFrame) -> DataFrame:
    """(page, group_id, group_pages): pages that can reach each other by following links, named after the least.

    Two labels spread through the graph together: along the links the least page that reaches a page, and
    against them the least page that it reaches. Where both are the same page, the page belongs to that one's
    group. Pages of one group always share both labels, so links between differently labelled pages are
    dropped and the rest starts anew. The number of rounds follows the longest of the shortest ways, but a page
    passes a label on only in the round after it got it, so the late rounds move few rows.
    """
    spark = page_links.sparkSession
    buckets = bucket_count(page_links)
    links = edges(page_links).where("src != dst").distinct()
    pages = graph_nodes(page_links).select(F.col("page").alias("node"))
    settled = []
    while True:
        start = pages.selectExpr("node", "node as from", "node as to", "true as from_fell", "true as to_fell")
        start = save_bucketed(start.repartition(buckets, "node"), "node", buckets, new_folder(spark, "group-pages"))
        if start.isEmpty():
            break
        # Each link leads forth with the one label and back with the other.
        ways = links.selectExpr("inline(array(struct(src, dst, true as forth), struct(dst as src, src as dst, false as forth)))")
        ways = save_bucketed(ways.repartition(buckets, "src"), "src", buckets, new_folder(spark, "group-ways"))

        def spread(state: DataFrame, ways: DataFrame = ways) -> DataFrame:
            fell = state.where("from_fell or to_fell").hint("shuffle_hash")
            passed = ways.join(fell, F.col("src") == F.col("node")).where("if(forth, from_fell, to_fell)")
            labels = passed.groupBy("dst").agg(
                F.min(F.when(F.col("forth"), F.col("from"))).alias("new_from"),
                F.min(F.when(~F.col("forth"), F.col("to"))).alias("new_to"),
            )
            return state.join(labels.hint("shuffle_hash"), F.col("node") == F.col("dst"), "left").selectExpr(
                "node", "least(from, new_from) as from", "least(to, new_to) as to",
                "coalesce(new_from < from, false) as from_fell", "coalesce(new_to < to, false) as to_fell",
            )

        total = F.sum(F.col("from").cast("decimal(38,0)") + F.col("to"))
        labels = repeat_until_settled(start, spread, total, buckets, at_once=1)
        settled.append(labels.where("from = to").select(F.col("node").alias("page"), F.col("from").alias("group_id")))
        rest = labels.where("from != to")
        pages = rest.select("node")
        links = ways.where("forth").select("src", "dst")
        for end in ("src", "dst"):
            links = links.join(rest.select(F.col("node").alias(end), F.struct("from", "to").alias(f"{end}_labels")), end)
        links = links.where("src_labels = dst_labels").select("src", "dst")
    found = settled[0] if settled else pages.select(F.col("node").alias("page"), F.col("node").alias("group_id"))
    for more in settled[1:]:
        found = found.union(more)
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_pages"))
    return found.join(sizes, "group_id").select("page", "group_id", "group_pages")


def distance_from(page_links: DataFrame, starts: DataFrame) -> DataFrame:
    """(page, distance): the least number of links from any page of ``starts`` (``page``) to each page that
    can be reached. Pages of ``starts`` that are not in the graph are left out.

    Breadth first: every round follows the links of the pages found last, so each link is followed once. The links
    are saved once by source and the pages found by page, so a round shuffles nothing but the pages it reaches.
    """
    spark = page_links.sparkSession
    buckets = bucket_count(page_links)
    # A hub has at most one row per page by then.
    links = edges(page_links).where("src != dst").distinct().repartition(buckets, "src")
    links = save_bucketed(links, "src", buckets, new_folder(spark, "distance-links"))
    rounds = count()

    def follow(state: DataFrame) -> DataFrame:
        distance = next(rounds)
        last = state.where(F.col("distance") == distance).hint("shuffle_hash")
        reached = links.join(last, F.col("src") == F.col("node")).select(F.col("dst").alias("page")).distinct()
        return state.join(reached.hint("shuffle_hash"), F.col("node") == F.col("page"), "full_outer").select(
            F.coalesce("node", "page").alias("node"), F.coalesce("distance", F.lit(distance + 1)).alias("distance")
        )

    start = graph_nodes(page_links).join(starts.select("page").distinct(), "page", "left_semi")
    start = start.select(F.col("page").alias("node"), F.lit(0).alias("distance"))
    found = repeat_until_settled(start, follow, F.count("*"), buckets, at_once=1)
    return found.select(F.col("node").alias("page"), "distance")

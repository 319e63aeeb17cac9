"""Link-graph jobs over the ``page_links`` and ``league_pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.jobs.common import publish, written_and_read
from batchworks.plans import link_structure as structure
from batchworks.plans import links as plan
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table
from batchworks.sources.textio import (
    adjacency_line,
    key_value_line,
    parse_adjacency,
    read_lines,
    split_key_value,
    write_lines,
)

LINKS = "page_links"
LEAGUE = "league_pages"

PAGE_STATS_SQL = """
SELECT page, bool_or(declared) AS declared, CAST(sum(out_degree) AS BIGINT) AS out_degree,
       CAST(sum(in_links) AS BIGINT) AS in_links
FROM (
  SELECT page_id AS page, true AS declared, len(links) AS out_degree, 0 AS in_links FROM page_links
  UNION ALL
  SELECT unnest(links) AS page, false, 0, 1 FROM page_links
) GROUP BY page
"""

PAGE_LINK_COUNTS_SQL = f"SELECT page, in_links FROM ({PAGE_STATS_SQL})"

ORPHAN_PAGES_SQL = f"SELECT page FROM ({PAGE_STATS_SQL}) WHERE declared AND in_links = 0 ORDER BY page"

GRAPH_NODES_SQL = f"SELECT page, declared, out_degree FROM ({PAGE_STATS_SQL})"

DEAD_END_PAGES_SQL = f"SELECT page, declared, in_links FROM ({PAGE_STATS_SQL}) WHERE out_degree = 0"

PAGE_EDGES_SQL = """
WITH degree AS (SELECT page_id, CAST(sum(len(links)) AS BIGINT) AS out_degree FROM page_links GROUP BY page_id)
SELECT p.page_id AS src, unnest(p.links) AS dst, d.out_degree
FROM page_links p JOIN degree d USING (page_id)
"""

TOP_LINKED_PAGES_SQL = f"""
SELECT page, in_links FROM (
  SELECT * FROM ({PAGE_LINK_COUNTS_SQL}) ORDER BY in_links DESC, page DESC LIMIT 5
) ORDER BY in_links, page
"""

TOP_LINKED_PAGE_STATS_SQL = f"""
WITH x AS ({TOP_LINKED_PAGES_SQL}),
t AS (SELECT count(*) AS k, sum(in_links) AS s, min(in_links) AS lo, max(in_links) AS hi FROM x),
m AS (SELECT *, CAST(floor(s / k) AS BIGINT) AS mean FROM t WHERE k > 0),
v AS (SELECT m.*, (SELECT CAST(floor(sum((in_links - m.mean) * (in_links - m.mean)) / m.k) AS BIGINT) FROM x) AS var FROM m)
SELECT stat, value FROM (
  SELECT 0 AS o, 'Mean' AS stat, mean AS value FROM v UNION ALL
  SELECT 1, 'Sum', CAST(s AS BIGINT) FROM v UNION ALL
  SELECT 2, 'Min', CAST(lo AS BIGINT) FROM v UNION ALL
  SELECT 3, 'Max', CAST(hi AS BIGINT) FROM v UNION ALL
  SELECT 4, 'Var', var FROM v
) ORDER BY o
"""

POPULARITY_LEAGUE_SQL = f"""
WITH c AS (SELECT * FROM ({PAGE_LINK_COUNTS_SQL}) WHERE page IN (SELECT page_id FROM league_pages))
SELECT page, CAST(rank() OVER (ORDER BY in_links) - 1 AS BIGINT) AS rank FROM c ORDER BY rank, page
"""

IN_LINK_RANK_ALL_SQL = f"""
SELECT page, in_links, CAST(rank() OVER (ORDER BY in_links) - 1 AS BIGINT) AS rank
FROM ({PAGE_LINK_COUNTS_SQL})
"""

IN_LINK_HISTOGRAM_SQL = f"""
SELECT in_links, count(*) AS pages FROM ({PAGE_LINK_COUNTS_SQL}) GROUP BY in_links
"""

ADJACENCY_TEXT_ROUND_TRIP_SQL = "SELECT page_id, links FROM page_links"


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINKS)


def page_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-link count of every page, written as page<TAB>count lines."""
    counts = plan.link_counts(_links(spark, data_dir))
    return publish(
        spark, "page_link_counts", counts, lambda t: t.select(key_value_line(F.col("page"), F.col("in_links")))
    )


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source pages nothing links to, written one per line in ascending order."""
    orphans = plan.orphan_pages(_links(spark, data_dir))
    return publish(
        spark, "orphan_pages", orphans, lambda t: t.select(F.col("page").cast("string")), order=[F.col("page")]
    )


def top_linked_pages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most linked pages, written as page<TAB>count lines in ascending order."""
    best = plan.top_linked_pages(_links(spark, data_dir), n)
    return publish(
        spark, "top_linked_pages", best, lambda t: t.select(key_value_line(F.col("page"), F.col("in_links"))),
        order=[F.col("in_links"), F.col("page")],
    )


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """League pages ranked by in-links among the league, written as page<TAB>rank lines."""
    ranked = plan.popularity_league(_links(spark, data_dir), read_table(spark, data_dir, LEAGUE))
    return publish(
        spark, "popularity_league", ranked, lambda t: t.select(key_value_line(F.col("page"), F.col("rank"))),
        order=[F.col("rank"), F.col("page")],
    )


def page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge list with each source's out-degree."""
    return plan.page_edges(_links(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with whether it is declared and its out-degree."""
    return plan.graph_nodes(_links(spark, data_dir))


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without outgoing links, declared or not, with their in-link counts."""
    return plan.dead_end_pages(_links(spark, data_dir))


def in_link_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page ranked by how many pages have strictly fewer in-links."""
    return plan.in_link_rank_all(_links(spark, data_dir))


def top_linked_page_stats(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Integer statistics of the n most linked pages' in-link counts."""
    return plan.top_linked_page_stats(_links(spark, data_dir), n)


def in_link_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pages per in-link count."""
    return plan.in_link_histogram(_links(spark, data_dir))


def adjacency_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link rows as 'src: dst dst' text files, read the folder back and parse it."""
    links = _links(spark, data_dir)
    folder = new_folder(spark, "adjacency_text")
    write_lines(links.select(adjacency_line(F.col("page_id"), F.col("links")).alias("line")), folder)
    return parse_adjacency(read_lines(spark, folder))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate islands of the link graph, with their sizes."""
    return plan.link_components(_links(spark, data_dir))


def league_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many links lead from the nearest league page to each page."""
    league = read_table(spark, data_dir, LEAGUE).select(F.col("page_id").alias("page"))
    return structure.distance_from(_links(spark, data_dir), league)


def link_count_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the in-link counts as page<TAB>count text, read them back and check them."""
    counts = publish(spark, "link_counts", plan.link_counts(_links(spark, data_dir)))
    lines = counts.select(key_value_line(F.col("page"), F.col("in_links")))
    return written_and_read(
        "link_count_report", counts, lines,
        lambda t: split_key_value(t).select(F.col("key").cast("bigint").alias("page"), F.col("value").cast("bigint").alias("in_links")),
    )


RECIPROCAL_LINKS_SQL = """
WITH e AS (SELECT page_id AS a, unnest(links) AS b FROM page_links),
c AS (SELECT a, b, count(*) AS n FROM e WHERE a <> b GROUP BY a, b)
SELECT x.a AS page_a, x.b AS page_b, x.n AS links_ab, y.n AS links_ba
FROM c x JOIN c y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

LINK_TRIANGLES_SQL = f"""
WITH e AS (SELECT page_id AS a, unnest(links) AS b FROM page_links),
n AS (SELECT DISTINCT a, b FROM (SELECT a, b FROM e UNION ALL SELECT b, a FROM e) WHERE a <> b),
k AS (SELECT a AS page, count(*) AS neighbours FROM n GROUP BY a),
t AS (SELECT x.a AS page, count(*) // 2 AS triangles
      FROM n x JOIN n y ON x.b = y.a JOIN n z ON z.a = y.b AND z.b = x.a GROUP BY x.a)
SELECT page, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles
FROM ({GRAPH_NODES_SQL}) LEFT JOIN k USING (page) LEFT JOIN t USING (page)
"""


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pages that link to each other, with the links each way."""
    return structure.reciprocal_links(_links(spark, data_dir))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of each page's neighbours are neighbours as well."""
    return structure.link_triangles(_links(spark, data_dir))


def link_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each page sits in the densely linked core of the graph."""
    return structure.link_core_numbers(_links(spark, data_dir))


def mutual_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that can reach each other by following links."""
    return structure.mutual_link_groups(_links(spark, data_dir))

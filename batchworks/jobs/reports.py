"""Link, visit and post reports made from text files in one go.

``python -m batchworks.jobs.reports --links DIR --visits DIR --posts DIR`` writes four reports: the most linked
pages (``links``), the most frequent visitor and host pairs (``pairs``), the pages with the highest
PageRank (``ranks``) and the statistics per tag (``tags``). ``--help`` lists how many entries each has and the
other settings. Each run writes a new folder per report; the newest one is the current report.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from batchworks.jobs.common import publish
from batchworks.operators.ranking import top_n
from batchworks.plans import links, pagerank, posts, visits
from batchworks.sources.storage import REPORTS, new_folder
from batchworks.sources.textio import key_value_line, read_adjacency, read_posts_text, read_visit_log_text


def _numbered(rows: DataFrame, line: Column, *order: Column) -> DataFrame:
    """(ordinal, line) of a few rows; the window holds no more than a report's top n."""
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("ordinal"), line.alias("line"))


def text_reports(
    spark: SparkSession,
    links_path: str,
    visits_path: str,
    posts_path: str,
    top_pages: int = 5,
    top_pairs: int = 10,
    top_ranks: int = 5,
    rounds: int = 10,
    damping: float = 0.8,
) -> DataFrame:
    """Write the four reports and return their lines as (report, ordinal, line).

    Links are read as 'src: dst dst' lines, visits as raw log lines and posts as
    'type,id,accepted,parent,score,tag'; post lines that are no such record are left out.
    """
    page_links = read_adjacency(spark, links_path)
    best_pages = links.top_linked_pages(page_links, top_pages)
    best_pairs = visits.top_pairs(read_visit_log_text(spark, visits_path), top_pairs)
    graph = pagerank.prepare_graph(page_links)
    store = pagerank.RoundStore(spark, new_folder(spark, "report-ranks"), graph.buckets)
    ranked = pagerank.run_rounds(graph, rounds, damping, store, save_every=5)
    best_ranks = top_n(ranked, top_ranks, F.desc("rank"), F.desc("node"))
    lines = {
        "links": _numbered(best_pages, key_value_line(F.col("page"), F.col("in_links")), F.col("in_links"), F.col("page")),
        "pairs": _numbered(best_pairs, key_value_line(F.col("pair"), F.col("count")), F.col("count"), F.col("pair")),
        "ranks": _numbered(best_ranks, F.col("node").cast("string"), F.col("rank"), F.col("node")),
        "tags": posts.tag_stats_report(posts.tag_stats(read_posts_text(spark, posts_path, on_error="drop"))),
    }
    written = [
        publish(spark, f"text_{name}", found, lambda t: t.select("line"), order=[F.col("ordinal")], single_file=True).select(
            F.lit(name).alias("report"), "ordinal", "line"
        )
        for name, found in lines.items()
    ]
    return reduce(DataFrame.unionByName, written)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m batchworks.jobs.reports", description=__doc__.splitlines()[0])
    parser.add_argument("--links", required=True, help="folder with 'src: dst dst' lines")
    parser.add_argument("--visits", required=True, help="folder with raw visitor-log lines")
    parser.add_argument("--posts", required=True, help="folder with 'type,id,accepted,parent,score,tag' lines")
    parser.add_argument("--reports", help=f"folder for the reports (default: the session's {REPORTS})")
    parser.add_argument("--top-pages", type=int, default=5)
    parser.add_argument("--top-pairs", type=int, default=10)
    parser.add_argument("--top-ranks", type=int, default=5)
    parser.add_argument("--rounds", type=int, default=10, help="PageRank rounds")
    parser.add_argument("--damping", type=float, default=0.8, help="PageRank damping")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("batchworks reports").getOrCreate()
    if args.reports:
        spark.conf.set(REPORTS, args.reports)
    found = text_reports(
        spark, args.links, args.visits, args.posts, args.top_pages, args.top_pairs, args.top_ranks, args.rounds, args.damping
    )
    found.orderBy("report", "ordinal").show(100, truncate=False)


if __name__ == "__main__":
    main()

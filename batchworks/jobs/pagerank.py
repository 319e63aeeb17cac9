"""PageRank jobs over the ``page_links`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from batchworks.jobs.common import publish, written_and_read
from batchworks.operators.ranking import top_n
from batchworks.plans import pagerank as plan
from batchworks.sources.storage import checkpoint_root, input_fingerprint, new_folder
from batchworks.sources.tables import read_table, table_path
from batchworks.sources.textio import key_value_line, split_key_value

LINKS = "page_links"
LEAGUE = "league_pages"
BETA = 0.8
ROUNDS = 10


def _rounds_sql(rounds: int, beta: float) -> str:
    """DuckDB SQL for the ranks after ``rounds`` rounds, one CTE per round."""
    ctes = [
        "e AS (SELECT page_id AS src, unnest(links) AS dst FROM page_links)",
        "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
        "sh AS (SELECT e.src, e.dst, count(*) / any_value(deg.d) AS share"
        " FROM e JOIN deg USING (src) GROUP BY e.src, e.dst)",
        "nodes AS (SELECT node, bool_or(declared) AS declared FROM ("
        "SELECT page_id AS node, true AS declared FROM page_links"
        " UNION ALL SELECT dst, false FROM e) GROUP BY node)",
        "n AS (SELECT count(*) AS n FROM nodes WHERE declared)",
        "r0 AS (SELECT node, CASE WHEN declared THEN 1.0 / (SELECT n FROM n) ELSE 0.0 END AS rank FROM nodes)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"r{r} AS (SELECT nodes.node, {beta} * coalesce(c.s, 0.0) + {1.0 - beta} / (SELECT n FROM n) AS rank"
            f" FROM nodes LEFT JOIN (SELECT sh.dst, sum(p.rank * sh.share) AS s FROM sh"
            f" JOIN r{r - 1} p ON p.node = sh.src GROUP BY sh.dst) c ON c.dst = nodes.node)"
        )
    return "WITH " + ",\n".join(ctes)


PAGERANK_FIXED_SQL = _rounds_sql(ROUNDS, BETA) + f"\nSELECT node, rank FROM r{ROUNDS} ORDER BY rank, node"

PAGERANK_RESUME_SQL = _rounds_sql(ROUNDS, BETA) + f"\nSELECT node, rank FROM r{ROUNDS}"

PAGERANK_ONE_STEP_SQL = _rounds_sql(1, BETA) + "\nSELECT node, rank FROM r1"

PAGERANK_TOP_PAGES_SQL = (
    _rounds_sql(ROUNDS, BETA) + f"\nSELECT node, rank FROM r{ROUNDS} ORDER BY rank DESC, node DESC LIMIT 5"
)

PAGERANK_RANK_MASS_SQL = (
    _rounds_sql(ROUNDS, BETA)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {r} AS round, sum(rank) AS total_rank, count(*) FILTER (WHERE rank <> 0) AS ranked_nodes FROM r{r}"
        for r in range(ROUNDS + 1)
    )
)

PAGERANK_AUTO_SQL = (
    _rounds_sql(15, 1.0)
    + """,
merged AS (SELECT page_id AS node, list_sort(flatten(list(links))) AS links FROM page_links GROUP BY page_id)
SELECT r15.node, coalesce(merged.links, []::BIGINT[]) AS links, r15.rank
FROM r15 LEFT JOIN merged USING (node)
ORDER BY r15.rank DESC, r15.node
"""
)

LEAGUE_PAGERANK_RANK_SQL = (
    _rounds_sql(ROUNDS, BETA)
    + f""",
l AS (SELECT node AS page, rank AS pagerank FROM r{ROUNDS} WHERE node IN (SELECT page_id FROM league_pages))
SELECT page, pagerank, CAST(rank() OVER (ORDER BY pagerank) - 1 AS BIGINT) AS rank FROM l
"""
)


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINKS)


# Rounds chained per Spark job when only the final ranks are needed.
SAVE_EVERY = 5


def _run(
    spark: SparkSession, data_dir: str, rounds: int, beta: float, label: str, save_every: int = SAVE_EVERY
) -> tuple[DataFrame, plan.RoundStore]:
    graph = plan.prepare_graph(_links(spark, data_dir))
    store = plan.RoundStore(spark, new_folder(spark, label), graph.buckets)
    return plan.run_rounds(graph, rounds, beta, store, save_every), store


def _rank_lines(t: DataFrame) -> DataFrame:
    return t.select(key_value_line(F.col("node"), F.col("rank")))


def pagerank_fixed(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, beta: float = BETA) -> DataFrame:
    """A set number of damped rounds with dead-end rank lost; node<TAB>rank lines ascending."""
    ranks, _ = _run(spark, data_dir, rounds, beta, "pagerank_fixed")
    return publish(spark, "pagerank_fixed", ranks, _rank_lines, order=[F.col("rank"), F.col("node")])


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after a single damped round from the uniform start."""
    ranks, _ = _run(spark, data_dir, 1, BETA, "pagerank_one_step")
    return ranks


def pagerank_top_pages(
    spark: SparkSession, data_dir: str, n: int = 5, rounds: int = ROUNDS, beta: float = BETA
) -> DataFrame:
    """The n nodes with the greatest rank after a set number of rounds; the larger node wins a tie."""
    ranks, _ = _run(spark, data_dir, rounds, beta, "pagerank_top_pages")
    return top_n(ranks, n, F.desc("rank"), F.desc("node"))


def pagerank_rank_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank and number of ranked nodes after each of rounds 0 to 10."""
    _, store = _run(spark, data_dir, ROUNDS, BETA, "pagerank_rank_mass", save_every=1)
    return plan.rank_mass(store, ROUNDS).withColumn("round", F.col("round").cast("int"))


def pagerank_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen undamped rounds with each node's merged, sorted link list; by rank descending."""
    links = _links(spark, data_dir)
    ranks, _ = _run(spark, data_dir, 15, 1.0, "pagerank_auto")
    merged = plan.merged_links(links)
    out = ranks.join(merged, "node", "left").select(
        "node", F.coalesce(F.col("links"), F.array().cast("array<bigint>")).alias("links"), "rank"
    )
    return out.orderBy(F.desc("rank"), F.asc("node"))


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten damped rounds saved round by round; a rerun on the same input continues from the
    last completed round. The state folder is keyed by a fingerprint of the input files."""
    key = input_fingerprint(spark, [table_path(data_dir, LINKS)], "pagerank", 1, ROUNDS, BETA)
    graph = plan.prepare_graph(_links(spark, data_dir))
    store = plan.RoundStore(spark, f"{checkpoint_root(spark)}/batchworks/pagerank_resume-{key}", graph.buckets)
    ranks = plan.run_rounds(graph, ROUNDS, BETA, store)
    return publish(spark, "pagerank_resume", ranks, _rank_lines, order=[F.col("rank"), F.col("node")])


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped PageRank iterated until every rank is provably within 5e-7 (relative) of its fixed point."""
    graph = plan.prepare_graph(_links(spark, data_dir))
    store = plan.RoundStore(spark, new_folder(spark, "pagerank_converged"), graph.buckets)
    ranks, rounds = plan.run_to_fixed_point(graph, BETA, store)
    return ranks.withColumn("rounds", F.lit(rounds).cast("int"))


def league_pagerank_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """League nodes ranked by how many league nodes have a strictly lower ten-round rank.

    Ranks closer than 1e-12 (relative) count as equal. A league is a short list: its nodes
    are ordered in a single task.
    """
    ranks, _ = _run(spark, data_dir, ROUNDS, BETA, "league_pagerank_rank")
    league = read_table(spark, data_dir, LEAGUE).select(F.col("page_id").alias("node")).distinct()
    members = ranks.join(league, "node", "left_semi").select(F.col("node").alias("page"), F.col("rank").alias("pagerank"))
    order = Window.orderBy("pagerank", "page")
    prev = F.lag("pagerank").over(order)
    starts = F.when(prev.isNull() | (F.col("pagerank") - prev > 1e-12 * F.abs(F.col("pagerank"))), 1).otherwise(0)
    tied = (
        members.withColumn("_pos", F.row_number().over(order) - 1)
        .withColumn("_start", starts)
        .withColumn("_group", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return tied.withColumn("rank", F.min("_pos").over(Window.partitionBy("_group")).cast("bigint")).select(
        "page", "pagerank", "rank"
    )


def pagerank_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten-round ranks as node<TAB>rank text in ascending order, read them back and
    check that every rank is the same 64-bit number."""
    ranks, _ = _run(spark, data_dir, ROUNDS, BETA, "pagerank_report_round_trip")
    return written_and_read(
        "pagerank_report", ranks, _rank_lines(ranks.orderBy("rank", "node")),
        lambda t: split_key_value(t).select(F.col("key").cast("bigint").alias("node"), F.col("value").cast("double").alias("rank")),
    )

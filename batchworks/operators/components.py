"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from batchworks.sources.storage import new_folder


def _saved(edges: DataFrame) -> DataFrame:
    """Write a round's links to the shared folder: later rounds do not depend on earlier plans."""
    folder = new_folder(edges.sparkSession, "components")
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every linked node.

    ``links`` has two bigint columns, the ends of each link; direction, repeats, self-links and
    links with a null end have no effect. A node without a link to another has no row. Each round
    is a few shuffles of the links and the number of rounds grows with the logarithm of the
    longest chain. Nodes with very many links are pre-aggregated and their joins can be split.
    """
    a, b = links.columns
    edges = _saved(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
        # Large star: every node links its greater neighbours to the least of its neighbourhood.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: every node links itself and its lesser neighbours to the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _saved(small.union(least).distinct())

"""From raw documents to a training mix, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes it as Parquet
and hands the reread table to the next stage. All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.llm import decontamination, lines, mixing, simhash, toxicity
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier finds toxic; it learns from all labels there are."""
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier passage; documents of which nothing is left go."""
    kept = lines.remove_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; no id comes last."""
    keyed = docs.withColumn("_key", lines.document_key())
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    ids = keyed.select("_key", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_key").alias("place")).distinct()
    kept = groups.join(ids, F.col("doc_id") == F.col("_key")).groupBy("component_id").agg(F.min("place").alias("place"))
    kept = keyed.join(kept.select("place._key"), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)  # a row may have come twice


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a copy of a benchmark item."""
    keyed = docs.withColumn("_key", lines.document_key())
    texts = keyed.select(F.col("_key").alias("doc_id"), "text")
    leaks = decontamination.contaminated(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_key"))
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: pieces of the documents' texts in the order of ``slot``."""
    # Documents without an id are mixed under a stand-in.
    named = docs.withColumn("_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    return mixing.mix(named).select("slot", *[F.col("_id").alias(c) if c == "doc_id" else c for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

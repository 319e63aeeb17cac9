"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and works on all rows and whole texts of its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.llm import (
    captures,
    decontamination,
    filter_audit,
    infilling,
    language,
    lines,
    mixing,
    personal_data,
    recipes,
    simhash,
    substrings,
    toxicity,
    windows,
)
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table


def _part(parts: int):
    """A fixed split of the documents into learning and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learnt from the labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_part(5) != 0)
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select(
        "doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn_prototypes(docs.where(_part(4) != 2)))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are near each other."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words from earlier ones are cut."""
    kept = windows.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with a capture index and read each one back through it."""
    folder = new_folder(spark, "archives")
    places = captures.write_archives(read_table(spark, data_dir, "pages"), folder)
    captures.write_index(places, folder)
    return captures.captured_payloads(captures.read_captures(spark, places, folder, all_known=True))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat three consecutive lines of an earlier place."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes from earlier ones are cut."""
    kept = substrings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one of each that stays."""
    return recipes.group_equal_texts(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold exact or edited copies of benchmark items."""
    return decontamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target source weights takes."""
    return mixing.document_shares(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where.

    ``base_sha256`` is a digest of the spans that are told by their form; ``spans`` lists all as
    kind:start:end.
    """
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    by_form = F.filter("personal", lambda s: s["kind"].isin(personal_data.BY_FORM))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BY_FORM],
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as digests of the example and of the text
    restored from it."""
    made = infilling.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

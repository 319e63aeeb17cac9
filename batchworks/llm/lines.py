"""Line deduplication with overlapping windows of three lines.

Every three consecutive lines of a document form a window; blank lines are passed over. Windows
are compared over all documents, the first occurrence (smallest document id, then smallest line)
stays, and every line covered by a later occurrence goes. A later occurrence that overlaps the first one, as
in a row of closing braces, takes only the lines after it. Documents without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW_LINES = 3


def document_key() -> Column:
    """Tells documents apart that share an id or have none; rows with equal id and text are one."""
    return F.xxhash64("doc_id", "text")


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``doc_id``, ``document`` (a hash of id and text), ``first`` and ``last`` line number, and a
    128-bit hash (``h1``, ``h2``) of each window. Lines are compared without their outer white space."""
    lines = F.split(F.col("text"), "\n")
    numbered = F.filter(
        F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(" \t\r\v\f")).alias("line"))),
        lambda x: x["line"] != "",
    )
    starts = F.when(F.size("lines") >= size, F.sequence(F.lit(0), F.size("lines") - size)).otherwise(
        F.array().cast("array<int>")
    )

    def window(i):
        parts = [F.col("lines")[i + k]["line"] for k in range(size)]
        return F.struct(
            F.col("lines")[i]["at"].alias("first"),
            F.col("lines")[i + size - 1]["at"].alias("last"),
            F.xxhash64(*parts).alias("h1"),
            F.xxhash64(F.lit(1), *parts).alias("h2"),
        )

    windows = docs.select("doc_id", document_key().alias("document"), numbered.alias("lines")).select(
        "doc_id", "document", F.explode(F.transform(starts, window)).alias("w")
    )
    return windows.select("doc_id", "document", "w.*")


def later_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """The lines of windows that repeat an earlier one, collected per ``document`` in ``spans``."""
    windows = line_windows(docs, size)
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "first", "document", "last")
    origins = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("origin"), F.count("*").alias("n"))
        .where("n > 1")
    )
    later = windows.join(origins, ["h1", "h2"]).where(place != F.col("origin"))
    own = F.col("origin.document") == F.col("document")
    first = F.when(own, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return later.groupBy("document").agg(F.collect_set(F.struct(first.alias("first"), "last")).alias("spans"))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Cut the lines that repeat a window of an earlier place.

    Returns every row of ``docs`` with all its columns, ``text`` being the lines that stay, and
    adds ``n_lines`` and ``n_removed`` (a column of ``docs`` with such a name is replaced).
    Documents with fewer than ``size`` lines that are not blank have no window and stay whole;
    null texts stay null, with no lines; an empty table gives an empty result. Documents that share
    an id are judged each for itself, but rows with the same id and text stay or go together.
    """
    docs = docs.drop("n_lines", "n_removed")
    spans = later_windows(docs.select("doc_id", "text"), size).select(
        F.col("document").alias("_of"), F.col("spans").alias("_spans")
    )
    rest = [c for c in docs.columns if c != "text"]
    joined = docs.join(spans, document_key() == F.col("_of"), "left").select(
        F.struct(*rest).alias("row"), "text", F.col("_spans").alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text = text.as_py()
                lines = text.split("\n") if text is not None else []
                total.append(len(lines))
                if spans.is_valid:
                    edges = np.zeros(len(lines) + 1, dtype=np.int64)
                    for span in spans.as_py():
                        edges[min(span["first"], len(lines))] += 1
                        edges[min(span["last"] + 1, len(lines))] -= 1
                    covered = np.cumsum(edges) > 0
                    lines = [line for line, gone in zip(lines, covered) if not gone]
                    text = "\n".join(lines)
                removed.append(total[-1] - len(lines))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "n_lines", "n_removed"],
            )

    schema = StructType(
        [joined.schema["row"], joined.schema["text"], StructField("n_lines", LongType()), StructField("n_removed", LongType())]
    )
    return joined.mapInArrow(cut, schema).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], "n_lines", "n_removed"
    )

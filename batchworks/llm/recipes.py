"""Exact deduplication by recipes of content-defined chunks.

A text, with every run of white space made one space, is cut where a rolling hash of the last
bytes has its low bits at zero, so equal texts are cut alike. Each chunk gets a 128-bit BLAKE2
identifier, verified by comparing the bytes of all chunks that carry it; should two contents ever share one,
all chunks are named anew with another salt. A document is then its
recipe, the ordered list of its chunk identifiers, about a hundredth of its text, and only
recipes are grouped, compared and joined: long documents move once, for the verification, and
even then each task sends a chunk it has seen before only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import BYTE_VALUES, RollingHash, text_chunks
from batchworks.llm.windows import runs_where

CUT_BYTES = 32
CUT_BITS = 11
ID_BYTES = 16

# White space that is not already a single space.
_SPACES = re.compile(rb"[\t-\r][ \t-\r]*| [ \t-\r]+")


def normalised(text: bytes) -> bytes:
    return _SPACES.sub(b" ", text)


def chunk_id(content: bytes, salt: int = 0, size: int = ID_BYTES) -> bytes:
    return blake2b(content, digest_size=size, salt=salt.to_bytes(16, "little")).digest()


def _cut(batches: Iterator[pa.RecordBatch], cut_bits: int):
    """Per chunk of rows: the rows, their normalised texts, all text chunks end to end, and how many each row has."""
    first = RollingHash()
    for chunk in text_chunks(batches):
        content = chunk.data.tobytes()
        bounds = chunk.starts.tolist()
        texts = [normalised(content[a:b]) for a, b in zip(bounds, bounds[1:])]
        starts = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        values = BYTE_VALUES[data]
        rolling = first.windows(values, CUT_BYTES)
        edge = np.zeros(len(data) + 1, dtype=bool)
        cuts = np.flatnonzero(rolling & np.uint64((1 << cut_bits) - 1) == 0)
        # The bytes that decide a cut must all be of the text that is cut.
        edge[cuts[cuts + CUT_BYTES <= starts[np.searchsorted(starts, cuts, side="right")]] + CUT_BYTES] = True
        edge[starts] = True
        begins, sizes = runs_where(edge[:-1])
        content = data.tobytes()
        pieces = [content[a : a + size] for a, size in zip(begins.tolist(), sizes.tolist(), strict=True)]
        yield chunk.rows, texts, pieces, np.diff(np.searchsorted(begins, starts)).tolist()


def document_recipes(docs: DataFrame, cut_bits: int = CUT_BITS, salt: int = 0, id_bytes: int = ID_BYTES) -> DataFrame:
    """``doc_id``, ``recipe`` (the identifiers of its chunks, in order) and ``text``, the normalised text."""

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, pieces, count in _cut(batches, cut_bits):
            ids = iter([chunk_id(piece, salt, id_bytes) for piece in pieces])
            recipe = pa.array([b"".join(islice(ids, n)) for n in count], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), recipe, pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "recipe", "text"],
            )

    return docs.select("doc_id", "text").mapInArrow(recipes, "doc_id long, recipe binary, text string")


def clashing_chunks(docs: DataFrame, cut_bits: int = CUT_BITS, salt: int = 0, id_bytes: int = ID_BYTES) -> DataFrame:
    """Chunk identifiers that stand for more than one content; there should be none."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, pieces, _ in _cut(batches, cut_bits):
            seen = list(set(pieces))
            ids = [chunk_id(piece, salt, id_bytes) for piece in seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(seen, pa.binary())],
                names=["chunk_id", "content"],
            )

    distinct = docs.select("text").mapInArrow(chunks, "chunk_id binary, content binary").distinct()
    return distinct.groupBy("chunk_id").count().where("count > 1")


def group_equal_texts(docs: DataFrame, cut_bits: int = CUT_BITS, id_bytes: int = ID_BYTES) -> DataFrame:
    """Find documents with equal texts, white space aside.

    Returns one row per document: ``doc_id``, ``keep_id`` (smallest ``doc_id`` among its equals),
    ``group_size``, ``kept`` (whether it is that document) and ``text_sha256`` of the normalised
    text. Null texts count as empty, so null and empty texts form one group; leading and trailing
    white space counts as one space. Other columns are ignored. A row that occurs twice is counted twice
    and both are kept, since nothing tells them apart.
    """
    docs = docs.where("doc_id is not null")
    salt = 0
    while not clashing_chunks(docs, cut_bits, salt, id_bytes).isEmpty():
        salt += 1
    recipes = document_recipes(docs, cut_bits, salt, id_bytes).select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256"))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )

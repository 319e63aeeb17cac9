"""Repeated passages of words: Rabin-Karp hashes of every fixed-length word window.

Every window of ``length`` consecutive words is hashed and all windows are counted in Spark; two are
equal if both their hash and that of the rarest word group inside them are, 128 bits in all. Removed is each word covered by a window that also starts in a document with a
smaller id; overlapping repeats merge into maximal removal intervals.

How the work is dealt out: neighbouring windows mostly share the least hash of the short word
groups inside them (their minimizer). That minimizer names the bucket to which a window goes,
so equal windows always meet, while neighbours travel together as one run: 8 bytes for a window
and a few for its run. Before anything is shuffled, a task already settles repeats among its own
texts and sends only the copy with the smallest document id, so a passage found in a third of
all documents reaches its bucket once per piece of input, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import (
    BYTE_VALUES,
    RollingHash,
    packed,
    sliding_min,
    spread,
    text_chunks,
    unpacked,
    word_bounds,
)

WINDOW_WORDS = 50
GROUP_WORDS = 8

LONG_WORD = 256  # bytes; polynomial hashes of longer ones can be made to agree

# A run of neighbouring windows of one document with the same minimizer; ``copy`` tells documents apart
# that share an id.
RUN = np.dtype([("doc", np.int64), ("copy", np.int64), ("key", np.uint64), ("begin", np.int32), ("count", np.int32)])


def runs_where(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs in a sequence, given where a new run begins."""
    begins = np.flatnonzero(breaks)
    return begins, np.diff(np.append(begins, len(breaks)))


def _word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, rolling: RollingHash) -> np.ndarray:
    words = rolling.ranges(BYTE_VALUES[data], begins, ends)
    for i in np.flatnonzero(ends - begins > LONG_WORD):
        words[i] = int.from_bytes(blake2b(data[begins[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return words


def _equal_windows(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal windows stand together, as they came, and where a new kind begins."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    other = keys[order][1:] != keys[order][:-1]
    if (other & ~new[1:]).any():  # different windows with one hash
        order = np.lexsort((keys, hashes))
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (keys[order][1:] != keys[order][:-1])
    return order, new


def _window_runs(buckets: int, length: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bytes, of_words = RollingHash(), RollingHash(0xC2B2AE3D27D4EB4F)
        for chunk in text_chunks(batches, order_by="doc_id"):
            ids, copies = (chunk.rows.column(c).to_numpy() for c in ("doc_id", "copy"))
            begins, ends, first = word_bounds(chunk.data, chunk.starts)
            words = _word_hashes(chunk.data, begins, ends, of_bytes)
            hashes = of_words.windows(words, length)
            if not len(hashes):
                continue
            group = min(GROUP_WORDS, length)
            keys = sliding_min(of_words.windows(words, group), length - group + 1)
            row = np.repeat(np.arange(len(ids)), np.diff(first))[: len(hashes)]
            inside = np.arange(len(hashes)) + length <= first[row + 1]
            place = np.flatnonzero(inside)
            if not len(place):
                continue
            hashes, keys, row = hashes[place], keys[place], row[place]
            # Texts are in order of their ids, so the first of equal windows has the smallest.
            order, new = _equal_windows(hashes, keys)
            owner = row[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            repeat = np.empty(len(hashes), dtype=bool)
            repeat[order] = ids[row[order]] > ids[owner]
            breaks = np.ones(len(hashes), dtype=bool)
            breaks[1:] = (
                (keys[1:] != keys[:-1]) | (repeat[1:] != repeat[:-1]) | (place[1:] != place[:-1] + 1) | (row[1:] != row[:-1])
            )
            start, count = runs_where(breaks)
            runs = np.empty(len(start), dtype=RUN)
            runs["doc"], runs["copy"], runs["key"] = ids[row[start]], copies[row[start]], keys[start]
            runs["begin"], runs["count"] = place[start] - first[row[start]], count
            known = repeat[start]
            # Settled repeats need no hashes; they only pass through the bucket.
            target = (keys[start] % np.uint64(buckets)).astype(np.int64) * 2 + known
            by_target = np.argsort(target, kind="stable")
            runs, start, count, target = runs[by_target], start[by_target], count[by_target], target[by_target]
            cell, size = runs_where(np.concatenate(([True], target[1:] != target[:-1])))
            sent = np.where(target % 2 == 0, count, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((target[cell] // 2).astype(np.int32)),
                    packed(hashes[spread(start, sent)], np.add.reduceat(sent, cell)),
                    packed(runs, size),
                ],
                names=["bucket", "hashes", "runs"],
            )

    return hashed


def _repeated(table: pa.Table) -> pa.Table:
    """Of one bucket: the runs of windows that also start in a document with a smaller id."""
    settled = np.array(pc.binary_length(table.column("hashes")).to_numpy()) == 0
    known = unpacked(table.filter(pa.array(settled)).column("runs"), RUN)
    rest = table.filter(pa.array(~settled))
    hashes, runs = unpacked(rest.column("hashes"), np.uint64), unpacked(rest.column("runs"), RUN)
    doc, copy, keys = (np.repeat(runs[name], runs["count"]) for name in ("doc", "copy", "key"))
    place = spread(runs["begin"], runs["count"])
    if len(hashes):
        order, new = _equal_windows(hashes, keys)
        begins, sizes = runs_where(new)
        least = np.empty(len(hashes), dtype=np.int64)
        least[order] = np.repeat(np.minimum.reduceat(doc[order], begins), sizes)
        found = np.flatnonzero(doc > least)
    else:
        found = np.zeros(0, dtype=np.int64)
    doc, copy, place = doc[found], copy[found], place[found]
    breaks = np.ones(len(doc), dtype=bool)
    breaks[1:] = (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (place[1:] != place[:-1] + 1)
    begins, sizes = runs_where(breaks)
    return pa.table(
        {
            "doc_id": np.concatenate((doc[begins], known["doc"])),
            "copy": np.concatenate((copy[begins], known["copy"])),
            "begin": np.concatenate((place[begins], known["begin"])),
            "count": np.concatenate((sizes, known["count"])),
        }
    )


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Runs of word windows that also start in a document with a smaller ``doc_id``.

    One row per run: ``doc_id``, ``copy`` (a hash of the text), ``begin`` (number of its first word, from 0)
    and ``count`` (windows in the run). ``docs`` has ``doc_id`` and ``text``; null texts have no words, and
    texts shorter than a window yield nothing. Rows with a null ``doc_id`` are left out.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(
        _window_runs(buckets, length), "bucket int, hashes binary, runs binary"
    )
    return sent.groupBy("bucket").applyInArrow(_repeated, "doc_id long, copy long, begin long, count long")


def _without_repeats(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for text, spans in zip(texts, batch.column("spans"), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    for span in spans.as_py():
                        edges[span["begin"]] += 1
                        edges[span["begin"] + span["count"] + length - 1] -= 1
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that belongs to a passage of an earlier document.

    Returns per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept
    words joined by one space). Windows are judged on the texts as given, not on what is left. Null and empty texts have no words and keep the empty
    text; other columns of ``docs`` are ignored; an empty table gives an empty result. Repeats
    within a single document stay, as do those between rows that share a ``doc_id``; such rows are judged each
    for itself.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    spans = repeated_windows(docs, length).groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("begin", "count")).alias("spans")
    )
    return docs.withColumn("copy", F.xxhash64("text")).join(spans, ["doc_id", "copy"], "left").mapInArrow(
        _without_repeats(length),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )

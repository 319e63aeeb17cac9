"""Repeated byte strings: suffix buckets refined by the buckets of later offsets.

Removed is each byte covered by a string of ``length`` bytes that also starts in a document with
a smaller id. Equal strings are found as in suffix sorting by bucket-pointer refinement: suffixes
first fall into buckets by their first bytes (q-grams), and a bucket is refined by sorting its
members on the bucket numbers of the suffixes at a later offset. Those numbers were refined by the pass
before, so each pass tells twice as many bytes apart. Only buckets that still hold suffixes of several
documents are refined further.

A corpus has too many suffixes to sort at once, so they are dealt out first. Each string of
``length`` bytes has an anchor, the position of the least hash among the short byte groups inside
it. Equal strings have equal anchors, and neighbouring strings mostly share one, so

1. anchors are counted over the whole corpus; a string whose anchor occurs in one document only
   can not repeat and needs no sorting;
2. the stretches around repeated anchors are sent to the bucket of their anchor and sorted there;
3. the repeats come back as runs and are cut from their documents.

A task keeps only the smallest document of each equal stretch among its own texts before it sends
anything, so text shared by a third of all documents does not pile up in one bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import (
    BYTE_VALUES,
    CHUNK_BYTES,
    Chunk,
    RollingHash,
    packed,
    sliding_min,
    spread,
    text_chunks,
    unpacked,
)
from batchworks.llm.windows import runs_where

STRING_BYTES = 50
GROUP_BYTES = 16
QGRAM = 8

# A bucket is refined in slices of about this many bytes, so that the arrays for sorting stay small.
SLICE_BYTES = 1 << 19

# A run of neighbouring strings of one document. ``part`` is a piece of its anchor's hash, by which slices are cut.
RUN = np.dtype([("doc", np.int64), ("begin", np.int32), ("count", np.int32), ("part", np.uint8)])


def _anchored(chunk: Chunk, rolling: RollingHash, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text row, first byte, number of strings, anchor hash."""
    group = min(GROUP_BYTES, length)
    keys = sliding_min(rolling.windows(BYTE_VALUES[chunk.data], group), length - group + 1)
    breaks = np.ones(len(keys), dtype=bool)
    breaks[1:] = keys[1:] != keys[:-1]
    cut = chunk.starts[chunk.starts < len(keys)]
    breaks[cut] = True
    begins, counts = runs_where(breaks)
    row = np.searchsorted(chunk.starts, begins, side="right") - 1
    counts = np.minimum(counts, chunk.starts[row + 1] - length + 1 - begins)
    whole = counts > 0
    begins = begins[whole]
    return row[whole], begins, counts[whole], keys[begins]


def _anchors(buckets: int, length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for chunk in text_chunks(batches):
            row, begins, _, keys = _anchored(chunk, rolling, length)
            if not len(row):
                continue
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, row, begins, keys = bucket[order], row[order], begins[order], keys[order]
            cell, size = runs_where(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            # The rows of one text stand together: their number once, then how many there are.
            new = np.concatenate(([True], (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])))
            text, members = runs_where(new)
            texts = np.add.reduceat(new.astype(np.int64), cell)
            ids, place = chunk.rows.column("doc_id").to_numpy(), begins - chunk.starts[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[cell]),
                    # The bucket holds a part of the hash; 32 further bits make false finds rare,
                    # and those only cost time, since whole strings are compared later.
                    packed((keys >> np.uint64(32)).astype(np.uint32), size),
                    # Most places fit in 16 bits; the upper halves, nearly all zero, compress away.
                    packed(place.astype(np.uint16), size),
                    packed((place >> 16).astype(np.uint16), size),
                    packed(ids[row[text]], texts),
                    packed(members.astype(np.uint32), texts),
                ],
                names=["bucket", "hashes", "begins", "far", "docs", "members"],
            )

    return found


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket: the anchors that occur in more than one document."""
    hashes = unpacked(table.column("hashes"), np.uint32)
    begins = unpacked(table.column("begins"), np.uint16) | unpacked(table.column("far"), np.uint16).astype(np.uint32) << 16
    doc = np.repeat(unpacked(table.column("docs"), np.int64), unpacked(table.column("members"), np.uint32))
    order = np.argsort(hashes, kind="stable")
    first, sizes = runs_where(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
    least, most = np.minimum.reduceat(doc[order], first), np.maximum.reduceat(doc[order], first)
    shared = np.zeros(len(hashes), dtype=bool)
    shared[order] = np.repeat(least < most, sizes)
    return pa.table({"doc_id": doc[shared], "begin": begins[shared].astype(np.int32)})


def _stretches(buckets: int, length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for chunk in text_chunks(batches, max_bytes=2 * CHUNK_BYTES, order_by="doc_id"):
            row, begins, counts, keys = _anchored(chunk, rolling, length)
            places = chunk.rows.column("shared")
            at = np.repeat(chunk.starts[:-1], pc.list_value_length(places).to_numpy()) + places.flatten().to_numpy()
            shared = np.isin(begins, at)
            row, begins, counts, keys = row[shared], begins[shared], counts[shared], keys[shared]
            if not len(row):
                continue
            ids = chunk.rows.column("doc_id").to_numpy()
            content, owner = chunk.data.tobytes(), {}
            runs = np.empty(len(row), dtype=RUN)
            runs["doc"], runs["begin"], runs["count"] = ids[row], begins - chunk.starts[row], counts
            runs["part"] = keys >> np.uint64(24) & np.uint64(255)  # upper bits of a least hash are mostly zero
            spans = zip(begins.tolist(), (begins + counts + length - 1).tolist(), ids[row].tolist(), strict=True)
            # Texts are in order of their ids, so the first of equal stretches has the smallest.
            known = np.array([owner.setdefault(content[a:b], doc) != doc for a, b, doc in spans], dtype=bool)
            target = (keys % np.uint64(buckets)).astype(np.int64) * 2 + known
            order = np.argsort(target, kind="stable")
            target, begins, counts, runs = target[order], begins[order], counts[order], runs[order]
            cell, size = runs_where(np.concatenate(([True], target[1:] != target[:-1])))
            sent = np.where(target % 2 == 0, counts + length - 1, 0)
            content = chunk.data[spread(begins, sent)].tobytes()
            ends = np.cumsum(np.add.reduceat(sent, cell)).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((target[cell] // 2).astype(np.int32)),
                    # Text makes up most of what is shuffled here, so it is packed tighter.
                    pa.array([zlib.compress(content[a:b], 1) if a < b else b"" for a, b in zip([0, *ends], ends)], pa.binary()),
                    packed(runs, size),
                ],
                names=["bucket", "bytes", "runs"],
            )

    return found


def equal_strings(data: np.ndarray, begins: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes at ``begins``: the least ``doc`` among its equals.

    ``begins`` ascend, and strings of different documents do not overlap.

    Bucket-pointer refinement: suffixes first share a bucket if they have the same q-gram. Once buckets tell
    the first k bytes apart, a bucket is refined by sorting its members on the bucket numbers of the suffixes
    k bytes later, which tells 2k bytes apart, and the new numbers are the pointers of the next pass.

    A bucket whose members all stem from one document is settled and keeps its number: no suffix of
    another document can point to it, so it still tells documents apart. Of the suffixes between
    ``begins``, only those that a later pass points to are sorted.
    """
    least = doc.copy()
    if not len(begins):
        return least
    told = min(QGRAM, length)
    widths = [told]
    while widths[-1] < length:
        widths.append(min(2 * widths[-1], length))
    wanted = np.zeros(len(data), dtype=bool)
    wanted[begins] = True
    string = np.cumsum(wanted, dtype=np.int32) - 1  # the last one that begins at or before a byte
    needed = {length: wanted}
    for narrow, wide in zip(widths[-2::-1], widths[:0:-1], strict=True):
        needed[narrow] = needed[wide].copy()
        needed[narrow][wide - narrow :] |= needed[wide][: narrow - wide]
    members = np.flatnonzero(needed[told]).astype(np.int32)
    key = np.zeros(len(members), dtype=np.uint64)
    for k in range(told):
        key = key << np.uint64(8) | data[members + k]
    bucket, used = np.zeros(len(data), dtype=np.uint32), 0
    while len(members):
        order = np.argsort(key)
        key, members = key[order], members[order]
        first, sizes = runs_where(np.concatenate(([True], key[1:] != key[:-1])))
        owner = doc[string[members]]
        low = np.minimum.reduceat(owner, first)
        shared = np.repeat(low < np.maximum.reduceat(owner, first), sizes)
        if told == length:
            least[string[members]] = np.repeat(low, sizes)
            break
        bucket[members] = np.repeat(np.arange(used, used + len(first), dtype=np.uint32), sizes)
        used += len(first)
        wide = min(2 * told, length)
        members = members[shared & needed[wide][members]]
        key = bucket[members].astype(np.uint64) << np.uint64(32) | bucket[members + (wide - told)]
        told = wide
    return least


def _repeated(length: int):
    def found(table: pa.Table) -> pa.Table:
        settled = np.array(pc.binary_length(table.column("bytes")).to_numpy()) == 0
        known = unpacked(table.filter(pa.array(settled)).column("runs"), RUN)
        rest = table.filter(pa.array(~settled))
        content = b"".join(zlib.decompress(cell) for cell in rest.column("bytes").to_pylist())
        data, runs = np.frombuffer(content, dtype=np.uint8), unpacked(rest.column("runs"), RUN)
        starts = np.concatenate(([0], np.cumsum(runs["count"] + length - 1)))
        number: dict[bytes, int] = {}
        # Equal stretches are sorted once, under their smallest document.
        kind = np.array(
            [number.setdefault(content[a:b], len(number)) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)],
            dtype=np.int64,
        )
        _, example = np.unique(kind, return_index=True)
        least = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, runs["doc"])
        counts = runs["count"][example]
        before = np.concatenate(([0], np.cumsum(counts)))
        source = np.zeros(before[-1], dtype=np.int64)
        slices = 1 + int((counts + length - 1).sum()) // SLICE_BYTES
        slice_of = runs["part"][example].astype(np.int64) * slices >> 8
        for i in range(slices):
            chosen = np.flatnonzero(slice_of == i)
            strings, sizes = counts[chosen], counts[chosen] + length - 1
            part = data[spread(starts[:-1][example[chosen]], sizes)]
            begins = spread(np.cumsum(sizes) - sizes, strings)
            source[spread(before[:-1][chosen], strings)] = equal_strings(part, begins, np.repeat(least[chosen], strings), length)
        doc = np.repeat(runs["doc"], runs["count"])
        earlier = doc > source[spread(before[:-1][kind], runs["count"])]
        doc, place = doc[earlier], spread(runs["begin"], runs["count"])[earlier]
        breaks = np.ones(len(doc), dtype=bool)
        breaks[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
        begin, size = runs_where(breaks)
        return pa.table(
            {
                "doc_id": np.concatenate((doc[begin], known["doc"])),
                "begin": np.concatenate((place[begin], known["begin"])),
                "count": np.concatenate((size, known["count"])),
            }
        )

    return found


def repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Runs of byte strings that also start in a document with a smaller ``doc_id``.

    One row per run: ``doc_id``, ``begin`` (first byte, from 0) and ``count`` (strings in the
    run). Texts shorter than ``length`` bytes, empty and null texts yield nothing.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = docs.mapInArrow(
        _anchors(buckets, length), "bucket int, hashes binary, begins binary, far binary, docs binary, members binary"
    )
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "doc_id long, begin int")
    shared = shared.groupBy("doc_id").agg(F.collect_list("begin").alias("shared"))
    stretches = docs.join(shared, "doc_id").mapInArrow(
        _stretches(buckets, length), "bucket int, bytes binary, runs binary"
    )
    return stretches.groupBy("bucket").applyInArrow(_repeated(length), "doc_id long, begin long, count long")


def _without_repeats(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, pieces, kept = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                text = text.as_py() or b""
                parts, end, count = [], 0, 0
                for span in sorted((s["begin"], s["begin"] + s["count"] + length - 1) for s in spans.as_py() or ()):
                    if span[0] > end or not count:
                        parts.append(text[end : span[0]])
                        count += 1
                    end = max(end, span[1])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                total.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                pieces.append(count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(pieces, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Cut every byte that belongs to a string of an earlier document.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a character). Strings are
    judged on the texts as given. Null texts count as empty; texts shorter than ``length`` stay
    whole; other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    spans = repeated_strings(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "count")).alias("spans")
    )
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _without_repeats(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

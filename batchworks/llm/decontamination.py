"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

A document is compared with a test item only where they share a rare seed, a run of a few words that
few items hold. An edited copy may have kept none but everyday phrases, so frequent runs count too,
but only where two of them that do not overlap meet in one passage or where one makes up half of the
item. A stock phrase alone starts nothing. Around the seeds the passage is aligned with the item word by
word; edits, swapped words and small gaps lower the score but do not hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import BYTE_VALUES, SPACE, RollingHash, spread, text_chunks, word_bounds

SEED_WORDS = 4
MIN_SCORE = 0.5
# A run of words is rare if it has at most this many places in a block of test items.
RARE_PLACES = 20
# Shared runs looked at together, one for each place in a text and place in an item.
MEETINGS = 1 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
# Test items are compared in blocks of this many bytes of text, each sent to every task.
BLOCK_BYTES = 8 << 20

# Words end at white space and at ASCII punctuation; A-Z count as a-z.
_BREAK = SPACE.copy()
_BREAK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = BYTE_VALUES[97:123]


def _words(data: np.ndarray, starts: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of the first word of each text."""
    begins, ends, first = word_bounds(data, starts, _BREAK)
    return rolling.ranges(_FOLDED[data], begins, ends), first


class _Items:
    """The words of a block of test items and where each run of ``size`` words occurs in them."""

    def __init__(self, texts: list[str], size: int):
        parts = [t.encode() for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
        self.words, self.first = _words(np.frombuffer(b"".join(parts), dtype=np.uint8), starts, RollingHash())
        runs = RollingHash(0xC2B2AE3D27D4EB4F).windows(self.words, size)
        item = np.searchsorted(self.first, np.arange(len(runs)), side="right") - 1
        at = np.flatnonzero(np.arange(len(runs)) + size <= self.first[item + 1])
        order = np.argsort(runs[at], kind="stable")
        self.runs, self.item, self.at = runs[at][order], item[at][order], (at - self.first[item[at]])[order]


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word sequences, and the passage word each one ends at.

    Both arguments have a row per pair, filled up with values that match nothing. All pairs go
    through the table together, a row of the table at a time.
    """
    pairs, width = passages.shape
    place = np.arange(width)
    above = np.zeros((pairs, width + 1), dtype=np.int32)
    best, end = np.zeros(pairs, dtype=np.int32), np.zeros(pairs, dtype=np.int64)
    for k in range(items.shape[1]):
        step = np.where(passages == items[:, k : k + 1], MATCH, MISMATCH)
        row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        # A gap along the row costs the same for each word, so a running maximum finds the best.
        row = np.maximum.accumulate(row - GAP * place, axis=1) + GAP * place
        above = np.concatenate((np.zeros((pairs, 1), np.int32), row.astype(np.int32)), axis=1)
        at = row.argmax(axis=1)
        top = row[np.arange(pairs), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return best, end


def _meetings(items: _Items, hits: np.ndarray, low: np.ndarray, counts: np.ndarray, first: np.ndarray, size: int):
    """Passages of the texts at ``hits`` that share enough with an item: text row, item, first seed, last seed.

    ``low`` and ``counts`` say which of the items' runs equal the run at each hit; seeds are given by
    the word at which the item would begin.
    """
    seed, place, rare = spread(low, counts), np.repeat(hits, counts), np.repeat(counts <= RARE_PLACES, counts)
    row = np.searchsorted(first, place, side="right") - 1
    inside = place + size <= first[row + 1]
    seed, place, rare, row = seed[inside], place[inside], rare[inside], row[inside]
    item, at = items.item[seed], items.at[seed]
    begin = place - at
    if not len(row):
        return row, item, begin, begin
    lengths = np.diff(items.first)
    # Seeds of one item that begin within its length of each other share a passage.
    order = np.lexsort((begin, item, row))
    row, item, begin, place, at, rare = (x[order] for x in (row, item, begin, place, at, rare))
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > begin[:-1] + lengths[item[1:]])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(row)) - 1
    extent = size + np.minimum(*(np.maximum.reduceat(x, heads) - np.minimum.reduceat(x, heads) for x in (place, at)))
    enough = np.logical_or.reduceat(rare, heads) | (extent >= 2 * size) | (2 * extent >= lengths[item[heads]])
    heads, tails = heads[enough], tails[enough]
    return row[heads], item[heads], begin[heads], begin[tails]


def shared_passages(items: _Items, words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Pairs to align: text row, item, first and last place at which the item would begin.

    Texts are gone through in parts with a bounded number of shared runs. Parts overlap by more than
    the longest item, so each copy lies whole in one of them; some passages come twice.
    """
    runs = RollingHash(0xC2B2AE3D27D4EB4F).windows(words, size)
    low, high = np.searchsorted(items.runs, runs), np.searchsorted(items.runs, runs, side="right")
    hits = np.flatnonzero(high > low)
    low, counts = low[hits], (high - low)[hits]
    before = np.concatenate(([0], np.cumsum(counts)))
    reach = 2 * int(np.diff(items.first).max())
    found, done = [(np.zeros(0, dtype=np.int64),) * 4], 0
    while done < len(hits):
        after = max(done + 1, int(np.searchsorted(before, before[done] + MEETINGS, side="right")) - 1)
        end = len(hits) if after == len(hits) else int(np.searchsorted(hits, hits[after] + reach))
        found.append(_meetings(items, hits[done:end], low[done:end], counts[done:end], first, size))
        done = after
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _passages(items: _Items, item_ids: list, size: int, min_score: float, id_type: pa.DataType):
    lengths = np.diff(items.first)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bytes = RollingHash()
        for chunk in text_chunks(batches):
            words, first = _words(chunk.data, chunk.starts, of_bytes)
            row, item, begin, last = shared_passages(items, words, first, size)
            if not len(row):
                continue
            slack = lengths[item] // 4 + 1
            start = np.maximum(begin - slack, first[row])
            stop = np.minimum(last + lengths[item] + slack, first[row + 1])
            scores, ends = np.zeros(len(row)), np.zeros(len(row), dtype=np.int64)
            by_size = np.argsort(stop - start, kind="stable")
            done = 0
            while done < len(row):
                # As many pairs at once as fit in a table row of bounded size.
                widths = (stop - start)[by_size[done:]]
                many = max(1, int(np.searchsorted(widths * np.arange(1, len(widths) + 1), 1 << 20, side="right")))
                part = by_size[done : done + many]
                a = _filled(words, start[part], (stop - start)[part], 0)
                b = _filled(items.words, items.first[item[part]], lengths[item[part]], 1)
                scores[part], ends[part] = align(a, b)
                done += many
            scores /= MATCH * lengths[item]
            near = np.flatnonzero(scores >= min_score)
            # The best passage for each document and item.
            near = near[np.lexsort((-scores[near], item[near], row[near]))]
            keep = np.ones(len(near), dtype=bool)
            keep[1:] = (row[near][1:] != row[near][:-1]) | (item[near][1:] != item[near][:-1])
            near = near[keep]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.rows.column("doc_id").take(pa.array(row[near])),
                    pa.array([item_ids[i] for i in item[near]], id_type),
                    pa.array(scores[near]),
                    pa.array((start + ends - first[row])[near]),
                ],
                names=["doc_id", "item_id", "score", "last_word"],
            )

    return found


def _filled(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray, filler: int) -> np.ndarray:
    table = np.full((len(begins), int(lengths.max())), filler, dtype=np.uint64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = words[spread(begins, lengths)]
    return table


def contaminated(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, min_score: float = MIN_SCORE
) -> DataFrame:
    """Documents that hold a copy of a test item, exact, edited or partly reworded.

    One row per document and item: ``doc_id``, ``item_id``, ``score`` (alignment score as a part
    of the item's score with itself, ``min_score`` to 1) and ``last_word``, the word of the
    document at which the copy ends. Words are compared without punctuation and the case of A-Z.
    A copy is found if it has kept ``seed_words`` words of the item in a row that are rare among the
    items, two such runs of any kind, or one that makes up half of the item.
    Null texts and items shorter than a seed match nothing; equal items are each reported; other
    columns are ignored; an empty table on either side gives an empty result.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.where("text is not null").select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // BLOCK_BYTES)
    result = docs.sparkSession.createDataFrame([], f"doc_id long, item_id {id_type}, score double, last_word long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        known = _Items(rows.column("text").to_pylist(), seed_words)
        if not len(known.runs):
            continue
        ids = rows.column("item_id")
        result = result.union(
            docs.mapInArrow(
                _passages(known, ids.to_pylist(), seed_words, min_score, ids.type),
                f"doc_id long, item_id {id_type}, score double, last_word long",
            )
        )
    return result

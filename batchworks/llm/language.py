"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 entries, derived from its code point. A letter
triple is bound into one vector: the letters' vectors, rotated by their position in the triple
and multiplied entry by entry. A text's profile is the sum (bundle) of the vectors of all its
triples, a language's prototype the bundle over all of its learning texts, and a text is given
the language whose prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import CHUNK_BYTES, code_points, mixed, text_chunks

DIMENSIONS = 1024
UNKNOWN = "und"
_TEXTS_AT_ONCE = 256
_TRIPLES_AT_ONCE = 8192


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each code point; 0 for everything that is not a letter."""
    table = np.zeros(0x110000, dtype=np.uint64)
    table[:0x30000] = [ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x30000))]
    return table


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    entry = np.arange(dimensions, dtype=np.uint64)
    bits = mixed(letters[:, None] * np.uint64(0x9E3779B97F4A7C15) + entry * np.uint64(0xC2B2AE3D27D4EB4F))
    return (bits >> np.uint64(63)).astype(np.float32) * 2 - 1


def _triples(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples, 21 bits a letter, and the text of each. Letter 0 stands for a word's edge."""
    points, first = code_points(data, starts)
    letters = _letters()[points]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0) | (text[1:] != text[:-1])
    letters, text = letters[keep], text[keep]
    if len(letters) < 3:
        # Too short for a triple: the letters alone, framed by edges.
        keys = letters << np.uint64(21)
        return keys[letters != 0], text[letters != 0]
    keys = letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]
    inside = (text[:-2] == text[2:]) & (keys != 0)
    short = np.flatnonzero((np.bincount(text[letters != 0], minlength=len(first) - 1) > 0) & (np.bincount(text[:-2][inside], minlength=len(first) - 1) == 0))
    if len(short):
        lone = np.isin(text, short) & (letters != 0)
        return np.concatenate((keys[inside], letters[lone] << np.uint64(21))), np.concatenate((text[:-2][inside], text[lone]))
    return keys[inside], text[:-2][inside]


def bundles(keys: np.ndarray, group: np.ndarray, groups: int, dimensions: int) -> np.ndarray:
    """The sum of the vectors of the letter triples of each group."""
    result = np.zeros((groups, dimensions), dtype=np.float32)
    kinds, number = np.unique(keys, return_inverse=True)
    mask = np.uint64((1 << 21) - 1)
    for low in range(0, len(kinds), _TRIPLES_AT_ONCE):
        part = kinds[low : low + _TRIPLES_AT_ONCE]
        book = np.ones((len(part), dimensions), dtype=np.float32)
        for place, shift in enumerate((42, 21, 0)):
            letters, which = np.unique(part >> np.uint64(shift) & mask, return_inverse=True)
            book *= np.roll(_letter_vectors(letters, dimensions), place, axis=1)[which]
        here = (number >= low) & (number < low + len(part)) if len(kinds) > len(part) else slice(None)
        counts = np.bincount(group[here] * len(part) + number[here] - low, minlength=groups * len(part))
        result += counts.reshape(groups, len(part)).astype(np.float32) @ book
    return result


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype vector per value of ``lang``, from all rows with a text and a language.

    Tasks bundle their own texts first and send one vector per language. What reaches the driver
    is a vector per distinct language, a number bounded by the languages in use.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for chunk in text_chunks(batches):
            langs = chunk.rows.column("lang").dictionary_encode()
            keys, text = _triples(chunk.data, chunk.starts)
            found = bundles(keys, langs.indices.to_numpy()[text].astype(np.int64), len(langs.dictionary), dimensions)
            for lang, vector in zip(langs.dictionary.to_pylist(), found, strict=True):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                names=["lang", "vector"],
            )

    parts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        bundled, "lang string, vector array<double>"
    )
    entries = parts.select("lang", F.posexplode("vector").alias("entry", "value"))
    summed = entries.groupBy("lang", "entry").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("entry", "value"))).alias("entries")).collect()
    return {row.lang: np.array([e.value for e in row.entries]) for row in rows}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    Null texts and texts without a letter get ``und`` and score 0, as does every text when there
    are no prototypes. Of languages with equal cosines the first in code point order is taken.
    Other columns of ``docs`` are ignored.
    """
    names = sorted(lang for lang, vector in prototypes.items() if np.any(vector))
    matrix = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names], dtype=np.float32)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, max_bytes=CHUNK_BYTES):
            rows = chunk.rows.num_rows
            keys, text = _triples(chunk.data, chunk.starts)
            order = np.argsort(text, kind="stable")
            keys, text = keys[order], text[order]
            langs, scores = [UNKNOWN] * rows, np.zeros(rows)
            for low in range(0, rows if names else 0, _TEXTS_AT_ONCE):
                size = min(_TEXTS_AT_ONCE, rows - low)
                a, b = np.searchsorted(text, (low, low + size))
                profiles = bundles(keys[a:b], text[a:b] - low, size, matrix.shape[1])
                norms = np.linalg.norm(profiles, axis=1)
                cosines = profiles @ matrix.T / np.maximum(norms, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                for i in np.flatnonzero(norms > 0):
                    langs[low + i], scores[low + i] = names[best[i]], min(max(float(cosines[i, best[i]]), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id"), pa.array(langs), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")

"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two short strings are alike if they share letter subsequences; a subsequence that is stretched
over more letters counts less. So an insult with a letter put in or left out, spelt with dots, or
with another ending still resembles the original. Letters put in stretch a word beyond its window, so
landmarks are also looked for in longer windows, with up to two letters in between. The kernel compares letter windows of a text
with a fixed set of landmark strings (the Nyström method): a text is described by its closest
window to each landmark, these values are whitened by the landmarks' own kernel matrix, and a
linear support vector machine separates the classes. Landmarks are the letter windows that set
the toxic learning texts apart most, no two of them alike. Some of them count only where a word begins: an
insult's first letters may well stand in the middle of ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from batchworks.llm.texts import SPACE, Chunk, code_points, spread, text_chunks

WINDOW_LETTERS = 6
DECAY = 0.8
LEARNING_ROWS = 4000
LANDMARKS = 192
NEAREST = 0.55
PUT_IN = 2

_CODES = 32
_WORD_START = np.uint32(1 << (5 * WINDOW_LETTERS))  # set in landmarks that must stand at a word's start
_SPAN = WINDOW_LETTERS + PUT_IN
_STRETCHED_LETTERS = 5  # shorter landmarks turn up with gaps in ordinary words
_PLACES = list(combinations(range(WINDOW_LETTERS), 3))
_WEIGHTS = np.array([DECAY ** (k - i - 2) for i, _, k in _PLACES], dtype=np.float32)


class Model(NamedTuple):
    landmarks: np.ndarray  # letter windows, five bits a letter
    weights: np.ndarray  # of the closeness to each landmark
    offset: float
    slope: float  # turn a decision value into a probability
    shift: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The letters a to z as 1 to 26 in either case, all other letters as 27 to 31, the rest as 0."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x30000):
        if chr(point).isalpha():
            letter = ord(chr(point).lower()[0])
            table[point] = letter - 96 if 97 <= letter <= 122 else 27 + letter % 5
    return table


def _windows(chunk: Chunk, length: int = WINDOW_LETTERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``length`` letters of each word, packed five bits a letter, the text of each, and whether
    it begins a word.

    Characters that are not letters are dropped from a word, and letters that stand alone one
    after the other are read as one word, so ``i.d-i o t`` is not hidden.
    """
    points, first = code_points(chunk.data, chunk.starts)
    letters = _letters()[points]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    space = np.zeros(len(points), dtype=bool)
    low = points < 33
    space[low] = SPACE[points[low]]
    kept = letters > 0
    word = np.cumsum(space) + text
    letters, text, word = letters[kept], text[kept], word[kept]
    if not len(letters):
        return np.zeros(0, dtype=np.uint64), text, text > 0
    new = np.ones(len(letters), dtype=bool)
    new[1:] = word[1:] != word[:-1]
    begins = np.flatnonzero(new)
    single = np.diff(np.append(begins, len(letters))) == 1
    joined = np.zeros(len(begins), dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (text[begins[1:]] == text[begins[:-1]])
    begins = begins[~joined]
    sizes = np.diff(np.append(begins, len(letters)))
    rest = np.repeat(begins + sizes, sizes) - np.arange(len(letters))
    codes = np.zeros(len(letters), dtype=np.uint64)
    padded = np.concatenate((letters, np.zeros(length, np.uint8)))
    for k in range(length):
        codes = codes << np.uint64(5) | np.where(rest > k, padded[k : k + len(letters)], 0).astype(np.uint64)
    whole = rest >= WINDOW_LETTERS
    whole[begins] = sizes >= 3
    start = np.zeros(len(letters), dtype=bool)
    start[begins] = True
    return codes[whole], text[whole], start[whole]


def _subsequences(codes: np.ndarray) -> np.ndarray:
    """The three-letter subsequences of each window, as numbers; 0 where it has too few letters."""
    letters = [(codes >> np.uint32(5 * (WINDOW_LETTERS - 1 - k)) & np.uint32(31)).astype(np.int32) for k in range(WINDOW_LETTERS)]
    found = np.stack([letters[i] * 1024 + letters[j] * 32 + letters[k] for i, j, k in _PLACES], axis=1)
    found[np.stack([letters[k] == 0 for _, _, k in _PLACES], axis=1)] = 0
    return found


def _norms(found: np.ndarray) -> np.ndarray:
    weights = np.where(found > 0, _WEIGHTS, 0)
    total = np.zeros(len(found), dtype=np.float32)
    for a in range(len(_PLACES)):
        total += weights[:, a] * (weights * (found == found[:, a : a + 1])).sum(axis=1)
    return np.sqrt(np.maximum(total, 1e-9))


def kernel(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised subsequence kernel, 0 to 1, between windows and landmarks."""
    found, table = _subsequences(codes), _landmark_table(landmarks.tobytes())
    result = np.zeros((len(codes), len(landmarks)), dtype=np.float32)
    for place, weight in enumerate(_WEIGHTS):
        result += weight * table[found[:, place]]
    return result / _norms(found)[:, None]


@lru_cache(maxsize=4)
def _landmark_table(landmarks: bytes) -> np.ndarray:
    """The weight of every subsequence in every landmark, each landmark at length one."""
    found = _subsequences(np.frombuffer(landmarks, dtype=np.uint32))
    table = np.zeros((_CODES**3, len(found)), dtype=np.float32)
    for place, weight in enumerate(_WEIGHTS):
        np.add.at(table, (found[:, place], np.arange(len(found))), weight)
    table[0] = 0
    return table / _norms(found)


@lru_cache(maxsize=4)
def _upper_bounds(landmarks: bytes) -> np.ndarray:
    return _landmark_table(landmarks).max(axis=1)


def stretched(spans: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a landmark stands whole in a long window, from its first letter on, with one or two
    letters put in: the window, the landmark, and ``DECAY`` for each letter put in."""
    letters = [(spans >> np.uint64(5 * (_SPAN - 1 - k)) & np.uint64(31)).astype(np.int32) for k in range(_SPAN)]
    marks = np.stack([landmarks >> np.uint32(5 * (WINDOW_LETTERS - 1 - k)) & np.uint32(31) for k in range(WINDOW_LETTERS)], axis=1)
    sizes = (marks > 0).sum(axis=1)
    # Landmarks by their first three letters.
    begins = ((landmarks & ~_WORD_START) >> np.uint32(5 * (WINDOW_LETTERS - 3))).astype(np.int64)
    order = np.argsort(begins, kind="stable")
    order = order[sizes[order] >= _STRETCHED_LETTERS]
    bounds = np.searchsorted(begins[order], np.arange(_CODES**3 + 1))
    many = np.diff(bounds)
    found = []
    for j, k in combinations(range(1, 3 + PUT_IN), 2):
        start = letters[0] << 10 | letters[j] << 5 | letters[k]
        window = np.flatnonzero(many[start] > 0)
        start = start[window]
        mark, window = order[spread(bounds[start], many[start])], np.repeat(window, many[start])
        matched, end = np.full(len(mark), 3), np.full(len(mark), k)
        for place in range(k + 1, _SPAN):
            wanted = marks[mark, np.minimum(matched, WINDOW_LETTERS - 1)]
            hit = (matched < sizes[mark]) & (letters[place][window] == wanted)
            matched[hit] += 1
            end[hit] = place
        extra = end + 1 - sizes[mark]
        whole = (matched == sizes[mark]) & (extra > 0) & (extra <= PUT_IN)
        found.append((window[whole], mark[whole], np.float32(DECAY) ** extra[whole].astype(np.float32)))
    window, mark, value = map(np.concatenate, zip(*found, strict=True))
    return window, mark, value


def closeness(chunk: Chunk, landmarks: np.ndarray) -> np.ndarray:
    """For each text and landmark, the kernel value of the text's closest window.

    Values below ``NEAREST`` count as 0, unless the landmark is there with letters put in. That lets
    most windows be passed over by an upper bound that needs no landmark of its own.
    """
    result = np.zeros((chunk.rows.num_rows, len(landmarks)), dtype=np.float32)
    spans, text, start = _windows(chunk, _SPAN)
    if not len(spans) or not len(landmarks):
        return result
    anywhere = landmarks & _WORD_START == 0
    window, mark, value = stretched(spans, landmarks)
    allowed = anywhere[mark] | start[window]
    np.maximum.at(result, (text[window[allowed]], mark[allowed]), value[allowed])
    codes = (spans >> np.uint64(5 * PUT_IN)).astype(np.uint32) | np.where(start, _WORD_START, np.uint32(0))
    bounds = _upper_bounds(landmarks.tobytes())
    letters = [(codes >> np.uint32(5 * (WINDOW_LETTERS - 1 - k)) & np.uint32(31)).astype(np.int32) for k in range(WINDOW_LETTERS)]
    most, least = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
    for (i, j, k), weight in zip(_PLACES, _WEIGHTS, strict=True):
        most += weight * bounds[letters[i] * 1024 + letters[j] * 32 + letters[k]]
        least += np.float32(weight * weight) * (letters[k] > 0)
    near = np.flatnonzero(most >= NEAREST * np.sqrt(least) - 1e-4)
    kinds, which = np.unique(codes[near], return_inverse=True)
    values = kernel(kinds, landmarks)
    values[(values < NEAREST) | ~(anywhere | (kinds & _WORD_START > 0)[:, None])] = 0
    useful = values.max(axis=1, initial=0)[which] > 0
    np.maximum.at(result, text[near[useful]], values[which[useful]])
    return result


def _choose_landmarks(learning: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """The letter windows that occur in far more toxic than clean learning texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codes, text, start = _windows(chunk)
            codes = np.concatenate((codes, codes[start] | np.uint64(_WORD_START)))
            text = np.concatenate((text, text[start]))
            pairs = np.unique(codes.astype(np.uint64) << np.uint64(32) | text.astype(np.uint64))
            marked = chunk.rows.column("toxic").to_numpy(zero_copy_only=False)[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)]
            kinds, which = np.unique(pairs >> np.uint64(32), return_inverse=True)
            hits, all_ = np.bincount(which, marked, len(kinds)), np.bincount(which, minlength=len(kinds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds.astype(np.int64)), pa.array(hits.astype(np.int64)), pa.array((all_ - hits).astype(np.int64))],
                names=["code", "toxic", "clean"],
            )

    counts = learning.mapInArrow(counted, "code long, toxic long, clean long")
    counts = counts.groupBy("code").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t >= 2")
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    excess = (F.col("t") / toxic - F.col("c") / max(clean, 1)) / F.sqrt(share * (1 - share) + 1e-6)
    best = counts.where(excess > 0).orderBy(excess.desc(), "code").limit(40 * LANDMARKS).collect()
    codes = np.array([row.code for row in best], dtype=np.uint32)
    chosen, unlike = [], np.ones(len(codes), dtype=bool)
    while unlike.any() and len(chosen) < LANDMARKS:
        chosen.append(int(unlike.argmax()))
        unlike &= kernel(codes, codes[chosen[-1:]])[:, 0] < 0.8
    return codes[chosen]


def _separate(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton's method."""
    x, y = np.hstack((features, np.ones((len(features), 1)))), np.where(labels, 1.0, -1.0)
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w, cost = np.zeros(x.shape[1]), 1.0 / np.where(labels, max(labels.sum(), 1), max((~labels).sum(), 1)) * len(labels) / 2
    for _ in range(50):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def _probabilities(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the decision values (Platt scaling)."""
    target = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    x, w = np.stack((values, np.ones(len(values))), axis=1), np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        w = w - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Model:
    """Fit the classifier on ``docs`` joined with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``rows`` labelled documents are learnt from, half of them of each class, chosen by a
    hash of their ids: the fit needs a bounded sample, whatever the size of the corpus. Without
    toxic examples the model gives every text the score 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("toxic").orderBy(*order).limit(rows // 2).union(
        known.where("not toxic").orderBy(*order).limit(rows // 2)
    )
    # The sample holds at most `rows` ids, so it can be sent to every task.
    learning = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    landmarks = _choose_landmarks(learning, toxic, clean) if toxic else np.zeros(0, dtype=np.uint32)
    if not len(landmarks):
        return Model(landmarks, np.zeros(0), 0.0, 1.0, -30.0)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = closeness(chunk, landmarks)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("toxic"), pa.array(found.tolist(), pa.list_(pa.float32()))], names=["toxic", "near"]
            )

    rows_ = learning.mapInArrow(described, "toxic boolean, near array<float>").collect()
    marked = np.array([r.toxic for r in rows_])
    features = np.array([r.near for r in rows_])
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-2))) @ vectors.T
    weights, offset = _separate(features @ whiten, marked)
    slope, shift = _probabilities(features @ whiten @ weights + offset, marked)
    return Model(landmarks, whiten @ weights, offset, slope, shift)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to every row of ``docs``: how likely its whole ``text`` is toxic, 0 to 1.

    Null and empty texts are scored like a text without any insult. A column of ``docs`` named
    ``score`` is replaced; an empty table gives an empty result.
    """
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            values = closeness(chunk, model.landmarks) @ model.weights + model.offset
            result = 1 / (1 + np.exp(-np.clip(model.slope * values + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*chunk.rows.columns, pa.array(result.astype(np.float64))], names=[*chunk.rows.schema.names, "score"]
            )

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField("score", DoubleType())]))

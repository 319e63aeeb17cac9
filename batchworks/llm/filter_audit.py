"""How quality filters interact: what each one removes, alone and after others, in every order.

A document is reduced to the set of filters that it fails, one cell of 2**k for k filters, and Spark
counts the cells of every part of the corpus. What any order of the filters does follows from how many
documents survive each subset of them. The subsets are walked in Gray-code order, which switches one
filter at a time: every cell keeps a counter of the active filters that it fails, and the running number
of survivors changes only by the cells whose counter leaves or reaches zero. The 2**k states are stored,
and a step of an order is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import Chunk, add_columns
from batchworks.sources.storage import new_folder

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no code point


def text_failures(docs: DataFrame) -> DataFrame:
    """Add to every row of ``docs`` whether its whole ``text`` is ``too_short``, ``repetitive`` (few
    different words), ``shouting`` (many capitals A-Z) or holds ``markup``.

    Null texts count as empty; an empty text is too short and fails nothing else. Columns of ``docs``
    with such names are replaced.
    """

    def checked(chunk: Chunk) -> list[pa.Array]:
        failures = []
        for text in pc.fill_null(chunk.rows.column("text").cast(pa.large_binary()), b"").to_pylist():
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            failures.append(
                (
                    len(words) < LEAST_WORDS,
                    100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
                    100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, _CONTINUED)),
                    len(text.translate(None, MARKUP)) < len(text),
                )
            )
        return [pa.array(column, pa.bool_()) for column in zip(*failures, strict=True)]

    return add_columns(docs, "too_short boolean, repetitive boolean, shouting boolean, markup boolean", checked)


def with_copies(docs: DataFrame) -> DataFrame:
    """Add ``copied``: whether a row with a smaller ``doc_id`` has the same ``digest``.

    The rows are matched with the first of their kind by digest and id, not by digest alone, so that a text
    with very many copies is spread over all tasks. Rows without an id come last; rows that share the
    smallest id of a text are no copies of each other.
    """
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select(F.col("digest").alias("_digest"), "first", F.lit(False).alias("_copied"))
    same = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return docs.join(firsts, same, "left").select(
        *[c for c in docs.columns if c != "copied"], F.coalesce("_copied", F.lit(True)).alias("copied")
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` after each subset of the filters.

    Row m of ``cells`` counts the documents that fail exactly the filters whose bits are set in m, in one
    or more columns; row s of the result sums the cells that share no bit with s.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), dtype=np.int64)
    running, active = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = running
    for i in range(1, len(cells)):
        switched = i & -i  # the one bit in which neighbouring Gray codes differ
        fails = masks & switched > 0
        if active & switched:
            failing[fails] -= 1
            running = running + cells[fails & (failing == 0)].sum(axis=0)
        else:
            running = running - cells[fails & (failing == 0)].sum(axis=0)
            failing[fails] += 1
        active ^= switched
        states[active] = running
    return states


_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def filter_orders(documents: DataFrame, filters: dict[str, str]) -> DataFrame:
    """What every filter removes at each step of every order of the filters.

    ``documents`` has ``part``, boolean columns ``good`` and ``toxic``, and one boolean column per filter that
    tells failures; ``filters`` gives each of these a letter. There are k! orders and 2**k cells for k filters, so
    it is meant for a handful of them; nothing else depends on k, and only cells are grouped.

    Returns per ``part`` (null becomes the empty string), ``filter_order`` (the letters, applied left to right) and
    ``step`` (from 1): documents ``kept`` after the step and ``removed`` by it, those that fail its filter but
    were removed before (``redundant``), those that fail it alone (``unique_fails``), how many of the removed
    ones are ``good`` and ``toxic``, and ``shapley``, the removals of this filter summed over all orders. An
    empty table gives an empty result.
    """
    letters = list(filters)
    bits = [F.when(F.col(filters[letter]), 1 << i).otherwise(0) for i, letter in enumerate(letters)]
    cells = documents.groupBy(F.coalesce("part", F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("cell")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def orders(table: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(letters), 3), dtype=np.int64)
        measures = [table.column(c).to_numpy() for c in ("documents", "good", "toxic")]
        counts[table.column("cell").to_numpy()] = np.stack(measures, axis=1)
        states, masks = survivors(counts), np.arange(len(counts))
        failing = [int(counts[masks >> i & 1 > 0, 0].sum()) for i in range(len(letters))]
        rows, shapley = [], [0] * len(letters)
        for order in permutations(range(len(letters))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed, good, toxic = (states[before] - states[after]).tolist()
                shapley[i] += removed
                name = "".join(letters[j] for j in order)
                rows.append((i, name, step, int(states[after, 0]), removed, int(counts[1 << i, 0]), good, toxic))
                before = after
        part = table.column("part")[0].as_py()
        names = [field.split()[0] for field in _STEPS.split(", ")]
        full = [
            (part, name, step, kept, removed, failing[i] - removed, alone, good, toxic, shapley[i])
            for i, name, step, kept, removed, alone, good, toxic in rows
        ]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*full), types, strict=True)], names=names)

    return cells.groupBy("part").applyInArrow(orders, _STEPS)


FILTERS = {"A": "too_short", "B": "repetitive", "C": "shouting", "D": "markup", "E": "copied"}


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit the filters of ``FILTERS`` over ``docs``, for each value of its column ``part``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks good and toxic documents with 1; those without a
    label count as neither. Copies are told over the whole table, whatever part they are in.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    checks = [name for name in FILTERS.values() if name != "copied"]
    folder = new_folder(docs.sparkSession, "filter-audit")
    # A few bytes per document instead of its text; both the firsts and the rows are taken from these.
    checked = text_failures(docs.select("doc_id", F.col(part).alias("part"), "text"))
    checked.select("doc_id", "part", *checks, digest).write.parquet(folder)
    judged = with_copies(docs.sparkSession.read.parquet(folder))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_orders(judged.join(marks, "doc_id", "left"), FILTERS)

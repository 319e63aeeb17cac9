"""Pairs of titles made of nearly the same words: an exact set-similarity join.

Two word sets with similarity t or more share so many words that they also share a group of words
among the rarest of each. Every set writes such groups, once for each size that a similar set
can have, and only sets that meet in a group are compared. For titles of usual length a group is all that a pair must
have in common, so nearly every pair that meets is similar; a word found in a tenth of all titles
joins nothing by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, floor

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from batchworks.functions.text import WORD_SEPARATORS, normalize_token, tokenize
from batchworks.sources.storage import new_folder

FREQUENT_WORDS = 10_000
_MOST_GROUPS = 64  # of one set and one size of its partner


def word_sets(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(words, titles): every distinct set of counted words, in byte order, and the titles that have it.

    The stop list is sent along as one array; such lists are short.
    """
    stops = stop_words.where("word is not null").agg(F.collect_set("word")).scalar()
    words = F.transform(tokenize(F.col("title"), WORD_SEPARATORS), normalize_token)
    sets = titles.where("title is not null").select(F.sort_array(F.array_except(words, stops)).alias("words"))
    return sets.where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("titles"))


@lru_cache(maxsize=1 << 16)
def shared_words(size: int, other: int, percent: int) -> int:
    """How many words sets of these sizes must share, or 0 if they can not be similar.

    s shared words of a + b - s in all are ``percent`` if s * (100 + percent) >= percent * (a + b).
    """
    least = -(-percent * (size + other) // (100 + percent))
    return least if least <= min(size, other) - (size == other) else 0


@lru_cache(maxsize=1 << 16)
def group_size(size: int, other: int, percent: int) -> int:
    """How many words a group has: all that must be shared, or fewer if that made too many groups."""
    least, longer = shared_words(size, other, percent), max(size, other)
    wanted = least
    while wanted > 1 and comb(longer - least + wanted, wanted) > _MOST_GROUPS:
        wanted -= 1
    return wanted


def word_groups(words: list[str], percent: int) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """(shorter size, longer size, words) for every group of a set whose words come rarest first.

    If two sets share s words, then the first len - s + g words of each share g of them.
    """
    size = len(words)
    for other in range(max(1, ceil(size * percent / 100)), floor(size * 100 / percent) + 1):
        least = shared_words(size, other, percent)
        if least:
            wanted = group_size(size, other, percent)
            for group in combinations(words[: size - least + wanted], wanted):
                yield min(size, other), max(size, other), group


def _saved(rows: DataFrame, label: str) -> DataFrame:
    folder = new_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def similar_word_sets(sets: DataFrame, percent: int = 75) -> DataFrame:
    """Pairs of different word sets that share at least ``percent`` (1 to 100) of the words in either.

    ``sets`` has ``words`` (distinct, in byte order) and ``titles``. Returns ``words_a``, ``words_b`` (joined by
    spaces, the smaller text first), ``titles_a``, ``titles_b`` and ``similarity``.

    Hardly any group is shared. So the sets are saved with a number each, only these numbers are gathered by
    group, and words are fetched for the pairs that met.
    """
    sets = _saved(sets.select("words", "titles", F.monotonically_increasing_id().alias("id")), "title-words")
    words = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    # Any order of the words gives the same pairs; putting the most frequent ones last keeps groups small.
    # Their number is bounded, so the list can be sent to every task.
    frequent = words.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    place = {row.word: i for i, row in enumerate(reversed(frequent))}

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part, keys, longer, origin = batch.slice(row, 256), [], [], []
                for i, found in enumerate(part.column("words").to_pylist()):
                    found.sort(key=lambda word: (place.get(word, -1), word))
                    for low, high, group in word_groups(found, percent):
                        text = "\n".join((str(low), str(high), *sorted(group)))
                        digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
                        keys.append(int.from_bytes(digest, signed=True))
                        longer.append(None if low == high else len(found) == high)
                        origin.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(longer, pa.bool_()), part.column("id").take(pa.array(origin, pa.int64()))],
                    names=["key", "longer", "id"],
                )

    groups = sets.select("words", "id").mapInArrow(grouped, "key long, longer boolean, id long")
    # The key holds both sizes: shorter sets meet longer ones, and sets of one size meet each other.
    in_group = Window.partitionBy("key")
    shorter, others = F.count_if(~F.col("longer")).over(in_group), F.count("*").over(in_group)
    partners = F.when(F.col("longer").isNull(), others - 1).when(F.col("longer"), shorter).otherwise(others - shorter)
    groups = _saved(groups.withColumn("partners", partners).where("partners > 0").drop("partners"), "title-groups")
    one = groups.where("longer is null or not longer").select("key", "longer", F.col("id").alias("id_a"))
    other = groups.where("longer is null or longer").select("key", F.col("id").alias("id_b"))
    meet = one.join(other, "key").where("longer is not null or id_a < id_b").select("id_a", "id_b").distinct()
    for side in "ab":
        meet = meet.join(sets.select(F.col("id").alias(f"id_{side}"), F.struct("words", "titles").alias(side)), f"id_{side}")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    compared = meet.select("a", "b", shared.alias("shared")).withColumn(
        "all", F.size("a.words") + F.size("b.words") - F.col("shared")
    )
    text = {side: F.array_join(f"{side}.words", " ") for side in "ab"}
    named = compared.where(F.col("shared") * 100 >= F.col("all") * percent).select(
        *[F.struct(text[side].alias("words"), F.col(f"{side}.titles").alias("titles")).alias(side) for side in "ab"],
        (F.col("shared") / F.col("all")).alias("similarity"),
    )
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return named.select(
        first["words"].alias("words_a"), second["words"].alias("words_b"),
        first["titles"].alias("titles_a"), second["titles"].alias("titles_b"), "similarity",
    )

"""Near-duplicate documents by SimHash fingerprints, searched with vantage points.

Fingerprints that differ in at most ``max_bits`` bits are linked, exactly. The search space is
partitioned in two steps, so that no task ever compares all fingerprints:

* Two linked fingerprints agree on all but ``max_bits`` of any ``blocks`` groups of bits. For
  each choice of agreeing groups, fingerprints that share those bits form a shard.
* Within a shard, fingerprints fall into rings by their Hamming distance from a vantage point. By
  the triangle inequality, the distances of linked fingerprints from it differ by ``max_bits`` at
  most, so a ring is compared with itself and with the near edge of the next one.

Large rings are searched with a vantage-point tree: split at the median distance from one of their
own members, with the edge that reaches across the boundary on both sides. Plain vantage-point
trees over all 64 bits prune next to nothing here, because distances between unrelated
fingerprints crowd around 32; the bit groups give the pruning that makes the search scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from batchworks.operators.components import connected_components
from batchworks.llm.windows import runs_where
from batchworks.sources.storage import new_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
VANTAGE = 0x6A09E667F3BCC908
_SHARD_SIZE = 4096
_LEAF = 1024
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half of its shingles' hashes.

    A-Z are lower-cased; words are separated by white space; a text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    begins, ends = begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for low in range(0, len(begins), _HASHES_AT_ONCE):
        part = slice(low, low + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[part], ends[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


class _Forest:
    """Which of some numbered members are linked, directly or by way of others."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while True:
                above = self.root[self.root]
                if np.array_equal(above, self.root):
                    break
                self.root = above


def _compare_all(prints: np.ndarray, members: np.ndarray, max_bits: int, forest: _Forest) -> None:
    step = max(1, (1 << 20) // len(members))
    for low in range(0, len(members), step):
        rows = members[low : low + step]
        a, b = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[members][None, low:]) <= max_bits)
        forest.link(rows[a], members[low + b])


def link_near(prints: np.ndarray, members: np.ndarray, max_bits: int, forest: _Forest) -> None:
    """Link the members whose fingerprints differ in at most ``max_bits`` bits, with a
    vantage-point tree."""
    waiting = [members]
    while waiting:
        members = waiting.pop()
        if len(members) > _LEAF:
            distance = np.bitwise_count(prints[members] ^ prints[members[0]])
            middle = int(np.median(distance))
            inner, outer = distance <= middle + max_bits, distance > middle
            if inner.sum() < 0.9 * len(members):
                waiting += [members[inner], members[outer]]
                continue
        if len(members) > 1:
            _compare_all(prints, members, max_bits, forest)


def _links(max_bits: int):
    def found(table: pa.Table) -> pa.Table:
        shard, ring = table.column("shard").to_numpy(), table.column("ring").to_numpy()
        key = table.column("key").to_numpy()
        prints, which = np.unique(table.column("fingerprint").to_numpy(), return_inverse=True)
        prints = prints.view(np.uint64)
        doc = np.empty(len(prints), dtype=np.int64)
        doc[which] = table.column("doc_id").to_numpy()
        order = np.lexsort((ring, key, shard))
        shard, ring, key, which = shard[order], ring[order], key[order], which[order]
        breaks = np.ones(len(order), dtype=bool)
        breaks[1:] = (shard[1:] != shard[:-1]) | (ring[1:] != ring[:-1]) | (key[1:] != key[:-1])
        begins, sizes = runs_where(breaks)
        forest = _Forest(len(prints))
        # Small rings all at once: each member with the next one, the next but one, and so on.
        after = np.repeat(begins + sizes, sizes) - np.arange(len(which)) - 1
        after[np.repeat(sizes > 64, sizes)] = 0
        left, step = np.flatnonzero(after), 1
        while len(left):
            near = np.bitwise_count(prints[which[left]] ^ prints[which[left + step]]) <= max_bits
            forest.link(which[left[near]], which[left[near] + step])
            step += 1
            left = left[after[left] >= step]
        for i in np.flatnonzero(sizes > 64):
            link_near(prints, which[begins[i] : begins[i] + sizes[i]], max_bits, forest)
        linked = np.flatnonzero(forest.root != np.arange(len(prints)))
        return pa.table({"a": doc[linked], "b": doc[forest.root[linked]]})

    return found


def _masks(max_bits: int, distinct: int) -> list[int]:
    """Bit masks, one of which covers only equal bits of any two linked fingerprints.

    With more fingerprints, masks cover more bits, so that shards keep their size.
    """
    blocks = max_bits + 1
    while blocks < 16 and distinct > _SHARD_SIZE << (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between documents with near fingerprints, enough of them to connect all that belong
    together. ``prints`` has distinct ``fingerprint`` values, each with a ``doc_id``."""
    spark = prints.sparkSession
    masks = _masks(max_bits, prints.count())
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = F.array(
        *[F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)]
    )
    width = 2 * max_bits
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(VANTAGE))))
    ring = F.floor(F.col("distance") / max(width, 1)).cast("int")
    rings = F.when(F.col("distance") % max(width, 1) < max_bits, F.array(ring, ring - 1)).otherwise(F.array(ring))
    members = (
        prints.withColumn("distance", distance)
        .select("doc_id", "fingerprint", F.explode(rings).alias("ring"), shards.alias("shards"))
        .select("doc_id", "fingerprint", "ring", F.inline("shards"))
        .withColumn("bucket", F.pmod(F.xxhash64("shard", "key", "ring"), F.lit(buckets)))
    )
    return members.groupBy("bucket").applyInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns per document ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included. Documents with equal fingerprints are linked;
    null and empty texts have fingerprint 0. Rows with a null ``doc_id`` are left out and other
    columns ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "fingerprints")
    fingerprints(docs.where("doc_id is not null"), shingle_words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Equal and near-equal documents, and the components that links form."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from batchworks.operators.components import connected_components
from batchworks.llm.recipes import chunk_id, clashing_chunks, group_equal_texts
from batchworks.llm.simhash import _Forest, _masks, fingerprint, link_near, near_duplicates, near_links
from tests.llm.rows import alike_texts, doc_table, random_docs, with_clashing_columns


def components_by_hand(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(5)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, n) for n in range(20, 60)] + [(1, 1), (1, 2), (2, 1), (3, None), (None, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert found == components_by_hand({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def bits_by_hand(text, size=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))))
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(9)
    docs = random_docs(9, 60)
    base = " ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(300)).split()
    for i in range(30):
        edited = list(base)
        edited[rng.randrange(300)] = "changed"
        docs.append((5 * 10**9 + i, " ".join(edited)))
    prints = {doc: bits_by_hand((text or "").encode()) for doc, text in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components_by_hand(prints, links)
    table = with_clashing_columns(doc_table(spark, docs), "fingerprint", "component_id", "node")
    found = near_duplicates(table).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert near_duplicates(table.where("false")).count() == 0


def test_links_cross_rings_and_bit_groups(spark):
    rng = np.random.default_rng(2)
    rows, doc = [], 0
    for value in rng.integers(0, 2**63, 200, dtype=np.uint64):
        flipped = int(value)
        for bit in rng.choice(64, 4, replace=False):
            flipped ^= 1 << int(bit)
        far = flipped ^ (2**63 | 2**31)
        for v in {int(value), flipped, far}:
            rows.append((doc, v - 2**64 if v >> 63 else v))
            doc += 1
    values = {d: v % 2**64 for d, v in rows}
    links = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= 4]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    found = [tuple(r) for r in near_links(prints).collect()]
    assert components_by_hand(values, found) == components_by_hand(values, links)


@pytest.mark.parametrize("distinct", [10, 10**8, 10**12])
def test_some_mask_covers_only_equal_bits(distinct):
    masks, rng = _masks(4, distinct), random.Random(1)
    for _ in range(200):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & changed for mask in masks)


def test_vantage_tree_links_like_brute_force():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 12, 5000)] ^ np.left_shift(np.uint64(1), rng.integers(0, 64, 5000).astype(np.uint64)) ^ np.left_shift(np.uint64(1), rng.integers(0, 64, 5000).astype(np.uint64)))
    forest = _Forest(len(prints))
    link_near(prints, np.arange(len(prints)), 4, forest)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    whole = _Forest(len(prints))
    whole.link(*np.nonzero(near))
    assert np.array_equal(forest.root, whole.root)


def test_fingerprint_of_few_words_and_long_texts():
    assert fingerprint(b"") == fingerprint(b" \t\n") == 0
    assert fingerprint(b"One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b"word " * 100_000) == xxhash.xxh64_intdigest(b"word word word word", 42)


def test_equal_documents_match_brute_force(spark):
    docs = random_docs(10, 80) + [(10**10, "a" * 50_000), (10**10 + 1, "a" * 50_000), (10**10 + 2, "a" * 49_999)]
    texts = {doc: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc, text in docs}
    groups = {}
    for doc, text in texts.items():
        groups.setdefault(text, []).append(doc)
    table = with_clashing_columns(doc_table(spark, docs), "recipe", "keep_id", "text_sha256")
    found = group_equal_texts(table, cut_bits=4).collect()
    assert len(found) == len(docs)
    for row in found:
        group = groups[texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert group_equal_texts(table.where("false")).count() == 0


def test_texts_made_to_hash_alike_are_no_copies(spark):
    first, second = alike_texts()
    found = group_equal_texts(doc_table(spark, [(1, first), (2, second), (3, first)])).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 1}


def test_chunks_that_share_an_identifier_are_named_anew(spark):
    texts, named = [], {}
    while len(texts) < 2:  # two texts with the same one-byte identifier
        text = f"text {len(named)}"
        texts = sorted({text, named.setdefault(chunk_id(text.encode(), 0, 1), text)})
        named[text.encode()] = text
    docs = doc_table(spark, [(1, texts[0]), (2, texts[1]), (3, texts[0])])
    assert not clashing_chunks(docs, id_bytes=1).isEmpty() and clashing_chunks(docs).isEmpty()
    found = group_equal_texts(docs, id_bytes=1).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 1}

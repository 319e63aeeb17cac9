"""Repeated word windows, byte strings and lines, compared with brute-force versions."""

from collections import Counter

import numpy as np
import pytest

from batchworks.llm.lines import remove_repeated_lines
from batchworks.llm.substrings import equal_strings, remove_repeated_strings
from batchworks.llm.windows import remove_repeated_passages
from tests.llm.rows import alike_texts, doc_table, random_docs, with_clashing_columns


def covered(docs, units, length):
    """Per document: its units, and which of them a window of an earlier document covers."""
    first = {}
    for doc, text in docs:
        seq = units(text)
        for i in range(len(seq) - length + 1):
            key = tuple(seq[i : i + length])
            first[key] = min(first.get(key, doc), doc)
    result = {}
    for doc, text in docs:
        seq = units(text)
        gone = [False] * len(seq)
        for i in range(len(seq) - length + 1):
            if first[tuple(seq[i : i + length])] < doc:
                gone[i : i + length] = [True] * length
        result[doc] = seq, gone
    return result


@pytest.mark.parametrize("seed, length", [(1, 5), (2, 10), (3, 1)])
def test_passages_match_brute_force(spark, seed, length):
    docs = random_docs(seed)
    expected = covered(docs, lambda t: (t or "").encode().split(), length)
    table = with_clashing_columns(doc_table(spark, docs), "spans", "begin", "bucket", "n_words")
    found = remove_repeated_passages(table, length).collect()
    assert len(found) == len(docs)
    for row in found:
        words, gone = expected[row.doc_id]
        kept = [w for w, g in zip(words, gone) if not g]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), sum(gone), b" ".join(kept).decode())


@pytest.mark.parametrize("seed, length", [(4, 9), (5, 25), (6, 50)])
def test_strings_match_brute_force(spark, seed, length):
    docs = random_docs(seed)
    expected = covered(docs, lambda t: (t or "").encode(), length)
    table = with_clashing_columns(doc_table(spark, docs), "spans", "shared", "bucket")
    found = remove_repeated_strings(table, length).collect()
    assert len(found) == len(docs)
    for row in found:
        text, gone = expected[row.doc_id]
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(gone), spans, kept)


def test_repeats_within_a_document_stay(spark):
    docs = doc_table(spark, [(1, "one two three " * 40), (2, "another text")])
    assert remove_repeated_passages(docs, 5).agg({"n_removed": "sum"}).first()[0] == 0
    assert remove_repeated_strings(docs, 20).agg({"n_removed": "sum"}).first()[0] == 0


def test_long_text_is_cut_whole(spark):
    words = " ".join(str(i) for i in range(400_000))
    docs = doc_table(spark, [(1, words), (2, "new start " + words)])
    kept = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert kept[2].n_removed == 400_000 and kept[2].kept_text == "new start"
    kept = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    assert bytes(kept[2].kept) == b"new start "


def test_suffix_buckets_are_told_apart_by_late_bytes():
    data = np.frombuffer(b"aaaaaaaaaaaaX" + b"aaaaaaaaaaaaY" + b"aaaaaaaaaaaaX", dtype=np.uint8)
    assert equal_strings(data, np.array([0, 13, 26]), np.array([5, 3, 4]), 13).tolist() == [4, 3, 4]


@pytest.mark.parametrize("length", [1, 7, 8, 9, 16, 21, 32, 50])
def test_refined_buckets_match_a_plain_search(length):
    rng = np.random.default_rng(length)
    blocks = [rng.choice(np.frombuffer(b"ab", np.uint8), length) for _ in range(4)]
    data, begins, doc = [], [], []
    for _ in range(60):  # pieces of few repeated blocks, so that many strings differ late or not at all
        piece = np.concatenate([blocks[i] for i in rng.integers(0, 4, 3)])
        begins += range(sum(map(len, data)), sum(map(len, data)) + int(rng.integers(1, 2 * length + 2)))
        doc += [int(rng.integers(1, 9))] * (len(begins) - len(doc))
        data.append(piece)
    whole = np.concatenate(data)
    strings = [whole[b : b + length].tobytes() for b in begins]
    least = {s: min(d for t, d in zip(strings, doc) if t == s) for s in set(strings)}
    assert equal_strings(whole, np.array(begins), np.array(doc), length).tolist() == [least[s] for s in strings]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, remove_repeated_lines])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(doc_table(spark, [(1, "x")]).where("false")).count() == 0


def lines_by_hand(docs, size=3):
    windows, spans = {}, {}  # of each window: document, first and last line of its first place
    for doc, text in sorted((d, t) for d, t in docs if t is not None):
        filled = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        for k in range(len(filled) - size + 1):
            part = filled[k : k + size]
            first, last = part[0][0], part[-1][0]
            origin = windows.setdefault(tuple(line for _, line in part), (doc, first, last))
            if origin != (doc, first, last):
                # What belongs to the first place as well stays.
                spans.setdefault(doc, set()).update(
                    i for i in range(first, last + 1) if origin[0] != doc or i > origin[2]
                )
    return {
        doc: text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in spans.get(doc, ()))
        for doc, text in docs
    }


def test_lines_match_brute_force(spark):
    docs = random_docs(8, 80) + [(10**10 + i, "x\n\n y \nz\nown " + str(i)) for i in range(5)]
    expected = lines_by_hand(docs)
    table = with_clashing_columns(doc_table(spark, docs), "spans", "first", "row", "n_lines", "h1")
    found = remove_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "spans", "first", "row", "h1", "n_lines", "n_removed"]
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(d for d, _ in docs)
    for row in rows:
        assert row.text == expected[row.doc_id], row.doc_id
        assert row.spans == row["first"] == row["row"] == "own"


def test_first_lines_stay_and_later_ones_go(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "new\na\nb\nc\nend"), (3, "a\nb"), (4, "p\nq\nr\np\nq\nr"), (5, "f {\n}\n}\n}\n}\nend"), (6, "}\n}\n}\n}\n}")]
    rows = {r.doc_id: r for r in remove_repeated_lines(doc_table(spark, docs)).collect()}
    assert [rows[i].text for i in range(1, 7)] == ["a\nb\nc\nd", "new\nend", "a\nb", "p\nq\nr", "f {\n}\n}\n}\nend", ""]
    assert [rows[i].n_removed for i in range(1, 7)] == [0, 3, 0, 3, 1, 5]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, remove_repeated_lines])
def test_rows_that_share_an_id_are_all_returned(spark, operator):
    text = "\n".join(f"line {i} of a text" for i in range(40))
    docs = doc_table(spark, [(1, text), (2, "short"), (2, "own start\n" + text), (2, "short"), (None, text)])
    assert operator(docs.where("doc_id is not null")).count() == 4


@pytest.mark.parametrize("operator, kept", [(remove_repeated_passages, "kept_text"), (remove_repeated_strings, "kept")])
def test_a_row_that_occurs_twice_keeps_its_text(spark, operator, kept):
    text = " ".join(f"word{i}" for i in range(80))
    docs = doc_table(spark, [(1, text), (1, text), (2, text), (3, "other")]).coalesce(1)
    found = sorted((r.doc_id, r[kept] if kept == "kept_text" else r[kept].decode()) for r in operator(docs).collect())
    assert found == [(1, text), (1, text), (2, ""), (3, "other")]


def test_passages_of_rows_that_share_an_id_are_cut_each_for_itself(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    docs = doc_table(spark, [(1, a), (2, a + " end"), (2, b), (3, c)])
    found = sorted((r.doc_id, r.kept_text) for r in remove_repeated_passages(docs).collect())
    assert found == [(1, a), (2, b), (2, "end"), (3, c)]


def test_words_made_to_hash_alike_are_told_apart(spark):
    first, second = alike_texts()
    passage = " ".join(f"w{i}" for i in range(49))
    docs = doc_table(spark, [(1, f"{first} {passage}"), (2, f"{second} {passage}")])
    assert remove_repeated_passages(docs).agg({"n_removed": "sum"}).first()[0] == 0

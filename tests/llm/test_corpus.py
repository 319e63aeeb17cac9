"""Archives, benchmark leaks, source mixes, and the stages that chain the operators."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from batchworks.llm import captures, decontamination, mixing
from batchworks.llm.decontamination import align, contaminated
from batchworks.llm.mixing import schedule
from batchworks.sources.storage import new_folder
from tests.llm.rows import doc_table, random_docs, with_clashing_columns


def test_archives_give_back_every_page(spark):
    long_page = "<p>" + "märchen " * 50_000
    pages = [(5, "http://b.example.com/x?q=1#top", long_page), (2, "https://a.example.com/", "short"), (3, None, None),
             (9, "http://b.example.com/x?q=1#top", long_page), (1, "not a url\n\there", "short"), (8, "http://[broken", "x" * 100),
             (-4, "http://é.example/ü", ""), (7, "http://b.example.com/x", "x" * 100), (6, "u", "a\r\n\r\nb" * 40)]
    table = with_clashing_columns(spark.createDataFrame(pages, "page_id long, url string, html string"), "digest", "key")
    folder = new_folder(spark, "test-archives")
    places = captures.write_archives(table, folder)
    captures.write_index(places, folder, block_lines=2)
    read = captures.read_captures(spark, places, folder)
    found = {r.page_id: r for r in captures.captured_payloads(read).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {9: 5, 8: 7}
    unknown = spark.createDataFrame([("com,example,b)/none 1",), ("",), ("zzz",)], "key string")
    assert captures.read_captures(spark, unknown, folder).count() == 0
    with pytest.raises(Exception, match="3 captures|2 captures|1 captures"):
        captures.read_captures(spark, unknown, folder, all_known=True).count()


def test_damaged_or_missing_payloads_are_reported(spark):
    payload, digest = b"x" * 200, hashlib.sha256(b"x" * 200).hexdigest()
    schema = "page_id long, record_type string, refers_to long, payload binary, url string, digest string"
    response, revisit = (1, "response", None, payload, "u", digest), (2, "revisit", 1, b"", "v", digest)
    assert captures.captured_payloads(spark.createDataFrame([response, revisit], schema)).count() == 2
    for rows in [revisit], [(1, "response", None, payload[1:], "u", digest)]:
        with pytest.raises(Exception, match="damaged or its response is missing"):
            captures.captured_payloads(spark.createDataFrame(rows, schema)).collect()


def test_archives_of_pages_that_share_an_id(spark):
    pages = [(1, "u", "x" * 200), (1, "u", "x" * 200), (1, "v", "x" * 200), (1, "u", "y" * 200), (0, "u", "y" * 200), (2, "w", "x" * 200)]
    folder = new_folder(spark, "test-archives")
    places = captures.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    captures.write_index(places, folder)
    found = captures.captured_payloads(captures.read_captures(spark, places, folder)).collect()
    x, y = (hashlib.sha256((c * 200).encode()).hexdigest() for c in "xy")
    assert places.count() == len(pages) and len(found) == 4
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in found} == {(0, y, None), (1, x, None), (1, y, 0), (2, x, 1)}


def test_empty_archives(spark):
    folder = new_folder(spark, "test-archives")
    places = captures.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    captures.write_index(places, folder)
    assert captures.captured_payloads(captures.read_captures(spark, places, folder)).count() == 0


def test_url_keys_sort_by_host():
    assert captures.url_key("https://Blog.Example.com:80/a b?x=1#f") == "com,example,blog)/a%20b?x=1"
    assert captures.url_key("example.com") == "com,example)/" and captures.url_key(None) == ")/"


def score_by_hand(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i in range(len(a)):
        for j in range(len(b)):
            step = 2 if a[i] == b[j] else -1
            table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] - 1, table[i + 1, j] - 1)
    return table.max()


def test_alignment_scores_match_the_plain_table():
    rng = np.random.default_rng(1)
    passages, items = rng.integers(2, 6, (50, 30)).astype(np.uint64), rng.integers(2, 6, (50, 12)).astype(np.uint64)
    assert align(passages, items)[0].tolist() == [score_by_hand(p, i) for p, i in zip(passages, items)]


def test_exact_and_edited_copies_are_found(spark):
    rng = random.Random(4)
    vocabulary = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [prose(30) for _ in range(5)]
    edited = list(items[1])
    edited[7], edited[20] = "other", "word"
    del edited[14]
    docs = [(1, prose(200) + items[0] + prose(50)), (2, prose(90) + edited), (3, prose(500)), (4, items[2][:8] + prose(100)),
            (5, items[3] + prose(30) + items[4]), (6, [w.upper() + "," for w in items[0]])]
    rows = [(d, " ".join(words)) for d, words in docs] + [(7, None), (8, ""), (9, "few words")]
    rows += [(100 + i, " ".join(items[0])) for i in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "few words"), (None, "")], "item_id long, text string")
    table = with_clashing_columns(doc_table(spark, rows), "item_id", "run", "score")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(table, benchmark).collect()}
    expected = {(1, 0), (2, 1), (5, 3), (5, 4), (6, 0)} | {(100 + i, 0) for i in range(40)}
    assert set(found) == expected
    assert found[1, 0] == 1 and 0.8 < found[2, 1] < 1
    assert contaminated(table, benchmark.where("false")).count() == 0
    assert contaminated(table.where("false"), benchmark).count() == 0


def test_copies_with_many_changed_words_are_found(spark):
    rng = random.Random(9)
    vocabulary = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    items = [[rng.choice(vocabulary) for _ in range(60)] for _ in range(30)]
    rows = []
    for i, item in enumerate(items):
        copy = list(item)
        for at in rng.sample(range(60), (9, 12, 15)[i % 3]):
            copy[at] = f"new{at}"
        rows.append((i, " ".join([rng.choice(vocabulary) for _ in range(100)] + copy)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(doc_table(spark, rows), benchmark).collect()}
    assert found == {(i, i) for i in range(30)}


def test_a_stock_phrase_of_many_items_starts_no_alignment(monkeypatch):
    phrase = "which of the following is true".split()
    items = [phrase + [f"w{i}x{k}" for k in range(14)] for i in range(5000)]
    known = decontamination._Items([" ".join(i) for i in items] + [" ".join(phrase)], 4)
    texts = [[f"v{k}" for k in range(30)] + phrase, [f"u{k}" for k in range(9)] + items[77], ["one", "two"]]
    data = [" ".join(t).encode() for t in texts]
    starts = np.cumsum([0, *map(len, data)])
    words, first = decontamination._words(np.frombuffer(b"".join(data), np.uint8), starts, decontamination.RollingHash())
    # The item that is nothing but the phrase is found in both texts; small parts find the same.
    for meetings in (1 << 20, 1):
        monkeypatch.setattr(decontamination, "MEETINGS", meetings)
        row, item, _, _ = decontamination.shared_passages(known, words, first, 4)
        assert set(zip(row.tolist(), item.tolist())) == {(0, 5000), (1, 5000), (1, 77)}


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([0, 3, 50, 700]), rng.choice(["a", "b", "Z", "é", "", None, "a"])) for i in range(400)]
    rows += [(1000, "big " * 30_000, "a"), (1001, None, "only null"), (1002, None, None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, source string"), "size", "number", "target")
    size = {d: len((t or "").split()) for d, t, _ in rows}
    source = {d: s for d, _, s in rows}
    totals = {s: sum(size[d] for d in source if source[d] == s) for s in set(source.values())}
    expected = targets_by_hand(totals)
    found = mixing.document_shares(docs).collect()
    assert len(found) == len(rows)
    taken = dict.fromkeys(totals, 0)
    for row in found:
        assert (row.size, row.source_size) == (size[row.doc_id], totals[source[row.doc_id]])
        assert row.target == pytest.approx(expected[source[row.doc_id]])
        assert 0 <= row.taken <= 2 * row.size
        taken[source[row.doc_id]] += row.taken
    assert all(abs(taken[s] - expected[s]) < 1.001 for s in totals)
    assert sorted(found) == sorted(mixing.document_shares(docs).collect())
    assert mixing.document_shares(docs.where("false")).count() == 0


def test_any_stretch_of_the_mix_holds_the_weights(spark):
    targets = spark.createDataFrame([("a", 0, 6000, 9000.0), ("b", 1, 6000, 3000.0), ("c", 2, 9, 0.0)], "source string, number int, source_size long, target double")
    slots = mixing.schedule(targets, 4000).orderBy("slot").collect()
    assert [s.slot for s in slots] == list(range(4000))
    for begin in range(0, 4000, 100):
        assert abs(sum(s.number == 0 for s in slots[begin : begin + 100]) - 75) <= 3
    for number in (0, 1):
        assert [s.block for s in slots if s.number == number] == list(range(sum(s.number == number for s in slots)))


def test_every_block_gets_one_slot_and_none_without(spark, monkeypatch):
    quotas = [(0, 50_000), (1, 9_000), (2, 1), (3, 0), (4, 1025)]
    sources = spark.createDataFrame(quotas, "number int, quota long")
    found = [tuple(r) for r in mixing.scheduled_blocks(sources).collect()]
    blocks = sorted((number, block) for number, quota in quotas for block in range(-(-quota // 1024)))
    assert sorted(r[1:] for r in found) == blocks and len({r[0] for r in found}) == len(blocks)
    for number, _ in quotas:  # later slots take later blocks
        assert [b for _, n, b in sorted(found) if n == number] == [b for n, b in blocks if n == number]
    monkeypatch.setattr(mixing, "schedule", lambda targets, slots: schedule(targets, slots).where("false"))
    docs = spark.createDataFrame([(1, "some words", "a")], "doc_id long, text string, source string")
    assert mixing.document_shares(docs).first().taken == 0


def test_mixed_text_is_what_the_shares_say(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{i}-{k}" for k in range(i * 100)), "s" + str(i % 2)) for i in range(30)], "doc_id long, text string, source string")
    shares = {r.doc_id: r.taken for r in mixing.document_shares(docs).collect()}
    words: dict[int, int] = {}
    for row in mixing.mix(docs).collect():
        assert all(w.startswith(f"{row.doc_id}-") for w in row.text.split())
        words[row.doc_id] = words.get(row.doc_id, 0) + len(row.text.split())
    assert words == {doc: taken for doc, taken in shares.items() if taken}


def test_rows_that_share_an_id_are_mixed_each_for_itself(spark):
    rows = [(i % 20, f"w{i % 30} " * 100 * (1 + i % 30), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.document_shares(docs).collect()
    assert len(shares) == 60 and all(r.taken <= 2 * r.size for r in shares)
    assert sum(r.taken for r in shares) == pytest.approx(1.5 * sum(r.size for r in shares), abs=2)
    assert sum(len(r.text.split()) for r in mixing.mix(docs).collect()) == sum(r.taken for r in shares)


def test_pipeline_drops_copies_leaks_and_insults(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def prose(lines):
        return "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) for _ in range(lines))

    clean = {i: prose(5) for i in range(60)}
    item = prose(3)
    rows = dict(clean) | {100: clean[5], 101: clean[6].replace("a", "a", 1) + " end", 102: prose(4) + "\n" + item, 110: None, 111: ""}
    rows |= {200 + i: prose(2) + " you idiot " + prose(2) for i in range(40)}
    folder = str(tmp_path)
    docs = spark.createDataFrame([(d, t, "en", f"s{d % 3}", len(t or "")) for d, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(d, int(d >= 200)) for d in rows if d < 60 or 200 <= d < 230]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    # Of the edited copy 101, the line that differs is left.
    assert set(clean) <= kept and kept - set(clean) <= {101, 110, 111}
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert mixed <= kept and len(mixed) > 30


def stages_after_toxicity(spark, folder, rows):
    """What the stages before the mix leave of ``rows``, and the ids in the mix."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source", "char_length(text) as n_chars")
    spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6 w7 w8 w9")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, folder)
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    return Counter((r.doc_id, r.text) for r in docs.collect()), {r.doc_id for r in mixed.collect()}


def numbered_lines(name, count=6):
    return "\n".join(" ".join(f"{name}{line}-{k}" for k in range(12)) for line in range(count))


def test_documents_without_an_id_stay_but_come_last(spark, tmp_path):
    a, b, c = map(numbered_lines, "abc")
    rows = [(None, a), (5, a), (None, b), (None, c), (None, "w1 w2 w3 w4 w5 w6 w7 w8 w9")]
    left, mixed = stages_after_toxicity(spark, str(tmp_path), rows)
    assert left == {(5, a): 1, (None, b): 1, (None, c): 1}
    assert mixed == {5, None}


def test_rows_that_share_an_id_are_kept_once_each(spark, tmp_path):
    a, b, c = map(numbered_lines, "abc")
    left, _ = stages_after_toxicity(spark, str(tmp_path), [(1, a), (1, a), (1, b), (2, c + "\n" + b), (3, "own\n" + a)])
    assert left == {(1, a): 1, (1, b): 1, (2, c): 1, (3, "own"): 1}


def test_stages_take_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(random_docs(1), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

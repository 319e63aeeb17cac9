"""Personal data, fill-in-the-middle examples and the filter audit, compared with plain versions.

All texts, and the numbers and addresses in them, are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from batchworks.llm import filter_audit, infilling, jobs, personal_data
from tests.llm.rows import doc_table, random_docs, with_clashing_columns

LONG = "stone bridges " * 40_000


def luhn_by_hand(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def spans_by_pattern(text):
    """What the plain patterns find, without any care for how long they take."""

    def all_of(pattern):
        return [(m.start(), m.end(), m[0], re.sub("[^0-9]", "", m[0])) for m in re.finditer(pattern, text)]

    found = {
        "email": all_of(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": [s for s in all_of(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in s[2].split("."))],
        "card": [s for s in all_of(r"[0-9]([\x20-]?[0-9])+") if 12 <= len(s[3]) <= 19 and luhn_by_hand(s[3])],
        "phone": [s for s in all_of(r"\+[0-9][\x20().0-9-]+[0-9]") if 9 <= len(s[3]) <= 15],
    }
    return {kind: [s[:2] for s in spans] for kind, spans in found.items()}


@pytest.mark.parametrize("signs", ["a@.-_", "0123 .-", "+1 (2).-", "a1@.+ -%", "42 -", "19.@+é"])
def test_spans_told_by_form_match_the_plain_patterns(signs):
    rng = random.Random(signs)
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(60)))
        found = personal_data.personal_spans(text)
        for kind, spans in spans_by_pattern(text).items():
            assert [(s.start, s.end) for s in found if s.kind == kind] == spans, (kind, text)
        order = [(s.start, [k.name for k in personal_data.KINDS].index(s.kind)) for s in found]
        assert order == sorted(order)


def test_checksums_and_words_nearby_decide():
    def kinds(text):
        return [(s.kind, text[s.start : s.end]) for s in personal_data.personal_spans(text)]

    assert kinds("pay to DE89 3704 0044 0532 0130 00 TODAY") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("GB82WEST12345698765432, or GB29 NWBK 6016 1331 9268 19 SOON") == [
        ("iban", "GB82WEST12345698765432"), ("iban", "GB29 NWBK 6016 1331 9268 19")]
    assert kinds("pay to DE89 3704 0044 0532 0130 01") == []
    assert kinds("Tel. 030 555 0199") == [("short_phone", "030 555 0199")]
    assert kinds("order 030 555 0199") == kinds("030 555 0199") == []
    sure, unsure = (personal_data.personal_spans(t)[0].score for t in ("my card 4111 1111 1111 1111", "order 4111 1111 1111 1111"))
    assert sure > personal_data.personal_spans("4111 1111 1111 1111")[0].score > unsure >= personal_data.MIN_SCORE


@pytest.mark.parametrize("part", ["1", "a", "a@", "1.", "12 ", "AB12 ", "+1(", "x."])
def test_long_runs_take_no_longer_than_other_texts(part):
    personal_data.personal_spans(part * (200_000 // len(part)))  # would not end if any pattern began anew at every sign


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "ä ö mail me: x@y.zz"), (3, "ä ö mail me: x@y.zz"), (4, LONG + "+1 (212) 555-0100")]
    table = with_clashing_columns(doc_table(spark, rows), "personal", "spans", "kind")
    found = personal_data.find_personal_data(table)
    assert found.columns == ["doc_id", "text", "spans", "kind", "personal"]
    spans = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.personal]) for r in found.collect())
    assert spans == [(1, []), (2, []), (3, [("email", 13, 19)]), (3, [("email", 13, 19)]), (4, [("phone", len(LONG), len(LONG) + 17)])]
    texts = Counter(r.text for r in personal_data.mask_personal_data(table).collect())
    assert texts == {None: 1, "": 1, "ä ö mail me: <EMAIL>": 2, LONG + "<PHONE>": 1}
    assert personal_data.find_personal_data(table.where("false")).count() == 0


def example_by_hand(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_the_plain_version_and_give_the_text_back(spark):
    docs = random_docs(5, 200) + [(10**10 + i, t) for i, t in enumerate(["a<P>b", "<", ">", "<S", "M>é😀", "😀", LONG + "é", "\x00\x00"] * 3)]
    table = with_clashing_columns(doc_table(spark, docs), "form", "example", "units")
    made = infilling.fill_in_middle(table)
    rows = made.withColumn("restored", infilling.restored_text(made["example"], made["form"])).collect()
    assert len(rows) == len(docs)
    texts = dict(docs)
    for row in rows:
        expected = example_by_hand(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.example) == expected
        assert row.restored == (texts[row.doc_id] or "")
    assert {r.form for r in rows} == {"psm", "spm", "plain"}
    assert infilling.fill_in_middle(table.where("false")).count() == 0
    assert infilling.fill_in_middle(doc_table(spark, [(None, "text"), (None, None)])).count() == 2


def audit_by_hand(docs, labels):
    """Apply the filters one after the other to lists of documents, for every order."""
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc), doc)

    def fails(letter, doc, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < doc,
        }[letter]

    failed = {(letter, doc): fails(letter, doc, text or "") for doc, text, _ in docs for letter in "ABCDE"}
    result, removals = {}, Counter()
    for part in {lang or "" for *_, lang in docs}:
        members = [doc for doc, _, lang in docs if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if failed[letter, d]]
                left = [d for d in left if not failed[letter, d]]
                alone = sum(failed[letter, d] and not any(failed[o, d] for o in "ABCDE" if o != letter) for d in members)
                redundant = sum(failed[letter, d] for d in members) - len(gone)
                removals[part, letter] += len(gone)
                good, toxic = (sum(labels.get(d, (0, 0))[k] == 1 for d in gone) for k in (0, 1))
                result[part, order, step] = [len(left), len(gone), redundant, alone, good, toxic]
    return {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_audit_matches_filters_applied_in_turn(spark):
    rng = random.Random(8)
    docs = []
    for i in range(150):
        words = [f"w{rng.randrange(rng.choice([5, 400]))}" for _ in range(rng.choice([0, 10, 199, 200, 300]))]
        text = " ".join(words).replace("w1", rng.choice(["w1", "W1", "#1", "é\u0085"]))
        docs.append((i, text or rng.choice([None, ""]), rng.choice(["en", "de", None, ""])))
    docs += [(1000 + i, docs[rng.randrange(20)][1], rng.choice(["en", "fr"])) for i in range(60)]
    labels = {doc: (rng.randrange(2), rng.randrange(2)) for doc, *_ in docs if rng.random() < 0.7}
    table = with_clashing_columns(spark.createDataFrame(docs, "doc_id long, text string, lang string"), "part", "copied", "good")
    marks = spark.createDataFrame([(d, *m) for d, m in labels.items()] + [(-1, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(table, marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == audit_by_hand(docs, labels)
    assert len(found) == 600 * 4
    assert filter_audit.audit(table.where("false"), marks).count() == 0


def test_survivors_of_every_subset():
    cells = np.random.default_rng(3).integers(0, 9, (32, 2))
    states = filter_audit.survivors(cells)
    for subset in range(32):
        assert states[subset].tolist() == sum((cells[m] for m in range(32) if not m & subset), np.zeros(2, int)).tolist()


def test_copies_of_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(5, b"a"), (5, b"a"), (6, b"a"), (None, b"a"), (None, b"b"), (None, b"b"), (7, b"c")]
    found = filter_audit.with_copies(spark.createDataFrame(rows, "doc_id long, digest binary")).collect()
    assert Counter((r.doc_id, bytes(r.digest), r.copied) for r in found) == {
        (5, b"a", False): 2, (6, b"a", True): 1, (None, b"a", True): 1, (None, b"b", False): 2, (7, b"c", False): 1}


def test_jobs_over_the_document_tables(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in jobs.personal_data_spans(spark, sf_small).collect():
        expected = spans_by_pattern(docs[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(spans) for spans in expected.values()]
        places = sorted((a, i, f"{kind}:{a}:{b}") for i, (kind, spans) in enumerate(expected.items()) for a, b in spans)
        assert row.base_sha256 == hashlib.sha256(",".join(p[2] for p in places).encode()).hexdigest()
        assert {p[2] for p in places} <= set(row.spans.split(","))
    for row in jobs.infilling_examples(spark, sf_small).collect():
        *expected, example = example_by_hand(row.doc_id, docs[row.doc_id])
        assert list(row)[1:5] == expected and row.output_sha256 == hashlib.sha256(example.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((docs[row.doc_id] or "").encode()).hexdigest()
    parts = spark.read.parquet(f"{sf_small}/documents.parquet").select("lang").distinct().count()
    assert jobs.filter_interactions(spark, sf_small).count() == 600 * parts

"""The corpus jobs over the document tables, compared with plain versions of what they return."""

import hashlib
import re
import zlib

import pytest

from batchworks.llm import jobs
from tests.llm.test_repeats import covered


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job, parts, held_out", [(jobs.toxicity_scores, 5, 0), (jobs.document_languages, 4, 2)])
def test_held_out_documents(spark, sf_small, texts, job, parts, held_out):
    found = {r.doc_id: r for r in job(spark, sf_small).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % parts == held_out) for d, r in found.items())
    assert all(0 <= r.score <= 1 for r in found.values())


@pytest.mark.parametrize(
    "job, units, joint", [(jobs.repeated_passages, bytes.split, b" "), (jobs.repeated_strings, lambda t: [t[i : i + 1] for i in range(len(t))], b"")]
)
def test_what_is_kept_of_repeats(spark, sf_small, texts, job, units, joint):
    expected = covered([(d, t.encode()) for d, t in texts.items()], units, 50)
    found = job(spark, sf_small).collect()
    assert len(found) == len(texts)
    for row in found:
        seq, gone = expected[row.doc_id]
        assert (row[1], row.n_removed) == (len(seq), sum(gone))
        assert row.kept_sha256 == sha256(joint.join(u for u, g in zip(seq, gone) if not g))


def test_digests_of_equal_documents(spark, sf_small, texts):
    for row in jobs.equal_documents(spark, sf_small).collect():
        assert row.text_sha256 == sha256(re.sub("[ \\t-\\r]+", " ", texts[row.doc_id]).encode())


def test_fingerprints_are_sixteen_digits(spark, sf_small, texts):
    found = jobs.near_duplicate_groups(spark, sf_small).collect()
    assert {r.doc_id for r in found} == texts.keys()
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 and r.component_id <= r.doc_id for r in found)

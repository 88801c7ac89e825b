"""The queries over whole tables, row by row against plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import plain
import pytest

from landfall.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _rows(query, spark, folder, documents):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    return rows


@pytest.mark.parametrize(
    ("query", "expected"),
    [(queries.document_secrets, plain.secrets), (queries.document_personal_data, plain.personal_data)],
)
def test_span_reports(spark, folder, documents, query, expected):
    for r in _rows(query, spark, folder, documents):
        found = expected(documents[r.doc_id].text)
        kinds = Counter(kind for kind, _, _ in found)
        assert all(r[name] == kinds[name[2:]] for name in r.__fields__ if name.startswith("n_"))
        assert r.base_sha256 == plain.sha256(plain.span_text(found))
        kept = [s for s in r.spans.split(",") if s and not s.startswith("other:")]
        assert ",".join(kept) == plain.span_text(found)


def test_quality_verdicts(spark, folder, documents):
    for r in _rows(queries.quality_verdicts, spark, folder, documents):
        expected = plain.quality(documents[r.doc_id].text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (r.base_failed and r.kept)


def test_near_duplicate_groups(spark, folder, documents):
    prints = {i: plain.fingerprint(d.text) for i, d in documents.items()}
    groups = plain.components(prints)
    for r in _rows(queries.near_duplicate_groups, spark, folder, documents):
        assert (int(r.fingerprint, 16), len(r.fingerprint), r.component_id) == (prints[r.doc_id], 16, groups[r.doc_id])


def test_benchmark_hits(spark, folder, documents):
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    expected = dict(zip(documents, plain.passages([d.text for d in documents.values()], benchmark), strict=True))
    for r in _rows(queries.benchmark_hits, spark, folder, documents):
        n_words, n_hit, items = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(items), n_hit > 0)
        assert r.items_sha256 == plain.sha256(",".join(items))


def test_document_shards(spark, folder, documents):
    for r in _rows(queries.document_shards, spark, folder, documents):
        data = (documents[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, queries.SHARDS) and 0 <= r.shard < queries.SHARDS


def test_models_do_well_on_held_out_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    documents = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    known = [r for r in _rows(queries.document_languages, spark, folder, documents) if r.held_out and documents[r.doc_id].lang]
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in known) > 0.97 * len(known)
    scored = [r for r in _rows(queries.document_quality, spark, folder, documents) if r.held_out and r.doc_id in quality]
    assert sum(r.predicted == quality[r.doc_id] for r in scored) > 0.93 * len(scored)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for key in sorted(pages):
        first.setdefault(pages[key], key)
    rows = queries.archived_pages(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = len(data) >= 100 and first[data] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[data]) if revisit else ("response", None))

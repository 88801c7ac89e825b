"""Fill-in-the-middle examples against plain slicing, and back to the texts they were made of."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm import fill_middle, queries

PATTERNS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[ \t-\r]+|[^ \t-\r]+[ \t-\r]*"}
TEXTS = [None, "", "a", "\n", "a\nb", "a\nb\n", "\n\n", " a  b\n c ", "é🎉\n中文 x\r\n", "a <P> b\n", "x " * 5000, "<S\n<P\nP>"]


def _expected(key, text, unit="lines", seed=7):
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["lines", "words"])
def test_examples_match_plain_slicing(spark, unit):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", "clash") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cuts string").repartition(3)
    made = fill_middle.rearrange(docs, unit=unit)
    assert made.columns == ["doc_id", "text", "cuts", "n", "form", "prefix_chars", "middle_chars", "output"]
    for r in made.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text, unit)
        assert r.back == (r.text or "") and r.cuts == "clash"
    assert fill_middle.rearrange(docs.where("false")).count() == 0
    keyless = fill_middle.rearrange(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert keyless.where("form = 'spm'").count() and keyless.where("form = 'psm'").count()


def test_ranks_count_classes():
    codes = np.random.default_rng(2).integers(0, 6, 1000).astype(np.uint8)
    matrix, at = fill_middle.WaveletMatrix(codes), np.arange(1001)
    for code in range(8):
        assert (matrix.rank(code, at) == np.concatenate([[0], np.cumsum(codes == code)])).all()


def test_blocks_do_not_change_cuts(monkeypatch):
    draws = np.random.default_rng(3).integers(0, 1 << 32, (2, len(TEXTS)))
    texts = pa.array([t or "" for t in TEXTS])
    whole = fill_middle.cut_texts(texts, draws)
    monkeypatch.setattr(fill_middle.text_blocks, "__defaults__", (8,))
    pieces = fill_middle.cut_texts(pa.concat_arrays([pa.array(["left out"]), texts]).slice(1), draws)
    for name in ("units", "prefix", "middle"):
        assert (getattr(whole, name) == getattr(pieces, name)).all()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query(spark, tables_root, name):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_root}/{name}/documents.parquet").collect()}
    rows = queries.fill_in_middle_examples(spark, f"{tables_root}/{name}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        n, form, prefix, middle, output = _expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()

"""The comparison of sources against a plain count over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import plain
import pytest

from landfall.llm import divergence, queries

SCHEMA = "doc_id long, text string, lang string, source string, count string, term string"


def _expected(rows, least_docs=10, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(plain.LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least_docs}
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def shares(held, size=len(kept)):
            total = sum(held.values()) + 2 * size
            return {t: 1 + 10**9 * (n + 2) // total for t, n in held.items()}

        p, usual = {s: shares(g) for s, g in groups.items()}, shares(whole)
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(gap(p[s][t], usual[t]), t) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last], 1):
                    found.add((lang, s, part, item, value, rank))
    return found


def _made_up():
    """Rows in a few languages and sources, one of them much larger, with odd texts."""
    r = random.Random(5)
    words = ["wort", "Éa", "éa", "x", "the", "THE", "b1c", "naïve", "中文", "a-b", "rare%d"]
    rows = []
    for i in range(400):
        source = r.choice(["big"] * 5 + ["b", None, "", "ß"])
        text = " ".join(w % r.randint(0, 60) if "%" in w else w for w in r.choices(words, k=r.randint(0, 30)))
        rows.append((text, r.choice(["en", "en", None, "de"]), source))
    return rows + [(None, "en", "no text"), ("", "xx", "only"), ("12 34", "xx", None), ("the " * 3000, "en", "b")]


@pytest.mark.parametrize("small", [False, True])
def test_comparison_matches_plain_counts(spark, monkeypatch, small):
    if small:  # runs and pieces far smaller than the texts
        for name, size in (("BLOCK_TERMS", 7), ("PIECE_BYTES", 40), ("RUN_ROWS", 3)):
            monkeypatch.setattr(divergence, name, size)
    rows = _made_up()
    docs = spark.createDataFrame([(i, *row, "clash", "clash") for i, row in enumerate(rows)], SCHEMA).repartition(5)
    assert {tuple(r) for r in divergence.compare_sources(docs).collect()} == _expected(rows)


def test_no_documents(spark):
    found = divergence.compare_sources(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"] and found.count() == 0


def test_shares_of_large_counts_are_exact():
    count, total = np.array([0, 3, 10**14, 7 * 10**14 + 1]), np.array([1, 7, 10**15 + 9, 7 * 10**14 + 1])
    assert divergence.scaled_share(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total, strict=True)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query(spark, tables_root, name):
    folder = f"{tables_root}/{name}"
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert {tuple(r) for r in queries.source_divergence(spark, folder).collect()} == _expected(rows)

"""The corpus pipeline stage by stage against plain Python, and with odd rows and columns."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
import plain
import pytest
from pyspark.sql import functions as F

from landfall.llm.queries import SHARDS

#: Columns named like those that the stages use themselves.
CLASHES = ("_before", "_at", "_order", "_group", "_hash", "_measured", "size", "copies", "row", "component", "term", "key")


def _good(text):
    """Whether no quality rule rejects a text."""
    n_words, word_chars, n_symbols, _, _, failed = plain.quality(text)
    capitals = len(re.findall("[A-Z]", text or ""))
    lines = [line for line in (text or "").split("\n") if plain.WORD.search(line)]
    repeated = sum(len("".join(plain.WORD.findall(line))) * (n - 1) for line, n in Counter(lines).items())
    return not (failed or 100 * n_symbols > 30 * n_words or 100 * capitals > 50 * word_chars or 100 * repeated > 30 * word_chars)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_match_plain_python(spark, tables_root, name):
    folder = f"{tables_root}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, benchmark = docs.columns, spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    texts, left = {r.doc_id: r.text for r in docs.collect()}, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    good = [i for i in sorted(texts) if _good(texts[i])]
    groups = plain.components({i: plain.fingerprint(texts[i]) for i in good})
    unique = sorted(set(groups.values()))
    found = plain.passages([texts[i] for i in unique], benchmark)
    assert left == [good, unique, [i for i, (_, hits, _) in zip(unique, found, strict=True) if not hits]]

    source = {r.doc_id: r.source for r in docs.collect()}
    mixed = corpus_pipeline.materialize(corpus_pipeline.mix_to_weights(spark, docs, folder))
    assert mixed.columns == columns
    taken, size = Counter(r.doc_id for r in mixed.collect()), {i: len(plain.WORD.findall(texts[i])) for i in source}
    sizes = Counter()
    for i, s in source.items():
        sizes[s] += size[i]
    for s, target in plain.targets(sizes).items():
        words = [size[i] for i in source if source[i] == s]
        assert abs(sum(taken[i] * size[i] for i in source if source[i] == s) - target) <= 2 * max(words)
    assert max(taken.values()) <= 2

    placed = corpus_pipeline.place_in_shards(spark, mixed, folder)
    assert placed.columns == [*columns, "shard", "slot", "grown_shard"]
    slots = Counter((r.shard, r.slot) for r in placed.collect())
    shards = Counter(s for s, _ in slots)
    assert max(slots.values()) == 1 and set(shards) <= set(range(SHARDS)) and sum(shards.values()) == mixed.count()
    assert all((s, slot) in slots for s, n in shards.items() for slot in range(n))


def test_odd_rows_and_clashing_columns(spark, tables_root, texts):
    folder = f"{tables_root}/sf0.001"
    rows = [(None if i % 7 == 0 else i // 2, t, None, None if i % 3 else "s") for i, t in enumerate(texts[:45])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({n: F.lit(n) for n in CLASHES})
    for table in (docs, docs.where("false")):
        kept = table
        for _, stage in corpus_pipeline.STAGES:
            kept = corpus_pipeline.materialize(stage(spark, kept, folder))
            assert kept.columns[: len(docs.columns)] == docs.columns
        found = kept.collect()
        assert all(r[n] == n for r in found for n in CLASHES) and bool(found) == (table is docs)

"""Quality rules, near duplicates, decontamination, mixing and sharding against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import plain
import xxhash
from pyspark.sql import functions as F

from landfall.llm import decontamination, mixing, quality_rules, sharding, simhash


def test_quality_measures_and_rules(docs, no_docs, texts):
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == len(texts)
    for r in judged:
        *measures, failed = plain.quality(texts[r.doc_id])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == measures
        assert not (failed and r.kept)
    kept = {r.doc_id for r in quality_rules.apply_rules(docs).collect()}
    assert kept == {r.doc_id for r in judged if r.kept}
    assert quality_rules.apply_rules(docs).columns == docs.columns
    assert quality_rules.judge(no_docs).count() == quality_rules.apply_rules(no_docs).count() == 0


def test_verdicts_come_from_the_cascade_in_any_order(docs, monkeypatch):
    names = ["n_words", "n_repeat_words"]
    expected = {(r.doc_id, r.kept) for r in quality_rules.judge(docs).select("doc_id", "kept").collect()}
    for order in (quality_rules.RULES, quality_rules.RULES[::-1]):
        monkeypatch.setattr(quality_rules, "order_rules", lambda *_, order=order: list(order))
        judged = quality_rules.judge(docs, names=names)
        assert {(r.doc_id, r.kept) for r in judged.collect()} == expected
        assert [c for c in judged.columns if c in quality_rules.MEASURES] == names
    # What a rule asks for is computed only behind the rules before it.
    monkeypatch.setitem(quality_rules.MEASURES, "n_capitals", lambda text, found: F.when(F.size(found) < 20, F.raise_error(F.lit("too early"))).otherwise(0))
    monkeypatch.setattr(quality_rules, "order_rules", lambda docs, rules, text: list(rules))
    assert quality_rules.judge(docs, names=["n_words"]).where("kept").count() > 0


def test_repeated_lines_weigh_by_their_characters(spark):
    long = " ".join(f"word{i}" for i in range(120))
    stutter = "\n".join([" ".join(f"w{i}" for i in range(30)), *["again and again\r", "once more "] * 10])
    rows = [(1, f"read more\n{long}\nread more"), (2, stutter), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = {r.doc_id: r for r in quality_rules.judge(docs, [quality_rules.RULES[-1]]).collect()}
    assert {i: r.dup_line_chars for i, r in judged.items()} == {1: 8, 2: 9 * (13 + 8), 3: 0}
    assert {i: r.kept for i, r in judged.items()} == {1: True, 2: False, 3: True}
    assert {r.doc_id for r in quality_rules.apply_rules(docs).collect()} == {1, 3}


def test_rules_that_reject_most_per_second_come_first(docs):
    never = quality_rules.Rule("never", lambda m: m["n_repeat_words"] < 0)
    ordered = quality_rules.order_rules(docs, [never, *quality_rules.BASE_RULES])
    assert ordered[-1] is never


def test_near_duplicate_groups(docs, no_docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain.fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    expected = plain.components(prints)
    groups = defaultdict(set)
    for i, r in found.items():
        groups[r.component].add(i)
    assert {i: min(groups[r.component]) for i, r in found.items()} == expected
    stay = simhash.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(set(expected.values()))
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_near_duplicates_with_null_and_repeated_keys(spark, texts):
    rows = [(None, texts[3]), (None, texts[4]), (None, texts[4]), (7, texts[5]), (7, texts[5])]
    stay = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in stay) == sorted([texts[3], texts[4], texts[5]])


def test_fingerprints_at_every_distance_are_linked(spark):
    import random

    r = random.Random(2)
    values = [0, 2**64 - 1, *(r.getrandbits(64) for _ in range(40))]
    for v in list(values):
        for bits in range(1, 6):
            values.append(v ^ sum(1 << b for b in r.sample(range(64), bits)))
    signed = [v - (v >> 63 << 64) for v in set(values)]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (2, 3, 5):
        found = {(x.a, x.b) for x in simhash.link_fingerprints(prints, most).collect()}
        near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        assert found == near


def test_components_of_long_chains_and_stars(spark):
    from landfall.llm.graph import connected_components

    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(5, 5), (300, 200), (200, 300)]
    edges = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(61)} | {k: 100 for k in range(100, 160)} | {200: 200, 300: 200}


def test_benchmark_passages(spark, docs, no_docs, texts):
    words = (texts[5] or "").split()
    items = [
        (1, " ".join(words[3:20])), (2, " ".join(words[10:30]).upper()), (2, " ".join(words[10:30])),
        (3, "two words"), (4, None), (5, "..."), (6, texts[6]), (7, "never seen anywhere at all"), (8, "the " * 12),
        (None, " ".join(words[30:45])),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.passages(texts, [x for x in items if x[0] is not None])
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark.where("item_id is not null")).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(len(texts))] == expected
    clean = decontamination.drop_contaminated(docs, benchmark.where("item_id is not null"))
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, x in enumerate(expected) if not x[1]]
    # An item without an id still counts as a hit, though it cannot be named.
    nameless = decontamination.find_passages(docs.where("doc_id = 5"), benchmark.where("item_id is null")).first()
    assert nameless.n_hit >= 15 and nameless["items"] == []
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(texts)


def test_repeated_rows_are_reported_one_by_one(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (None, None)]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, "b c")], "item_id long, text string")
    )
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == {(1, 3, 2): 2, (1, 1, 0): 1, (None, 0, 0): 1}


def test_many_windows_are_found_without_a_broadcast(spark, monkeypatch):
    rows = [(1, "x a b c d e"), (2, "a b c"), (3, "d c b a"), (4, "e " * 50 + "a b c d"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d"), (2, "e"), (3, "c b a")], "item_id long, text string")

    def found():
        return sorted(map(repr, map(tuple, decontamination.find_passages(docs, items, window=3).collect())))

    joined = found()
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    assert found() == joined and any("'1', '2'" in row for row in joined)


def test_mix_comes_near_its_targets(docs, no_docs, texts):
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    rows = mixed.collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.size == len(plain.WORD.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    expected = plain.targets(sizes)
    for r in rows:
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target) and r.source_size == sizes[r.source]
        assert abs(taken[r.source] - r.target) <= 2 * largest[r.source]
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(2), (5, 2, 1)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    assert mixing.take_copies(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(no_docs, (5, 2, 1)).count() == 0


def test_shards_grow_only_into_the_new_one(spark, docs, no_docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    for shards in (1, 7, 40):
        now = {r.doc_id: r for r in sharding.assign_shards(many, shards).collect()}
        grown = {r.doc_id: r.shard for r in sharding.assign_shards(many, shards + 1).collect()}
        assert {i: r.grown_shard for i, r in now.items()} == grown
        assert all(grown[i] in (r.shard, shards) for i, r in now.items())
        slots = defaultdict(list)
        for r in now.values():
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) < 1.6 * 5000 / shards
    assert sharding.assign_shards(docs, 4).where("shard between 0 and 3").count() == docs.count()
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_copies_are_the_boundaries_that_a_running_sum_crosses(spark, docs):
    """Adds up expected copies document by document, in the operator's order."""
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    hashes = mixed.withColumn("order", F.xxhash64(F.col("doc_id").cast("string"), F.lit(17), "text"))
    hashes = hashes.withColumn("start", F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), F.lit(17)))
    by_source = defaultdict(list)
    for r in hashes.collect():
        by_source[r.source].append(r)
    for rows in by_source.values():
        rows.sort(key=lambda r: (math.floor(math.log2(r.size + 1) * 8), r.order % 4, r.order))
        each, total = rows[0].target / max(rows[0].source_size, 1), rows[0].start % (1 << 20) / (1 << 20)
        for r in rows:
            assert r.copies == math.floor(total + each) - math.floor(total) or abs(total + each - round(total + each)) < 1e-9
            total += each


def test_shards_match_a_plain_jump_hash(spark):
    def shard(key, shards):
        at, following, step = -1, 0, 0
        while following < shards:
            at = following
            hashed = xxhash.xxh64_intdigest(step.to_bytes(4, "little"), xxhash.xxh64_intdigest(key.encode(), 42))
            following = math.floor((at + 1) / (((hashed >> 33) + 1) / (1 << 31)))
            step += 1
        return at

    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    for shards in (1, 40, 1000):
        assert all(r.shard == shard(str(r.doc_id), shards) for r in sharding.assign_shards(docs, shards).collect())

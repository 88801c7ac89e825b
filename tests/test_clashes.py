"""File/folder clash resolution against a sequential simulation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landfall.operators.keys import key_path_conflicts, resolve_clashes


def sequential(cands, stored):
    """Process candidates in order, skipping keys that clash with the store so far."""
    keys = set(stored)
    written = set()
    for key, _order in sorted(cands.items(), key=lambda kv: kv[1]):
        if key not in keys and any(k.startswith(key + "/") or key.startswith(k + "/") for k in keys):
            continue
        keys.add(key)
        written.add(key)
    return written


def random_case(rng):
    names = ["a", "b", "c"]
    pool = set()
    for _ in range(rng.randint(1, 14)):
        depth = rng.randint(1, 4)
        pool.add("/".join(rng.choice(names) for _ in range(depth)))
    pool = sorted(pool)
    stored = set()
    for key in rng.sample(pool, rng.randint(0, len(pool))):
        if not any(k.startswith(key + "/") or key.startswith(k + "/") for k in stored):
            stored.add(key)
    cand_keys = rng.sample(pool, rng.randint(1, len(pool)))
    orders = rng.sample(range(1000), len(cand_keys))
    return dict(zip(cand_keys, orders)), stored


def run(spark, cands, stored, **how):
    cdf = spark.createDataFrame([(k, o) for k, o in cands.items()], "object_key string, write_order int")
    sdf = spark.createDataFrame([(k,) for k in stored], "object_key string")
    rows = resolve_clashes(cdf, sdf, **how).collect()
    return {r.object_key for r in rows if r.decision == "write"}, len(rows)


def test_matches_sequential_order(spark):
    # Many random cases in one job: each case lives under its own folder,
    # which is not a key, so cases cannot clash with each other.
    rng = random.Random(7)
    cases = [random_case(rng) for _ in range(150)]
    cands, stored, expected = {}, set(), set()
    for i, (c, s) in enumerate(cases):
        cands.update({f"case{i}/{k}": o + 1000 * i for k, o in c.items()})
        stored.update(f"case{i}/{k}" for k in s)
        expected.update(f"case{i}/{k}" for k in sequential(c, s))
    for how in ({}, {"rows_per_salt": 3}):
        got, n = run(spark, cands, stored, **how)
        assert n == len(cands)
        assert got == expected


def test_known_orders(spark):
    # An earlier file below a folder key wins over the folder key, and a
    # later sibling is still written because the folder key was skipped.
    cands = {"x/z": 1, "x": 2, "x/y": 3}
    assert run(spark, cands, set())[0] == {"x/z", "x/y"}
    # A stored file blocks keys below it; a stored key that is also written replaces.
    cands = {"s/a": 1, "s": 2, "t": 3}
    assert run(spark, cands, {"s", "t/u"})[0] == {"s"}


def test_key_path_conflicts(spark):
    keys = spark.createDataFrame(
        [("raw-data/summary",), ("raw-data/summary/part-0.csv",), ("raw-data/a",), ("raw-data/ab/c",), ("raw-data/summary",)],
        "object_key string",
    )
    pairs = {(r.file_key, r.nested_key) for r in key_path_conflicts(keys).collect()}
    assert pairs == {("raw-data/summary", "raw-data/summary/part-0.csv")}
    assert key_path_conflicts(keys.where(F.lit(False))).count() == 0


def test_a_folder_before_all_keys_is_split(spark):
    # One stored file stands where every other key needs a folder.
    names = {f"raw-data/{i}" for i in range(500)}
    keys = spark.createDataFrame([("raw-data",), *((n,) for n in names)], "object_key string")
    pairs = key_path_conflicts(keys, rows_per_salt=50).collect()
    assert len(pairs) == 500 and {r.nested_key for r in pairs} == names and {r.file_key for r in pairs} == {"raw-data"}

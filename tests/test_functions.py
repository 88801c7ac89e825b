"""Column expressions: MiB rounding, blank urls, unsafe names, key prefixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall.functions.columns import has_unsafe_segment, is_blank, key_ancestors, object_key, size_mib, top_folder


def test_size_mib_rounds_half_to_even(spark):
    sizes = [0, 52428, 52429, 262144, 786432, 1310720, 40000 * 30, 10 * 1024**4]
    df = spark.createDataFrame([(s,) for s in sizes], "n long")
    got = [r[0] for r in df.select(size_mib("n")).collect()]
    assert got == [float(f"{s / 1048576:.1f}") for s in sizes]
    assert got[:6] == [0.0, 0.0, 0.1, 0.2, 0.8, 1.2]


def test_is_blank(spark):
    values = [None, "", "   ", "\t", "\n", " x ", "HTTPS://A", "a"]
    df = spark.createDataFrame([(v,) for v in values], "u string")
    assert [r[0] for r in df.select(is_blank("u")).collect()] == [True, True, True, True, True, False, False, False]


def test_unsafe_segments(spark):
    names = ["a/b.csv", "../x", "/abs/x", "a//b", "./x", "a/../../up", "a/", "win\\x.csv", ".hidden", "a/..b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(has_unsafe_segment("n")).collect()]
    assert got == [False, True, True, True, True, True, True, False, False, False]


def test_keys_and_folders(spark):
    df = spark.createDataFrame([("a/b/c",), ("x",), ("/lead",)], "n string")
    rows = df.select(
        object_key("n").alias("k"), key_ancestors("n").alias("anc"), top_folder("n").alias("top")
    ).collect()
    assert rows[0].k == "raw-data/a/b/c" and rows[0].anc == ["a", "a/b"] and rows[0].top == "a"
    assert rows[1].anc == [] and rows[1].top == "x"
    assert rows[2].top == ""
    assert df.select(F.size(key_ancestors(object_key("n")))).collect()[0][0] == 3
